"""Sample DataFrames, log lines and messages for tests. All names and values are synthetic."""

from datetime import datetime

from gridtally.model import inputs
from tests.support import table

NOW = datetime(2024, 6, 15)

NAMESPACE_ROOT = "http://schemas.example/namespaces/"
JOB_NAMESPACE = f"{NAMESPACE_ROOT}2012/11/computerecord"

LINES = {
    "pbs": (
        "03/01/2024 12:00:00;E;101.lrms;user=u1 group=g1 start=1709280000 end=1709294400"
        " exec_host=n1/0-1,5+n2/3 resources_used.cput=02:15:24 resources_used.mem=2048kb"
        " resources_used.vmem=4096kb resources_used.walltime=04:00:4"
    ),
    "lsf": (
        '"JOB_FINISH" "9.1" 1709280544 201 7 0 1 1709270000 0 0 1709280000 "u1" "short" "" "" ""'
        ' "front" "work" "" "out" "err" "file" 1 "n9" 3 "n1" "n2" "n1" 64 3.3 "" "run ""x"" 7"'
        ' 277.21 17.28 0 0 -1 0 0 5 6 0 0 0 -1 0 0 0 0 0 -1 "" "general" 0 1 "" "" 0 3100 -1 ""'
    ),
    "sge": (
        "q1:n1:g1:u1:job:43:sge:0:1709270000:1709280000:1709280100:0:0:100.5:0:0:0.0:0:0:0:0:7:0:0"
        ":0.0:0:0:0:0:3:2:NONE:dept:NONE:8:0:90.54:0.000213:0.0:-q q1:0.0:NONE:3017.9"
    ),
    "slurm": (
        "302|job|u3|g3|2024-03-01T08:00:00|2024-03-02T10:24:13|1-02:24:13|01:05.753|main|4|2|n3"
        "|438.50M||TIMEOUT"
    ),
    "htcondor": "401|u1|19|18|8|1709280000|1709280019|712|2075|1",
    "gateway": (
        '"timestamp=2024-03-01 07:00:58" "userDN=/O=Grid/CN=User One"'
        ' "userFQAN=/vo1/Role=pilot/Capability=NULL" "userFQAN=/vo2/Role=NULL" "ceID=ce1"'
        ' "jobID=G1" "lrmsID=401" "localUser=7"'
    ),
}

JOB_XML = f"""<UsageRecords xmlns="{JOB_NAMESPACE}" xmlns:u="{JOB_NAMESPACE}"><UsageRecord>
<JobIdentity><LocalJobId>601</LocalJobId></JobIdentity>
<UserIdentity><GlobalUserName>/CN=R&amp;D</GlobalUserName><Group>vo1</Group>
<GroupAttribute u:type="vo-group">/vo1/a</GroupAttribute>
<GroupAttribute u:type="role">Role=r</GroupAttribute></UserIdentity>
<Infrastructure u:description="pbs" u:type="grid"/><WallDuration>P1D</WallDuration>
<CpuDuration u:usageType="user">PT1S</CpuDuration><CpuDuration u:usageType="all">PT3S</CpuDuration>
<ServiceLevel u:type="Si2K">1.0</ServiceLevel><Processors>2</Processors>
<EndTime>2024-02-22T15:58:45+01:00</EndTime><StartTime>20240221T145845Z</StartTime>
<Site>A</Site></UsageRecord></UsageRecords>"""

STORAGE_XML = f"""<s:StorageUsageRecord xmlns:s="{NAMESPACE_ROOT}2011/02/storagerecord">
<s:RecordIdentity s:createTime="2024-03-09T02:42:15Z" s:recordId="r1"/>
<s:StorageSystem>se.example</s:StorageSystem><s:SubjectIdentity><s:Group>vo1</s:Group>
<s:GroupAttribute s:attributeType="role">admin</s:GroupAttribute>
<s:GroupAttribute s:attributeType="authority">/O=Grid/CN=auth</s:GroupAttribute>
<s:GroupAttribute>untyped</s:GroupAttribute><s:Site>A</s:Site></s:SubjectIdentity>
<s:StartTime>2024-03-08T02:42:15Z</s:StartTime><s:EndTime>2024-03-09T02:42:15Z</s:EndTime>
<s:ResourceCapacityUsed>5000000000000</s:ResourceCapacityUsed></s:StorageUsageRecord>"""

SUMMARY_XML = f"""<SummaryRecord xmlns="{NAMESPACE_ROOT}2012/11/aggregatedcomputerecord"
xmlns:u="{JOB_NAMESPACE}"><Site>A</Site><Month>3</Month><Year>2024</Year>
<UserIdentity><u:Group>vo1</u:Group><u:GroupAttribute u:type="vo-role">Role=r</u:GroupAttribute>
</UserIdentity><Infrastructure u:type="Grid"/><WallDuration>P1D</WallDuration>
<CpuDuration>PT1H</CpuDuration><NormalisedWallDuration>P2D</NormalisedWallDuration>
<NormalisedCpuDuration>PT2H</NormalisedCpuDuration><NumberOfJobs>4</NumberOfJobs></SummaryRecord>"""


def make_job_message(*records):
    """Build a text message with one job per dict of overrides to valid defaults. None omits a field."""
    defaults = {"Site": "A", "LocalJobId": "1", "WallDuration": 10, "CpuDuration": 5}
    times = {"StartTime": 1709280000, "EndTime": "2024-03-01T09:00:00Z"}
    return _make_message("ACCT-individual-job-message: v0.3", defaults | times, records)


def summary_message(*records):
    """Build a raw summary message for March 2024, with overrides as in ``make_job_message``."""
    defaults = {
        "Site": "A",
        "Month": 3,
        "Year": 2024,
        "WallDuration": 10,
        "CpuDuration": 5,
    }
    return _make_message(
        "ACCT-summary-job-message: v0.2", defaults | {"NumberOfJobs": 1}, records
    )


def queue(spark, *bodies, first_id=1):
    rows = ({"message_id": i, "body": body} for i, body in enumerate(bodies, first_id))
    return table(
        spark, inputs.QUEUE_MESSAGES, rows, signer="/O=Grid/CN=a", received_at=NOW
    )


def make_events(spark, *rows):
    defaults = {
        "site": "A",
        "machine_name": "batch",
        "job_name": "1",
        "end_time": "2024-03-10",
    }
    usage = {"start_time": "2024-01-01", "wall_duration": 10, "cpu_duration": 5}
    return _make_input_df(spark, inputs.BATCH_EVENTS, rows, **defaults, **usage)


def make_submissions(spark, *rows):
    defaults = {"site": "A", "ce": "ce1", "lrms_id": "1", "submitted_at": "2024-03-09"}
    return _make_input_df(spark, inputs.SUBMISSIONS, rows, **defaults, fqan="/vo1")


def ratings(spark, *rows):
    defaults = {
        "site": "A",
        "ce": "ce1",
        "service_level_type": "HEPSPEC",
        "service_level": 10,
    }
    return table(spark, inputs.SPEC_HISTORY, rows, **defaults, start_time="1970-01-01")


def feeds(spark, *rows):
    """Build site feeds from ``(kind, body[, day])`` tuples, fetched on that day of January 2024."""
    days = (row[2] if len(row) > 2 else 1 for row in rows)
    feed_rows = (
        {
            "feed_id": i,
            "feed_kind": row[0],
            "body": row[1],
            "fetched_at": datetime(2024, 1, day),
        }
        for i, (row, day) in enumerate(zip(rows, days))
    )
    return table(spark, inputs.SITE_FEEDS, feed_rows, site="A")


def make_jobs(spark, *rows):
    defaults = {"site": "A", "local_job_id": "1", "end_time": "2024-03-10", "vo": "vo1"}
    usage = {"start_time": "2020-01-01", "wall_duration": 10, "cpu_duration": 5}
    rating = {
        "service_level_type": "HEPSPEC",
        "service_level": 10,
        "infrastructure_type": "grid",
    }
    return _make_input_df(
        spark, inputs.JOB_RECORDS, rows, **defaults, **usage, **rating
    )


def summaries(spark, *rows):
    defaults = {
        "site": "A",
        "usage_year": 2024,
        "usage_month": 3,
        "vo": "vo1",
        "number_of_jobs": 1,
    }
    rating = {
        "service_level_type": "HEPSPEC",
        "service_level": 10,
        "infrastructure_type": "grid",
    }
    return _make_input_df(spark, inputs.SUMMARY_RECORDS, rows, **defaults, **rating)


def make_vm_records(spark, *rows):
    return _make_input_df(
        spark, inputs.VM_RECORDS, rows, vm_uuid="vm1", site="A", status="started"
    )


def make_storage_records(spark, *rows):
    defaults = {
        "record_id": "r1",
        "storage_system": "se",
        "resource_capacity_used": 100,
    }
    period = {
        "create_time": "2024-03-02",
        "start_time": "2024-03-01",
        "end_time": "2024-03-02",
    }
    return _make_input_df(spark, inputs.STORAGE_RECORDS, rows, **defaults, **period)


def _make_input_df(spark, schema, rows, **defaults):
    """Build an input DataFrame, defaulting ``arrival_seq`` to each row's 1-based position."""
    numbered_rows = ({"arrival_seq": i, **row} for i, row in enumerate(rows, 1))
    return table(spark, schema, numbered_rows, update_time="2024-04-01", **defaults)


def _make_message(header, defaults, records):
    record_fields = ((defaults | overrides).items() for overrides in records)
    blocks = (
        "".join(f"{k}: {v}\n" for k, v in fields if v is not None)
        for fields in record_fields
    )
    return f"{header}\n" + "".join(f"{block}%%\n" for block in blocks)
