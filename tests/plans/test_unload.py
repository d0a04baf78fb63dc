"""Tests for message publishing, export watermarks and relaying jobs to another server."""

from datetime import date
from xml.etree import ElementTree

import pytest

from gridtally.model import tables, wire
from gridtally.operators.conform import conform_jobs, conform_summaries
from gridtally.plans.unload import ALL, GAP, VIEWS, Destination, publish, unload
from gridtally.sources.messages import ingest_records
from tests.samples import NOW, make_jobs, queue, summaries
from tests.support import values, read_outgoing_messages

MARCH = date(2024, 3, 1), date(2024, 3, 31)


@pytest.fixture
def outgoing(tmp_path):
    return tmp_path / "outgoing"


@pytest.mark.parametrize("kind", [wire.JOB, wire.JOB_XML], ids=lambda kind: kind.name)
def test_records_round_trip_in_batches_of_1000(spark, outgoing, kind):
    user_dn = '/O=R&D <"é">/CN=a: b\tc'
    job_rows = (
        {"local_job_id": str(i), "global_user_name": user_dn} for i in range(2001)
    )
    destination = Destination(str(outgoing), xml=kind is wire.JOB_XML)
    export = publish(
        conform_jobs(make_jobs(spark, *job_rows)).coalesce(1),
        VIEWS["jobs"],
        destination,
        NOW,
    )
    assert (export.messages, export.records) == (3, 2001)
    received_df = ingest_records(
        queue(spark, *read_outgoing_messages(outgoing), first_id=0), [kind]
    )
    manifest_df = export.manifest.selectExpr(
        "local_job_id", "int(substring_index(message_name, '-', -1)) AS no"
    )
    assert values(received_df, "local_job_id", "message_id") == values(manifest_df)
    sizes_df = received_df.groupBy("message_id", "verdict", "global_user_name").count()
    assert values(sizes_df.drop("message_id")) == [
        ("ok", user_dn, size) for size in (1, 1000, 1000)
    ]


@pytest.mark.parametrize(("named", "community"), [(False, None), (True, "vo1")])
def test_raw_summary_xml_includes_service_level(spark, outgoing, named, community):
    summaries_df = conform_summaries(summaries(spark, {"site": "A\x00"}))
    destination = Destination(
        str(outgoing), xml=True, name_users_in_xml_summaries=named
    )
    publish(summaries_df, VIEWS["summaries"], destination, NOW)
    (record,) = ElementTree.fromstring(*read_outgoing_messages(outgoing))
    actual = [
        record.findtext(f".//{{*}}{name}") for name in ("Site", "ServiceLevel", "Group")
    ]
    assert actual == ["A�", "10.000", community]


@pytest.mark.parametrize(
    ("view", "choices", "interval", "complaint"),
    [
        ("storage_records", {}, ALL, "no text form"),
        ("cloud_records", {"xml": True}, ALL, "no XML form"),
        ("cpu_summaries", {"withhold_users": True}, ALL, "cannot be withheld"),
        ("cloud_summaries", {"withhold_users": True}, ALL, "cannot be withheld"),
        ("summaries", {}, GAP, "Only jobs"),
        ("jobs", {}, "weekly", "interval must be"),
        ("events", {}, ALL, "Cannot unload"),
    ],
)
def test_rejects_invalid_unload_requests(
    warehouse, outgoing, view, choices, interval, complaint
):
    with pytest.raises(ValueError, match=complaint):
        unload(
            warehouse, view, Destination(str(outgoing), **choices), NOW, interval, MARCH
        )
    assert not outgoing.exists()


@pytest.mark.parametrize("view", VIEWS)
def test_empty_warehouse_publishes_no_messages(warehouse, outgoing, view):
    destination = Destination(str(outgoing), xml=VIEWS[view].xml is not None)
    export = unload(warehouse, view, destination, NOW)
    assert (export.messages, export.records, read_outgoing_messages(outgoing)) == (
        0,
        0,
        [],
    )
