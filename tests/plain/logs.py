"""Reference implementation of log line parsing and log file reading."""

import bz2
import gzip
import hashlib
import re
import zlib
from datetime import timedelta
from zoneinfo import ZoneInfo

from tests.plain import notations as n
from tests.plain.notations import check_int_range, integer, parse_number, require, value


def pbs(line, options, scaling):
    _, status, job_name, payload = line.split(";")
    if status != "E":
        return None
    fields = dict(pair.split("=", 1) for pair in re.findall(r"\S+", payload, re.ASCII))
    wall, cpu = (fields[f"resources_used.{key}"] for key in ("walltime", "cput"))
    hosts, cores = set(), 0
    for allocation in fields["exec_host"].split("+") if options.get("mpi") else ():
        host, core_ranges = allocation.split("/")
        hosts.add(host)
        for core_range in core_ranges.split(","):
            bounds = n.require_fullmatch(r"\d+(-\d+)?", core_range)[0].split("-")
            cores += require(len(range(int(bounds[0]), int(bounds[-1]) + 1)))
    return _validate_event(
        job_name=value(job_name),
        local_user_id=value(fields["user"]),
        local_user_group=value(fields["group"]),
        wall_duration=n.clock(wall) if ":" in wall else integer(wall),
        cpu_duration=n.clock(cpu) if ":" in cpu else integer(cpu),
        start_time=n.from_epoch(integer(fields["start"])),
        end_time=n.from_epoch(integer(fields["end"])),
        memory_real=integer(fields["resources_used.mem"][:-2]),
        memory_virtual=integer(fields["resources_used.vmem"][:-2]),
        processors=check_int_range(cores, 32),
        node_count=len(hosts),
    )


def lsf(line, options, scaling):
    tokens = re.findall(r'"(?:[^"]|"")*"|[+-]?\d+(?:\.\d+)?', line, re.ASCII)
    fields = [
        token[1:-1].replace('""', '"') if token[0] == '"' else token for token in tokens
    ]
    if fields[0] != "JOB_FINISH":
        return None
    num_requested_hosts = integer(fields[22])
    require(num_requested_hosts >= 0)
    num_exec_hosts = integer(fields[23 + num_requested_hosts])
    require(num_exec_hosts >= 0)
    tail = fields[num_requested_hosts + num_exec_hosts :]
    factor = parse_number(tail[25]) if options.get("scale_host_factor") else 1.0
    return _validate_event(
        job_name=value(fields[3]),
        local_user_id=value(fields[11]),
        queue=value(fields[12]),
        wall_duration=check_int_range(
            int(factor * (integer(fields[2]) - integer(fields[10])))
        ),
        cpu_duration=n.round_half_up(
            factor * (parse_number(tail[28]) + parse_number(tail[29]))
        ),
        start_time=n.from_epoch(integer(fields[10])),
        end_time=n.from_epoch(integer(fields[2])),
        memory_real=max(0, integer(tail[54])),
        memory_virtual=max(0, integer(tail[55])),
        processors=num_exec_hosts if options.get("mpi") else 0,
        node_count=(
            len(set(fields[24 + num_requested_hosts :][:num_exec_hosts]))
            if options.get("mpi")
            else 0
        ),
    )


def sge(line, options, scaling):
    fields = line.split(":")
    ticks_per_second = 1000 if options.get("ms_timestamps") else 1
    factors = {"wallmult": 1.0, "cputmult": 1.0, **scaling.get(value(fields[1]), {})}
    event = {
        "job_name": require(value(fields[5])),
        "local_user_id": value(fields[3]),
        "local_user_group": value(fields[2]),
        "wall_duration": check_int_range(
            int(n.round_half_up(parse_number(fields[13])) * factors["wallmult"])
        ),
        "cpu_duration": check_int_range(
            int(n.round_half_up(parse_number(fields[36])) * factors["cputmult"])
        ),
        "start_time": n.from_epoch(
            n.round_half_up(parse_number(fields[9]) / ticks_per_second)
        ),
        "end_time": n.from_epoch(
            n.round_half_up(parse_number(fields[10]) / ticks_per_second)
        ),
        "memory_real": check_int_range(int(parse_number(fields[37]) * 2**20)),
        "memory_virtual": check_int_range(int(parse_number(fields[42]))),
        "processors": n.small_integer(fields[34]) if options.get("mpi") else 0,
        "node_count": 0,
    }
    require(
        min(event["wall_duration"], event["cpu_duration"]) >= 0
        and event["end_time"] > n.EPOCH
    )
    return event


def slurm(line, options, scaling):
    fields = n.strip(line).split("|")
    if fields[14] not in (
        "CANCELLED",
        "COMPLETED",
        "FAILED",
        "NODE_FAIL",
        "PREEMPTED",
        "TIMEOUT",
    ):
        return None
    zone = ZoneInfo(options.get("time_zone") or "UTC")

    def parse_to_utc(text):
        return n.parse_naive_timestamp(text) - zone.utcoffset(
            n.parse_naive_timestamp(text)
        )

    def parse_memory_kb(text):
        return (
            check_int_range(
                int(parse_number(text[:-1]) * 1024 ** "KMGTP".index(text[-1]))
            )
            if text
            else None
        )

    return _validate_event(
        job_name=value(fields[0]),
        local_user_id=value(fields[2]),
        local_user_group=value(fields[3]),
        queue=value(fields[8]),
        wall_duration=n.clock(fields[6]),
        cpu_duration=n.clock(fields[7]) if ":" in fields[7] else integer(fields[7]),
        start_time=parse_to_utc(fields[4]),
        end_time=parse_to_utc(fields[5]),
        memory_real=parse_memory_kb(fields[12]),
        memory_virtual=parse_memory_kb(fields[13]),
        processors=n.small_integer(fields[9]),
        node_count=n.small_integer(fields[10]),
    )


def htcondor(line, options, scaling):
    fields = n.strip(line).split("|")
    factor = parse_number(fields[10]) if len(fields) > 10 and fields[10] else 1.0
    return {
        "job_name": require(value(fields[0])),
        "local_user_id": value(fields[1]),
        "wall_duration": check_int_range(int(integer(fields[2]) * factor)),
        "cpu_duration": check_int_range(
            int((integer(fields[3]) + integer(fields[4])) * factor)
        ),
        "start_time": n.from_epoch(integer(fields[5])),
        "end_time": n.from_epoch(integer(fields[6])),
        "memory_real": integer(fields[7]),
        "memory_virtual": integer(fields[8]),
        "processors": n.small_integer(fields[9]),
        "node_count": 0,
    }


def gateway(line, options, scaling):
    fields = dict(
        token.split("=", 1) for token in reversed(line.split('"')) if len(token) >= 2
    )
    submitted_at = n.iso_time(fields["timestamp"])
    return {
        "ce": require(value(fields["ceID"])),
        "lrms_id": require(value(fields["lrmsID"])),
        "submitted_at": submitted_at,
        "global_job_id": value(fields["jobID"]),
        "fqan": value(fields["userFQAN"]),
        "global_user_name": value(fields["userDN"]),
        **{
            name: value(text)
            for name, text in n.parse_vo_fields(fields["userFQAN"]).items()
        },
        "valid_from": submitted_at - timedelta(days=1),
        "valid_until": submitted_at + timedelta(days=28),
    }


FORMATS = {
    parser.__name__: parser for parser in (pbs, lsf, sge, slurm, htcondor, gateway)
}


def parse_line(row, multipliers, log_format=None):
    """Return the row with its parse outcome and, on success, the parsed fields."""
    try:
        parser = FORMATS[log_format or row["log_format"]]
        scaling = multipliers.get(row["site"], {})
        record = parser(row["line_text"], row["parser_options"] or {}, scaling)
    except n.PARSE_ERRORS:
        return {**row, "outcome": "failed"}
    return (
        {**row, "outcome": "parsed", **record}
        if record
        else {**row, "outcome": "ignored"}
    )


def open_file(file):
    """Return the file row with ``content_hash`` and ``lines``, or with ``action`` if skipped."""
    prefix = "blahp.log" if file["log_format"] == "gateway" else "acct-"
    if not file["file_path"].split("/")[-1].startswith(prefix):
        return {**file, "action": "unmatched"}
    hash_input = content = file["file_bytes"]
    try:
        if content.startswith(b"\x1f\x8b"):
            hash_input = content = gzip.decompress(content)
        elif content.startswith(b"BZh"):
            content = bz2.decompress(content)
    except (EOFError, OSError, ValueError, zlib.error):
        return {**file, "action": "unreadable"}
    lines = content.decode(errors="replace").split("\n")
    lines = lines if lines[-1] else lines[:-1]
    return {**file, "content_hash": hashlib.md5(hash_input).hexdigest(), "lines": lines}


def _validate_event(**event):
    require(event["job_name"] and event["end_time"] >= event["start_time"])
    require(event["wall_duration"] >= 0 and event["cpu_duration"] >= 0)
    return event
