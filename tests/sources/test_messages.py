"""Tests for routing and decoding text and XML messages."""

from datetime import datetime

from gridtally.model import wire
from gridtally.sources.messages import ingest_records
from gridtally.sources.routing import classify_messages, route_messages
from tests import samples
from tests.samples import (
    JOB_XML,
    STORAGE_XML,
    SUMMARY_XML,
    make_job_message,
    queue,
    summary_message,
)
from tests.support import values


def decode(spark, kind, *bodies):
    records_df = ingest_records(queue(spark, *bodies), [kind])
    return records_df.orderBy("message_id", "record_no").collect()


def test_classifies_messages_by_header_or_namespace(spark):
    kind_by_body = {
        "\n ACCT-individual-job-message : v0.1\rSite: A": "job",
        "ACCT-summary-job-message: v0.2": "summary",
        "ACCT-summary-job-message: v0.3 ": "normalised",
        "ACCT-summary-job-message: v0.4": "unknown",
        "ACCT-sync-message": "unknown",
        "acct-cloud-message: v0.4": "unknown",
        "": "unknown",
        f"\n<?xml version='1.0' encoding='ISO-8859-1'?>{JOB_XML}": "job_xml",
        JOB_XML[:-1]: "unknown",
        STORAGE_XML: "storage_xml",
        SUMMARY_XML: "summary_xml",
        "<UsageRecord/>": "unknown",
    }
    messages_df = queue(spark, *kind_by_body)
    redelivered_df = messages_df.union(messages_df)
    routed_df = classify_messages(redelivered_df).join(messages_df, "message_id")
    assert values(routed_df, "body", "kind") == sorted(kind_by_body.items())


def test_custom_dialect_overrides_headers_and_namespaces(spark):
    dialect = wire.Dialect("MY.GRID", "urn:my/")
    default_bodies = [make_job_message({}), JOB_XML]
    custom_bodies = [
        b.replace("ACCT", "MY.GRID").replace(samples.NAMESPACE_ROOT, "urn:my/")
        for b in default_bodies
    ]
    records_df = ingest_records(
        queue(spark, *custom_bodies, *default_bodies), [wire.JOB, wire.JOB_XML], dialect
    )
    assert values(records_df, "message_id", "verdict") == [(1, "ok"), (2, "ok")]


def test_text_decoder_reports_first_validation_error(spark):
    fields_by_error = {
        "bad_line: a line has no colon": {"Queue": "q\n\nColour: red"},
        "unknown_field: Site,Queue": {"Site,Queue": "x", "Site": None},
        "missing_field: Site": {"Site": "Null", "Processors": "many"},
        "bad_value: Processors": {"Processors": 2**31},
        "bad_value: EndTime": {"EndTime": "2024-03-01T09:00:00"},
        None: {"UpdateTime": "whenever", "MemoryReal": "None"},
    }
    records = decode(spark, wire.JOB, make_job_message(*fields_by_error.values()))
    assert [record.error for record in records] == list(fields_by_error)


def test_text_decoder_accepts_whitespace_and_duplicate_fields(spark):
    body = make_job_message(
        {"Processors": "many", " Processors\t": " 4\x0c", "Queue": "a: b"}
    )
    (record,) = decode(spark, wire.JOB, body.replace("\n", "\r\n") + " \r%%%%")
    assert (record.record_no, record.processors, record.queue) == (1, 4, "a: b")
    assert (record.filled_fields, record.start_time) == (8, datetime(2024, 3, 1, 8))


def test_decodes_job_xml(spark):
    with_total, without_total = decode(
        spark, wire.JOB_XML, JOB_XML, JOB_XML.replace('"all"', '"system"')
    )
    assert (
        with_total.wall_duration,
        with_total.cpu_duration,
        without_total.cpu_duration,
    ) == (86400, 3, 1)
    assert (with_total.vo, with_total.vo_group, with_total.vo_role) == (
        "vo1",
        "/vo1/a",
        "Role=r",
    )
    assert (with_total.global_user_name, with_total.infrastructure_type) == (
        "/CN=R&D",
        "grid",
    )
    assert with_total.end_time == datetime(2024, 2, 22, 14, 58, 45)


def test_decodes_storage_xml_at_any_nesting_depth(spark):
    (record,) = decode(spark, wire.STORAGE_XML, STORAGE_XML)
    assert (record.record_id, record.site, record.role_name) == ("r1", "A", "admin")
    assert record.group_attributes == [
        ("authority", "/O=Grid/CN=auth"),
        (None, "untyped"),
    ]


def test_decodes_summary_xml_with_mixed_namespaces(spark):
    (record,) = decode(spark, wire.SUMMARY_XML, SUMMARY_XML)
    assert (record.vo, record.vo_role, record.infrastructure_type) == (
        "vo1",
        "Role=r",
        "Grid",
    )
    assert (record.normalised_wall_duration, record.number_of_jobs) == (172800, 4)


def test_xml_external_entities_are_not_resolved(spark, tmp_path):
    # Synthetic XML external entity (XXE) attack payload.
    (tmp_path / "private").write_text("A")
    doctype = f'<!DOCTYPE x [<!ENTITY e SYSTEM "{(tmp_path / "private").as_uri()}">]>'
    routed_df = route_messages(queue(spark, doctype + JOB_XML.replace(">A<", ">&e;<")))
    assert values(routed_df, "kind") == ["unknown"]
