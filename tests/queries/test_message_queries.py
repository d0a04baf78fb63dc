"""Tests comparing message queue queries with the row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest

from gridtally.model.tables import REJECTED_MESSAGES
from gridtally.queries import messages, usage_sql
from tests.plain import feeds as plain_feeds
from tests.plain import messages as plain
from tests.plain import notations
from tests.support import assert_matches_sql, assert_same_rows

TEXT_KINDS = ("job", "summary", "normalised", "sync", "cloud", "cloud_summary")


def queue(folder):
    return plain.load(folder.rows("queue_messages"))[0]


def decoded(folder, kinds):
    matching_messages = (
        message for message in queue(folder) if message["kind"] in kinds
    )
    return [record for message in matching_messages for record in plain.decode(message)]


def get_accepted_records(folder, *kinds):
    records = plain.load(folder.rows("queue_messages"))[1]
    return [
        {**row, "record_kind": row["kind"]} for row in records if row["kind"] in kinds
    ]


def test_routing_matches_reference(spark, folder):
    routed_df = messages.route_messages(spark, folder.path)
    assert_same_rows(routed_df.drop("reason"), queue(folder))
    assert routed_df.filter("(kind = 'unknown') != (reason IS NOT NULL)").isEmpty()


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (messages.decode_text_records, TEXT_KINDS),
        (messages.decode_job_xml, ["job_xml"]),
        (messages.decode_storage_xml, ["storage_xml"]),
        (messages.decode_summary_xml, ["summary_xml"]),
    ],
)
def test_decoding_matches_reference(spark, folder, query, kinds):
    assert_same_rows(query(spark, folder.path), decoded(folder, kinds))


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (messages.validate_job_records, ["job", "job_xml"]),
        (messages.validate_summary_records, ["summary", "normalised"]),
    ],
)
def test_validation_matches_reference(spark, folder, query, kinds):
    assert_same_rows(
        query(spark, folder.path), map(plain.validate, decoded(folder, kinds))
    )


def test_storage_attributes_match_reference(spark, folder):
    namespace = plain.NAMESPACES["storage_xml"]
    expected = []
    for message in (
        message for message in queue(folder) if message["kind"] == "storage_xml"
    ):
        root = ElementTree.fromstring(message["body"].strip())
        elements = root.iter(f"{namespace}StorageUsageRecord")
        for record, element in zip(plain.decode(message), elements, strict=True):
            attrs = (
                element.iter(f"{namespace}GroupAttribute")
                if record["verdict"] == "ok"
                else ()
            )
            pairs = (
                (attr.get(f"{namespace}attributeType"), attr.text) for attr in attrs
            )
            custom_attrs = (
                map(notations.value, p)
                for p in pairs
                if p[0] not in ("subgroup", "role")
            )
            expected += [
                {
                    **record,
                    "attribute_no": i,
                    "attribute_type": attr_type,
                    "attribute_value": text,
                }
                for i, (attr_type, text) in enumerate(custom_attrs, 1)
            ]
    assert_same_rows(messages.decode_storage_attributes(spark, folder.path), expected)


def test_load_report_matches_reference(spark, folder):
    loaded_messages, records = plain.load(folder.rows("queue_messages"))
    retained_counts = Counter(
        {
            plain.get_upsert_key(record): record["message_id"] for record in records
        }.values()
    )
    report_df = messages.load_message_queue(spark, folder.path)
    expected = (
        {**message, "records_kept": retained_counts[message["message_id"]]}
        for message in loaded_messages
    )
    assert_same_rows(report_df.drop("error"), expected)
    assert report_df.filter("(outcome = 'accepted') != (error IS NULL)").isEmpty()


def test_message_status_per_signer(spark, folder):
    received_times = defaultdict(list)
    for message in queue(folder):
        state = (
            "incoming"
            if message["received_at"] >= datetime(2024, 6, 1)
            else message["outcome"]
        )
        received_times[message["signer"], state].append(message["received_at"])
    report_df = messages.report_message_status(spark, folder.path)
    expected = (
        (*key, len(times), min(times), max(times))
        for key, times in received_times.items()
    )
    assert_same_rows(report_df, (dict(zip(report_df.columns, row)) for row in expected))


def test_cpu_report_from_raw_messages(spark, folder):
    assert_matches_sql(
        messages.messages_to_cpu_report(spark, folder.path),
        folder,
        usage_sql.SITE_VO_CPU,
        job_records=get_accepted_records(folder, "job", "job_xml"),
        summary_records=get_accepted_records(folder, "summary", "normalised"),
    )


def test_cloud_usage_from_raw_messages(spark, folder, warehouse, monkeypatch):
    monkeypatch.setattr(messages, "new_warehouse", lambda _: warehouse)
    usage_df = messages.messages_to_cloud_usage(spark, folder.path)
    quarantined_df = (
        warehouse[REJECTED_MESSAGES].read().select("message_id", "signer", "body")
    )
    assert_same_rows(
        quarantined_df, (row for row in queue(folder) if row["outcome"] == "rejected")
    )
    assert_matches_sql(
        usage_df,
        folder,
        usage_sql.SITE_VO_CLOUD,
        vm_records=get_accepted_records(folder, "cloud"),
    )


def test_storage_usage_from_raw_messages(spark, folder):
    usage_df = messages.messages_to_storage_usage(spark, folder.path)
    records = get_accepted_records(folder, "storage_xml")
    assert_matches_sql(
        usage_df, folder, usage_sql.STORAGE_USAGE, storage_records=records
    )


def test_trusted_publishers_and_signer_screening_match_reference(spark, folder):
    trusted_dns = plain_feeds.count_trusted_dns(folder.rows("site_feeds"))
    expected_publishers = (
        {"dn": dn, "copies": copies} for dn, copies in trusted_dns.items()
    )
    assert_same_rows(
        messages.build_trusted_publishers(spark, folder.path), expected_publishers
    )
    received_times = defaultdict(list)
    for message in queue(folder):
        received_times[message["signer"]].append(message["received_at"])
    screened_df = messages.screen_message_signers(spark, folder.path)
    expected = (
        (signer, signer in trusted_dns, len(times), max(times))
        for signer, times in received_times.items()
    )
    assert_same_rows(
        screened_df, (dict(zip(screened_df.columns, row)) for row in expected)
    )
