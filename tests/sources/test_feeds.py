"""Tests for extracting host multipliers and DN lists from saved site feeds."""

import json

from gridtally.plans.publishers import write_trusted_publishers
from gridtally.sources.feeds import ingest_host_multipliers
from tests.samples import feeds
from tests.support import values


def make_qhost_feed(**hosts):
    def render_resources(pairs):
        return "".join(
            f'<resourcevalue name="{key}">{text}</resourcevalue>' for key, text in pairs
        )

    hosts_xml = "".join(
        f'<host name="{name}">{render_resources(r)}</host>' for name, r in hosts.items()
    )
    return "qhost", f"<qhost>{hosts_xml}</qhost>"


def test_uses_last_numeric_multiplier_from_latest_feed(spark):
    latest_feed = make_qhost_feed(
        n1=[
            ("cputmult", "1"),
            ("cputmult", " 2.2 "),
            ("cputmult", "x"),
            ("wallmult", "foo"),
        ],
        n2=[("load", "3")],
    )
    feeds_df = feeds(spark, make_qhost_feed(n0=[("wallmult", "5")]), latest_feed)
    assert values(ingest_host_multipliers(feeds_df)) == [("A", "n1", 2.2, None)]


def test_truncated_qhost_feed_yields_no_multipliers(spark):
    valid_feed = make_qhost_feed(n1=[("wallmult", "5")])
    assert ingest_host_multipliers(
        feeds(spark, valid_feed, ("qhost", valid_feed[1][:-3]))
    ).isEmpty()


def test_writes_trusted_dns_and_validation_errors(spark, tmp_path):
    host_dns_xml = "".join(
        f"<HOSTDN>{dn}</HOSTDN>" for dn in (" /a/R&amp;D ", "/b/1", "invalid")
    )
    feeds_df = feeds(
        spark,
        ("registry", f"<results><endpoint>{host_dns_xml}</endpoint></results>"),
        ("registry", "<results><HOSTDN>/c/1</HOSTDN>"),
        ("extra_dns", "# note\n\n/a/R&D\n/b/1\n/B/1"),
        ("banned_dns", " /b/1\r\n"),
    )
    assert values(write_trusted_publishers(feeds_df, str(tmp_path))) == [
        ("/B/1", 1),
        ("/a/R&D", 2),
    ]

    def read_lines(folder):
        return "".join(
            file.read_text() for file in (tmp_path / folder).glob("part-*")
        ).splitlines()

    assert sorted(read_lines("names")) == ["/B/1", "/a/R&D", "/a/R&D"]
    errors = sorted(
        json.loads(line)["problem"].split(":")[0] for line in read_lines("problems")
    )
    assert errors == ["invalid name", "unreadable page"]


def test_default_namespaces_are_ignored(spark, tmp_path):
    kind, qhost_xml = make_qhost_feed(n1=[("wallmult", "5")])
    registry_xml = '<results xmlns="urn:x"><HOSTDN>/a/b</HOSTDN></results>'
    feeds_df = feeds(
        spark,
        (kind, qhost_xml.replace("<qhost>", '<qhost xmlns="urn:x">')),
        ("registry", registry_xml),
    )
    assert values(ingest_host_multipliers(feeds_df)) == [("A", "n1", None, 5)]
    assert values(write_trusted_publishers(feeds_df, str(tmp_path / "list")), "dn") == [
        "/a/b"
    ]
