import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from gridtally.llm.web.warc import index_archives, read_archives, write_archives
from gridtally.llm.web.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.support import make_df, collect_sorted, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 6, 15)


def sample_records(level):
    headers = (
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{i}>"} for i in range(3)
    )
    return [
        encode_record(header, b"payload %d" % i, level)
        for i, header in enumerate(headers)
    ]


def entries(archive, limit=10**6):
    return list(recover_records(pa.BufferReader(archive), limit))


def test_round_trip_with_revisits(spark, tmp_path):
    big, small = "é" * 50, "x" * 99
    nested_record = sample_records(None)[0].decode()
    long_text = prose(random.Random(1), 200_000)
    rows = [
        (7, "http://a/", big),
        (3, "http://b/ c\r\nX: y", big),
        (None, None, big),
        (1, "u", small),
    ]
    rows += [
        (2, "u", small),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", nested_record),
        (8, "u", long_text),
        (8, "u", long_text),
    ]
    output_dir = str(tmp_path / "web archives 100%")
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGE_SCHEMA), "digest", "payload", "holder"
    )
    assert sum(
        row.records for row in write_archives(pages, output_dir, CAPTURED_AT).collect()
    ) == len(rows)
    index, gaps = index_archives(read_archives(spark, output_dir))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (7, None)
        type_and_ref = ("revisit", 3) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    actual = index.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        make_expected_row(row[0], row[2]) for row in rows
    )
    assert {row.url for row in actual} == {
        "u",
        "http://a/",
        "http://b/%20c%0D%0AX:%20y",
        "about:blank",
    }
    assert gaps.collect() == []
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(big.encode()) == 1
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir, CAPTURED_AT)


def test_reports_gaps_and_keeps_revisit_of_corrupt_response(spark, tmp_path):
    rows = [(1, "u", "a" * 100), (2, "u", "a" * 100), (3, "u", "b")]
    write_archives(
        make_df(spark, rows, PAGE_SCHEMA).coalesce(1), str(tmp_path), CAPTURED_AT
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Simulate corruption in the first gzip member.
    path.write_bytes(path.read_bytes()[:40] + b"????" + path.read_bytes()[44:])
    index, gaps = index_archives(read_archives(spark, str(tmp_path)))
    assert collect_sorted(index, "record_type", "payload_bytes") == [
        ("revisit", None),
        ("response", 1),
    ]
    assert collect_sorted(gaps, "offset", "length") == [
        (0, collect_sorted(index, "offset")[0])
    ]


@pytest.mark.parametrize("level", [1, None])
def test_truncated_record_does_not_affect_adjacent_records(level):
    first, second, third = sample_records(level)
    for prefix_len in range(1, len(second)):
        before, gap, after = entries(first + second[:prefix_len] + third)
        assert (before.payload, after.payload) == (b"payload 0", b"payload 2")
        assert (gap.offset, gap.length) == (len(first), prefix_len)
        assert entries(first + second[:prefix_len])[-1].length == prefix_len


@pytest.mark.parametrize("level", [1, None])
def test_single_byte_corruption_never_yields_wrong_payload(level):
    first, second, third = sample_records(level)
    for pos in range(len(second)):
        archive = (
            first
            + second[:pos]
            + bytes([second[pos] ^ 0x55])
            + second[pos + 1 :]
            + third
        )
        recovered = entries(archive)
        payloads = [entry.payload for entry in recovered if isinstance(entry, Record)]
        assert payloads in (
            [b"payload 0", b"payload 2"],
            [b"payload 0", b"payload 1", b"payload 2"],
        )
        assert sum(entry.length for entry in recovered) == len(archive)


def test_spurious_record_markers_in_long_noise_yield_single_gap():
    noise = (random.Random(2).randbytes(8190) + b"\x1f\x8b\x08WARC/1.0\r\n") * 5
    gap, uncompressed, compressed = entries(
        noise + sample_records(None)[0] + sample_records(1)[1]
    )
    assert gap == Gap(0, len(noise), "version line is missing")
    assert (uncompressed.payload, compressed.payload) == (b"payload 0", b"payload 1")


def test_reads_and_validates_third_party_records():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: 3\r\n"
    record += b"WARC-Payload-Digest: sha1:%s\r\n\r\nabc\r\n\r\n" % digest
    assert [
        entry.fields["warc-record-id"] for entry in entries(gzip.compress(record * 2))
    ] == ["<urn:x>"] * 2
    assert entries(record.replace(b"abc", b"abd"))[0].problem == "digest does not match"
    assert (
        entries(gzip.compress(record * 9), limit=500)[0].problem
        == "record is too large"
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_archives(
            make_df(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
        ).collect()
        == []
    )
    assert [
        df.collect() for df in index_archives(read_archives(spark, str(tmp_path)))
    ] == [[], []]
