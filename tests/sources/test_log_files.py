"""Tests for log file discovery, decompression and content hashing."""

import bz2
import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from gridtally.model import inputs
from gridtally.plans.parse_logs import scan_logs
from gridtally.sources.log_files import BLOCK_BYTES, fingerprint_files, list_log_files
from gridtally.store.scratch import materialise
from tests.support import table, values

TEXT = b"one\n\ntwo"


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_log_folder(files, **settings):
        root = tmp_path / "logs [1] 100%"
        for name, content in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(content)
        return table(
            spark, inputs.LOG_FOLDERS, [settings], source_id=1, folder=str(root)
        )

    return write_log_folder


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, ["_log2", "log1"]),
        ({"name_prefix": "log", "name_pattern": "_"}, ["log1"]),
        ({"name_pattern": r"log\d", "recursive": True}, ["log1", "old/2023/log3"]),
    ],
)
def test_filters_match_from_start_of_file_name(folder_of, settings, expected):
    folders_df = folder_of(
        dict.fromkeys(["log1", "_log2", "old/2023/log3"], b""), **settings
    )
    assert values(list_log_files(folders_df).filter("matched"), "file_path") == expected


def test_detects_compression_from_file_content(folder_of):
    files = {
        "plain.gz": TEXT,
        "packed.log": gzip.compress(TEXT),
        "b.bzip2": bz2.compress(TEXT),
    }
    lines_df, unreadable_df = scan_logs(folder_of({**files, "empty": b""}))
    numbered_lines = [(1, "one"), (2, ""), (3, "two")]
    expected = sorted((name, *line) for name in files for line in numbered_lines)
    assert values(lines_df, "file_path", "line_no", "line_text") == expected
    assert unreadable_df.isEmpty()


def test_corrupt_archives_are_reported_and_yield_no_lines(folder_of):
    # The corruption is synthetic.
    corrupt_files = {
        "cut.bz2": bz2.compress(TEXT)[:-4],
        "cut.gz": gzip.compress(TEXT)[:-4],
        "noise.bz2": b"BZh, said the log",
        "noise.gz": b"\x1f\x8b and so on and so forth",
    }
    lines_df, unreadable_df = scan_logs(
        folder_of({**corrupt_files, "latin": b"caf\xe9\r\n"})
    )
    assert values(lines_df, "line_text") == ["caf�\r"]
    assert values(unreadable_df, "file_path") == list(corrupt_files)


def test_reads_lines_and_multibyte_characters_across_block_boundaries(folder_of):
    expected = ["a", "€" * BLOCK_BYTES, *map(str, range(200_000))]
    lines_df, _ = scan_logs(folder_of({"log": "\n".join(expected).encode()}))
    assert lines_df.orderBy("line_no").toArrow()["line_text"].to_pylist() == expected


def test_gzip_rotation_preserves_content_hash(folder_of):
    files = {"a": TEXT, "b": gzip.compress(TEXT), "c": bz2.compress(TEXT)}
    hashes_df = fingerprint_files(list_log_files(folder_of(files)))
    hash_inputs = {**files, "b": TEXT}
    expected = [
        (name, hashlib.md5(content).hexdigest())
        for name, content in hash_inputs.items()
    ]
    assert values(hashes_df, "file_path", "content_hash") == expected


def test_rehashes_only_modified_files(folder_of):
    files_df = list_log_files(folder_of({"grown": TEXT, "same": TEXT}))
    known_df = materialise(files_df.withColumn("content_hash", lit("remembered")))
    hashes_df = fingerprint_files(
        list_log_files(folder_of({"grown": TEXT * 2})), known_df
    )
    expected = [("grown", hashlib.md5(TEXT * 2).hexdigest()), ("same", "remembered")]
    assert values(hashes_df, "file_path", "content_hash") == expected


def test_log_rotated_mid_run_is_reported_as_unreadable(folder_of):
    lines_df, unreadable_df = scan_logs(folder_of({"log": TEXT}))
    folder_of({"log": b""})
    assert lines_df.isEmpty()
    assert values(unreadable_df, "error") == ["The file was rotated during this run."]
