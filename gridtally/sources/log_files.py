"""Log file discovery and reading. Tasks stream files in blocks to limit memory use."""

import bz2
import gzip
import hashlib
import sys
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_like,
    split,
    startswith,
    substring_index,
)

from gridtally.sources.folders import (
    ACCESS_ERRORS,
    deal_files,
    expand,
    list_files,
    open_file,
)
from gridtally.store.scratch import materialise

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1024 * 1024

# Magic bytes of the supported compression formats.
_GZIP_MAGIC = b"\x1f\x8b"
_BZIP2_MAGIC = b"BZh"

FILE = ("source_id", "file_path")
FILE_VERSION_KEY = ["folder", "file_path", "file_size", "modified_ns"]

_BAD_FILE_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile, *ACCESS_ERRORS)
_BAD_BZIP2_MESSAGE = "Invalid data stream"


def list_log_files(folders: DataFrame) -> DataFrame:
    """Run ``list_files`` once on ``inputs.LOG_FOLDERS`` rows, eagerly materialising the result.

    Adds ``matched``: whether the file name starts with ``name_prefix`` or, if no prefix is set,
    with a match of ``name_pattern``. A folder that cannot be listed always matches.
    """
    file_name = substring_index("file_path", "/", -1)
    is_matched = isnotnull("error") | coalesce(
        startswith(file_name, "name_prefix"),
        regexp_like(file_name, concat(lit(r"\A(?:"), "name_pattern", lit(")"))),
        lit(True),
    )
    files = list_files(folders).withColumn("matched", is_matched)
    return materialise(files.drop("recursive", "name_prefix", "name_pattern"))


def fingerprint_files(files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Read each matched file in full and add its ``content_hash``, or an ``error`` on failure.

    Gzip files are hashed after decompression, so the hash is stable across log rotation. Files in
    ``known`` with the same path, size and modification time reuse that hash without being opened.
    """
    if known is None:
        with_known_hash = files.withColumn("known_hash", lit(None).cast("string"))
    else:
        known_hashes = known.groupBy(FILE_VERSION_KEY).agg(
            F.min("content_hash").alias("known_hash")
        )
        with_known_hash = files.join(known_hashes, FILE_VERSION_KEY, "left")
    needs_hash = expr("matched AND known_hash IS NULL AND error IS NULL")
    flagged_files = deal_files(with_known_hash).withColumn("wanted", needs_hash)
    output_fields = {"content_hash": pa.string(), "problem": pa.string()}
    return (
        expand(
            flagged_files,
            _fingerprint_file,
            ["folder", "file_path", "wanted"],
            output_fields,
        )
        .withColumn(
            "content_hash",
            expr("IF(matched, coalesce(known_hash, content_hash), NULL)"),
        )
        .withColumn("error", coalesce("error", "problem"))
        .drop("known_hash", "wanted", "problem")
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per line of each file, adding a 1-based ``line_no`` and ``line_text``.

    A file rotated after it was listed produces a row with ``problem`` set and no line data.
    """
    output_fields = {
        "lines_before": pa.int64(),
        "block": pa.string(),
        "problem": pa.string(),
    }
    blocks = expand(
        deal_files(files),
        _read_blocks,
        ["folder", "file_path", "file_size"],
        output_fields,
    )
    lines = blocks.select(
        "*", posexplode_outer(split("block", "\n")).alias("position", "line_text")
    )
    return lines.selectExpr(
        *files.columns, "lines_before + position + 1 AS line_no", "line_text", "problem"
    )


def _open_decompressed(raw: pa.NativeFile) -> BinaryIO:
    magic = raw.read(len(_BZIP2_MAGIC))
    raw.seek(0)
    if magic.startswith(_GZIP_MAGIC):
        return gzip.GzipFile(fileobj=raw, mode="rb")
    return bz2.BZ2File(raw) if magic == _BZIP2_MAGIC else raw


def _md5(stream: BinaryIO) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    while chunk := stream.read(BLOCK_BYTES):
        digest.update(chunk)
    return digest.hexdigest()


def _compute_content_hash(raw: pa.NativeFile) -> str:
    """Return the MD5 of the decompressed content, or of the compressed bytes for bzip2.

    Ledgers identify bzip2 files by their compressed bytes; decompression only checks integrity.
    """
    stream = _open_decompressed(raw)
    digest = _md5(stream)
    if isinstance(stream, bz2.BZ2File):
        raw.seek(0)
        return _md5(raw)
    return digest


def _fingerprint_file(folder: str, file_path: str, wanted: bool) -> Iterator[tuple]:
    content_hash = error_message = None
    if wanted:
        try:
            with open_file(folder, file_path) as raw:
                content_hash = _compute_content_hash(raw)
        except (*_BAD_FILE_ERRORS, OSError) as error:
            error_message = _describe_file_error(error)
    yield content_hash, error_message


def _read_blocks(folder: str, file_path: str, file_size: int) -> Iterator[tuple]:
    try:
        with open_file(folder, file_path) as raw:
            # Continuing after rotation would record the old content in the ledger without reading it.
            if raw.size() < file_size:
                raise EOFError("The file was rotated during this run.")
            yield from (
                (*block, None) for block in _iter_line_blocks(_open_decompressed(raw))
            )
    except (*_BAD_FILE_ERRORS, OSError) as error:
        yield None, None, _describe_file_error(error)


def _iter_line_blocks(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield ``(line_offset, block)`` for blocks of complete lines, without the trailing newline."""
    line_offset, partial_line = 0, b""
    while chunk := stream.read(BLOCK_BYTES):
        block, newline, partial_line = (partial_line + chunk).rpartition(b"\n")
        if newline:
            yield line_offset, block.decode(errors="replace")
            line_offset += block.count(b"\n") + 1
    if partial_line:
        yield line_offset, partial_line.decode(errors="replace")


def _describe_file_error(error: Exception) -> str:
    """Return the error message for a corrupt or inaccessible file; re-raise any other error."""
    if not isinstance(error, _BAD_FILE_ERRORS) and str(error) != _BAD_BZIP2_MESSAGE:
        raise error
    return str(error)
