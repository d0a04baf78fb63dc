"""Write pages to WARC archives and read them back, recovering records from corrupt files.

Tasks stream the files directly, so memory use is bounded by record size, not archive size. Folders
must be accessible to PyArrow from every executor: a shared mount, HDFS or an object store.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.core.tasks import MEGABYTE
from gridtally.llm.web.warc_format import Gap, Record, encode_record, recover_records
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store import files
from gridtally.store.scratch import broadcast_if_small, materialise

ENTRY_FIELDS = (
    "path string, offset long, length long, problem string, record_type string, record_id string, "
    "page_id long, url string, date string, refers_to_record string, payload binary"
)
# The standard WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BATCH_BYTES = 8 * MEGABYTE
_ENTRY_BYTES = 1024


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Eagerly write one WARC record per ``(page_id, url, html)`` row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response, and its duplicates become revisits that refer to it. Each task writes one file of
    gzip members to a hidden temporary path and then renames it, so task retries are idempotent.
    ``_SUCCESS`` marks the folder complete. Returns the ``path`` and ``records`` count of each file.

    Null html is written as empty, and long html is never truncated. A null url becomes
    ``about:blank``; spaces and control characters in urls are percent-encoded. Null ids sort last.
    Rows that share an id are all written, and exact duplicate rows produce identical records.
    Extra columns are ignored, and an empty DataFrame produces a folder with no archives.
    """
    spark = pages_df.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    output_uri = files.make_folder(spark, folder)
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = _resolve_location(output_uri)
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(temp_path, None, MEGABYTE) as archive:
            for batch in chain([first_batch], batches):
                for row in batch.to_struct_array():
                    archive.write(_encode_page(date=date, **row.as_py()))
                record_count += len(batch)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{file_name}"], "records": [record_count]}
        )

    records_df = _plan_records(pages_df, min_revisit_bytes)
    manifest_df = materialise(
        records_df.mapInArrow(write_partition, "path string, records long")
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    return manifest_df


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 256 * MEGABYTE
) -> DataFrame:
    """Read the records and corrupt byte ranges of all ``.warc`` and ``.warc.gz`` files under a folder.

    Each record's gzip CRC, version line, header, length and digest are validated. On failure, the
    reader scans for the next valid record. The skipped bytes are quarantined as a gap: a row with
    only ``path``, ``offset``, ``length`` and ``problem``, which is null for valid records.
    A gzip member that decompresses to more than ``max_record_bytes`` is also a gap, so raise that
    limit for files compressed as a single member. A folder with no archives yields no rows.
    """
    schema = StructType.fromDDL(ENTRY_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, location = _resolve_location(path)
            with file_system.open_input_file(location) as archive:
                for entry in recover_records(archive, max_record_bytes):
                    rows.append({"path": path, **_entry_to_row(entry)})
                    buffered_bytes += len(rows[-1].get("payload", b"")) + _ENTRY_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path").mapInArrow(read_partition, schema)


def index_archives(entries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the page index and the gap log in a single pass over the output of ``read_archives``.

    The index has one row per response or revisit: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (SHA-256), ``record_type``, ``refers_to`` (the page id of a revisit's
    response), ``url``, ``path``, ``offset`` and ``length``. A revisit inherits its payload size and
    digest from the referenced response; both are null if that response is missing.
    """
    payload_stats = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    metadata_df = materialise(entries_df.withColumns(payload_stats).drop("payload"))
    responses_df = metadata_df.where("record_type = 'response'")
    response_lookup_df = aggregate_for_skew_join(
        responses_df.withColumn("refers_to_record", col("record_id")),
        ["refers_to_record"],
        F.min(struct(col("page_id").alias("refers_to"), *payload_stats)).alias(
            "response"
        ),
    )
    revisits_df = metadata_df.where("record_type = 'revisit'").drop(*payload_stats)
    resolved_df = revisits_df.join(
        response_lookup_df, "refers_to_record", "left"
    ).select("*", "response.*")
    location_columns = ("path", "offset", "length")
    index_df = resolved_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id", *payload_stats, "record_type", "refers_to", "url", *location_columns
    )
    return index_df, metadata_df.where("problem IS NOT NULL").select(
        *location_columns, "problem"
    )


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record id, payload digest and, for duplicates, canonical record id (``holder``)."""
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records_df = (
        pages_df.select("page_id", make_valid_utf8("url").alias("url"), payload)
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_id")
    candidates_df = records_df.where(octet_length("payload") >= min_revisit_bytes)
    digest_groups_df = candidates_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("pages")
    )
    duplicates_df = digest_groups_df.where("pages > 1").select(
        "digest", col("first.record_id").alias("holder")
    )
    return records_df.join(broadcast_if_small(duplicates_df), "digest", "left")


def _encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    holder: str | None,
    date: str,
) -> bytes:
    is_revisit = holder not in (None, record_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": holder}
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _entry_to_row(entry: Record | Gap) -> dict[str, object]:
    byte_range = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return {**byte_range, "problem": entry.problem}
    page_id = entry.fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        **byte_range,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "page_id": int(page_id) if is_int64 else None,
        "url": entry.fields.get("warc-target-uri"),
        "date": entry.fields.get("warc-date"),
        "refers_to_record": entry.fields.get("warc-refers-to"),
        "payload": entry.payload,
    }


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and path, percent-encoding it first because Spark does not."""
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))
