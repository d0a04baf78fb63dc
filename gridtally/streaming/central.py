"""Central server streaming services: load messages and keep summaries and usage up to date."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtally.plans.load_messages import (
    DEFAULT_OPTIONS,
    LoaderOptions,
    load_folder,
    load_messages,
)
from gridtally.plans.summarise import apply_job_records, apply_vm_reports
from gridtally.store.warehouse import Warehouse
from gridtally.streaming.service import Service

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_load_messages(
    service: Service, messages: DataFrame, options: LoaderOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Validate messages, quarantine invalid ones and merge the rest into the record tables."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        load_messages(warehouse, batch_df, service.clock(), options)

    return service.start("load_messages", messages, process_batch)


def stream_load_folder(
    service: Service,
    input_dir: str,
    options: LoaderOptions = DEFAULT_OPTIONS,
    default_signer: str | None = None,
) -> StreamingQuery:
    """Run ``load_folder`` whenever message files appear in ``input_dir``.

    The stream acts only as a trigger. The warehouse tracks which files are new, so the service
    and the batch job can alternate on the same directory.
    """

    def process_batch(warehouse: Warehouse, _: DataFrame) -> None:
        load_folder(warehouse, input_dir, service.clock(), options, default_signer)

    reader = service.warehouse.spark.readStream.format("binaryFile").schema(
        _BINARY_FILE_SCHEMA
    )
    # With the default maxFileAge, Spark ignores files more than a week older than the newest one.
    new_files = (
        reader.options(recursiveFileLookup=True, maxFileAge="100000d")
        .load(input_dir)
        .select("path")
    )
    return service.start(
        f"load_folder-{sha256(input_dir.encode()).hexdigest()[:16]}",
        new_files,
        process_batch,
    )


def stream_job_summaries(service: Service, job_records: DataFrame) -> StreamingQuery:
    """Keep the job table and its normalised monthly summaries up to date.

    A correction must retract a job's old values from sums, minima and maxima, which a streaming
    aggregation cannot do. Each batch therefore rebuilds the summaries for the affected months.
    """
    return service.start("job_summaries", job_records, apply_job_records)


def stream_cloud_usage(service: Service, vm_records: DataFrame) -> StreamingQuery:
    """Update each virtual machine's monthly usage from reports that may arrive out of order."""
    return service.start("cloud_usage", vm_records, apply_vm_reports)
