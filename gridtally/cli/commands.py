"""Subcommand handlers. Each runs one job with the parsed arguments and prints any results."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.cli import options
from gridtally.cli.options import (
    AS_OF,
    FEEDS,
    MONTHS,
    OUTGOING,
    WAREHOUSE,
    Option,
    option,
    flag_option,
)
from gridtally.model import inputs, tables
from gridtally.model.columns import to_ddl
from gridtally.plans import (
    deliveries,
    load_messages,
    maintenance,
    name_case,
    parse_logs,
    publishers,
    relay,
    site_accounting,
    summarise,
    unload,
    views,
)
from gridtally.sinks.database import Database, merge_into_database
from gridtally.sources.message_files import list_message_files
from gridtally.sources.tables import read_parquet, read_parquet_stream
from gridtally.store.warehouse import Warehouse
from gridtally.streaming import central, site
from gridtally.streaming.service import Service

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}


def _register_command(name: str, *arguments: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command(
    "create",
    WAREHOUSE,
    option(
        "--parts", "separately rewritten parts of each month", type=int, required=True
    ),
)
def _create_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Set up a warehouse for large tables. Other jobs set up one for small tables themselves."""
    Warehouse(spark, args.warehouse, parts=args.parts)


@_register_command(
    "parse",
    WAREHOUSE,
    option("folders", "JSON lines that describe one log folder each"),
    FEEDS,
    flag_option(
        "--reparse", "read all scheduler logs again and replace the stored events"
    ),
    option("--forget", "first drop this machine's entries from the ledger"),
    AS_OF,
)
def _parse_logs(spark: SparkSession, args: Namespace) -> None:
    """Read folders of scheduler and gateway logs into events and submissions."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.forget:
        parse_logs.clear_machine_ledger(warehouse, args.forget)
    folders_df = spark.read.json(
        args.folders, to_ddl(inputs.LOG_FOLDERS), mode="FAILFAST"
    )
    files_df = parse_logs.parse_log_folders(
        warehouse,
        folders_df,
        options.get_log_formats(spark, args),
        options.get_as_of_time(args),
        args.reparse,
    )
    _show_counts(files_df, "action")


@_register_command(
    "account",
    WAREHOUSE,
    FEEDS,
    option("--ratings", "Parquet table of ratings that replaces the stored history"),
    option(
        "--since",
        "match only months with rows stored after this time",
        type=options.utc_time,
    ),
    option("--outgoing", "publish to this folder"),
    flag_option("--send-summaries", "publish summaries in place of jobs"),
    *options.PUBLISHING_OPTIONS,
    AS_OF,
)
def _run_accounting(spark: SparkSession, args: Namespace) -> None:
    """Update a site's ratings from its feeds, turn its events into jobs, summarise and publish."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.ratings:
        rating_history = read_parquet(spark, args.ratings, inputs.SPEC_HISTORY)
        warehouse[tables.RATING_HISTORY].rebuild(rating_history)
    publish_config = site_accounting.PublishConfig(
        options.destination(args), args.send_summaries, options.interval(args), args.gap
    )
    site_accounting.run_site_accounting(
        warehouse,
        options.get_as_of_time(args),
        feeds=options.feeds(spark, args),
        local_jobs=args.local_jobs,
        publishing=publish_config if args.outgoing else None,
        changed_after=args.since,
    )


@_register_command(
    "load",
    WAREHOUSE,
    option("queue", "Parquet folder of messages"),
    flag_option("--files", "the queue has one message per file"),
    *options.LOADER_OPTIONS,
    AS_OF,
)
def _load_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate queued messages, quarantine the bad and merge the rest into the record tables."""
    warehouse = Warehouse(spark, args.warehouse)
    loader_options = options.get_loader_options(args)
    now = options.get_as_of_time(args)
    if args.files or args.signer:
        outcomes_df = load_messages.load_folder(
            warehouse, args.queue, now, loader_options, args.signer
        )
    else:
        outcomes_df = load_messages.load_queue(
            warehouse, args.queue, now, loader_options
        )
    _show_counts(outcomes_df, "kind", "outcome")


@_register_command(
    "status",
    WAREHOUSE,
    option("queue", "Parquet folder of messages"),
    option("--outgoing", "also count the messages in this outgoing folder"),
)
def _show_queue_status(spark: SparkSession, args: Namespace) -> None:
    """Count a queue's waiting, accepted and rejected messages."""
    sender_status_df = load_messages.queue_status(
        _open_existing_warehouse(spark, args), args.queue
    )
    counts_df = sender_status_df.select("state", "messages")
    if args.outgoing:
        outgoing_df = list_message_files(spark, args.outgoing)
        counts_df = counts_df.union(outgoing_df.selectExpr("'outgoing'", "1"))
    counts_df.groupBy("state").sum().toDF(*counts_df.columns).show()


@_register_command(
    "import",
    WAREHOUSE,
    option("data_dir", "folder of delivered Parquet tables"),
    option(
        "tables",
        "what to load",
        nargs="+",
        choices=[t.name for t in deliveries.INPUT_NAME_BY_TABLE],
    ),
    option("--batches", "load in this many steps", type=int, default=1),
    options.FOLD_CASE,
)
def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Load records that are delivered as typed tables."""
    warehouse = Warehouse(spark, args.warehouse)
    merge_ignoring_case = partial(name_case.merge_jobs_ignoring_case, warehouse)
    for table_spec in map(views.TABLES.get, args.tables):
        merge_fn = (
            merge_ignoring_case
            if args.fold_case and table_spec is tables.JOBS
            else None
        )
        deliveries.load_delivery(
            warehouse[table_spec], args.data_dir, args.batches, merge_fn
        )


@_register_command(
    "summarise",
    WAREHOUSE,
    option("what", "which summaries", choices=(summarise.CPU, summarise.CLOUD)),
    option(
        "--since",
        "only months with records stored after this time",
        type=options.utc_time,
    ),
)
def _rebuild_summaries(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the central CPU or cloud summaries."""
    summarise.summarise(
        _open_existing_warehouse(spark, args), args.what, changed_after=args.since
    )


@_register_command(
    "unload",
    WAREHOUSE,
    option("table", "what to publish", choices=unload.VIEWS),
    OUTGOING,
    *options.PUBLISHING_OPTIONS,
    AS_OF,
)
def _unload_records(spark: SparkSession, args: Namespace) -> None:
    """Publish stored records as messages."""
    unload.unload(
        _open_existing_warehouse(spark, args),
        args.table,
        options.destination(args),
        options.get_as_of_time(args),
        options.interval(args),
        args.gap,
    )


@_register_command("relay", WAREHOUSE, OUTGOING, *options.DIALECT_OPTIONS, AS_OF)
def _relay_jobs(spark: SparkSession, args: Namespace) -> None:
    """Publish all jobs for another server, holding back those that it would reject."""
    jobs_df = _open_existing_warehouse(spark, args)[tables.JOBS].read()
    rejected_df = relay.relay_jobs(
        jobs_df, args.outgoing, options.get_as_of_time(args), options.dialect(args)
    )
    _show_counts(rejected_df, "reason")


@_register_command(
    "report",
    WAREHOUSE,
    option("name", "a table or report", choices=[*views.TABLES, *views.REPORTS]),
    option("--where", "a condition in Spark SQL", default="true"),
    option("--to", "write all rows to this new folder, in place of showing the first"),
    option("--format", "the format to write", default="parquet"),
)
def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Show or write a stored table or a report."""
    report_df = views.read_records(
        _open_existing_warehouse(spark, args), args.name
    ).filter(args.where)
    if args.to:
        report_df.write.save(args.to, args.format, header=True)
    else:
        report_df.show(truncate=False)


@_register_command("anonymise", WAREHOUSE, option("to", "a new folder"))
def _anonymise_cloud_records(spark: SparkSession, args: Namespace) -> None:
    """Write the cloud records with a lasting number in place of each user's name."""
    warehouse = _open_existing_warehouse(spark, args)
    records_df = warehouse[tables.CLOUD_RECORDS].read()
    anonymised_df = maintenance.anonymise_cloud_records(
        warehouse[tables.DIMENSIONS], records_df
    )
    anonymised_df.write.parquet(args.to)


@_register_command(
    "publishers",
    option("feeds", "Parquet table of site feeds"),
    option("to", "a new folder"),
)
def _export_publishers(spark: SparkSession, args: Namespace) -> None:
    """Write the list of certificate names that may publish."""
    publishers.write_trusted_publishers(options.feeds(spark, args), args.to)


@_register_command("expire", WAREHOUSE, MONTHS, AS_OF)
def _expire_jobs(spark: SparkSession, args: Namespace) -> None:
    """Empty the old months of the job table. Their summaries stay."""
    maintenance.expire_jobs(
        _open_existing_warehouse(spark, args), args.months, options.get_as_of_time(args)
    )


@_register_command(
    "migrate",
    WAREHOUSE,
    option("source", "Parquet dump of the old jobs"),
    MONTHS,
    AS_OF,
)
def _migrate_jobs(spark: SparkSession, args: Namespace) -> None:
    """Add an older system's jobs to the job table, and empty its old months."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.migrate_legacy_jobs(
        args.source, warehouse, args.months, options.get_as_of_time(args)
    )


@_register_command(
    "upgrade",
    option("old_dir", "data folder in the old layout"),
    option("new_dir", "data folder to write"),
)
def _upgrade_tables(spark: SparkSession, args: Namespace) -> None:
    """Copy cloud and storage tables from the old layout to the current one."""
    maintenance.upgrade_tables(spark, args.old_dir, args.new_dir)


@_register_command(
    "deliver",
    WAREHOUSE,
    option("url", "JDBC address of the database"),
    option("--text-type", "the SQL type of text columns", default=Database.text_type),
)
def _export_jobs_to_database(spark: SparkSession, args: Namespace) -> None:
    """Merge the job table into a relational database."""
    jobs_df = _open_existing_warehouse(spark, args)[tables.JOBS].read()
    merge_into_database(
        jobs_df, tables.JOBS, Database(args.url, text_type=args.text_type)
    )


@_register_command(
    "stream",
    WAREHOUSE,
    option(
        "service",
        "which one",
        choices=("parse", "match", "site", "load", "summarise", "cloud"),
    ),
    option(
        "inbox", "a folder with a subfolder of Parquet files for each delivered table"
    ),
    flag_option("--files", "for load: the inbox has one message per file"),
    option("--every", "run on, looking for input this often, such as '30 seconds'"),
    option("--files-per-batch", "take at most this many files at a time", type=int),
    FEEDS,
    options.LOCAL_JOBS,
    *options.LOADER_OPTIONS,
    AS_OF,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a job as a service on arriving files, going on from where it last stopped."""
    service = Service(
        Warehouse(spark, args.warehouse),
        args.every,
        lambda: options.get_as_of_time(args),
    )

    def read_input_stream(table_name: str) -> DataFrame:
        input_dir = f"{args.inbox}/{table_name}"
        return read_parquet_stream(
            spark, input_dir, inputs.SCHEMAS_BY_NAME[table_name], args.files_per_batch
        )

    if args.service == "parse":
        query = site.stream_parse_logs(
            service,
            read_input_stream("log_lines"),
            options.get_log_formats(spark, args),
        )
    elif args.service == "match":
        streams = read_input_stream("batch_events"), read_input_stream("submissions")
        rating_history = service.warehouse[tables.RATING_HISTORY].read()
        query = site.stream_match_events(
            service, *streams, rating_history, args.local_jobs
        )
    elif args.service == "site":
        formats = options.get_log_formats(spark, args)
        rating_history = service.warehouse[tables.RATING_HISTORY]
        lines_df = read_input_stream("log_lines")
        query = site.stream_logs_to_jobs(
            service, lines_df, formats, rating_history.read(), args.local_jobs
        )
    elif args.service == "load" and (args.files or args.signer):
        query = central.stream_load_folder(
            service, args.inbox, options.get_loader_options(args), args.signer
        )
    elif args.service == "load":
        queue_df = read_input_stream("queue_messages")
        query = central.stream_load_messages(
            service, queue_df, options.get_loader_options(args)
        )
    elif args.service == "summarise":
        query = central.stream_job_summaries(service, read_input_stream("job_records"))
    else:
        query = central.stream_cloud_usage(service, read_input_stream("vm_records"))
    query.awaitTermination()


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open a warehouse without creating it, so a mistyped path fails instead of looking empty."""
    return Warehouse(spark, args.warehouse, create=False)


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)
