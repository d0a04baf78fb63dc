"""Shared CLI options and helpers that build library configuration from parsed arguments."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.model import inputs
from gridtally.model.wire import DEFAULT_DIALECT, Dialect
from gridtally.plans import unload
from gridtally.plans.load_messages import LoaderOptions
from gridtally.sources.feeds import ingest_host_multipliers
from gridtally.sources.log_formats import LogFormat, built_in_formats
from gridtally.sources.tables import read_parquet
from gridtally.streaming.service import utc_now

Option = tuple[str, dict]


def option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


WAREHOUSE = option("warehouse", "the folder of the stored tables")
OUTGOING = option("outgoing", "the folder for the messages")
AS_OF = option("--as-of", "the time to take as now", type=utc_time)
FEEDS = option("--feeds", "Parquet table of site feeds")
MONTHS = option(
    "--months", "full months to keep besides this one", type=int, required=True
)
LOCAL_JOBS = flag_option("--local-jobs", "include work that bypassed the grid")
FOLD_CASE = flag_option(
    "--fold-case", "count names in jobs that differ only in case as one"
)
SIGNER = option(
    "--files-from", "as --files, with the signer of those that have none", dest="signer"
)
DIALECT_OPTIONS = (
    option(
        "--header-prefix",
        "start of message headers",
        default=DEFAULT_DIALECT.header_prefix,
    ),
    option(
        "--namespace-root",
        "start of XML namespaces",
        default=DEFAULT_DIALECT.namespace_root,
    ),
)
LOADER_OPTIONS = (
    *DIALECT_OPTIONS,
    flag_option(
        "--accept-summary-xml",
        "load aggregated XML records, which are otherwise rejected",
    ),
    flag_option("--no-archive", "log accepted messages without their bodies"),
    FOLD_CASE,
    SIGNER,
)
PUBLISHING_OPTIONS = (
    *DIALECT_OPTIONS,
    LOCAL_JOBS,
    flag_option("--xml", "write XML in place of text"),
    flag_option("--withhold-users", "hide users' certificate names"),
    flag_option("--name-users", "name users and communities in XML summaries"),
    option("--include-vos", "send only these communities", nargs="+"),
    option("--exclude-vos", "send all but these communities", nargs="+"),
    flag_option("--all", "send everything, not only what is new"),
    option(
        "--gap",
        "send the jobs from a first to a last day",
        nargs=2,
        type=date.fromisoformat,
    ),
)


def get_as_of_time(args: Namespace) -> datetime:
    return args.as_of or utc_now()


def dialect(args: Namespace) -> Dialect:
    return Dialect(args.header_prefix, args.namespace_root)


def feeds(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_parquet(spark, args.feeds, inputs.SITE_FEEDS) if args.feeds else None


def get_log_formats(spark: SparkSession, args: Namespace) -> list[LogFormat]:
    return built_in_formats(
        ingest_host_multipliers(feeds(spark, args)) if args.feeds else None
    )


def get_loader_options(args: Namespace) -> LoaderOptions:
    return LoaderOptions(
        dialect(args),
        args.accept_summary_xml,
        archive_bodies=not args.no_archive,
        fold_case=args.fold_case,
    )


def destination(args: Namespace) -> unload.Destination:
    return unload.Destination(
        args.outgoing,
        xml=args.xml,
        include_vos=args.include_vos,
        exclude_vos=args.exclude_vos,
        local_jobs=args.local_jobs,
        withhold_users=args.withhold_users,
        name_users_in_xml_summaries=args.name_users,
        dialect=dialect(args),
    )


def interval(args: Namespace) -> str:
    if args.gap:
        return unload.GAP
    return unload.ALL if args.all else unload.LATEST
