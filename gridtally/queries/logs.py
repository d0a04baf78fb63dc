"""Queries on scheduler and gateway log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.model.tables import EVENTS, SUBMISSIONS
from gridtally.operators import matching, quality, reports, summaries
from gridtally.operators.dedup import first_received
from gridtally.sources import log_lines
from gridtally.sources.feeds import ingest_host_multipliers
from gridtally.sources.log_formats import LogFormat, built_in_formats
from gridtally.sources.tables import read_input
from gridtally.store.scratch import materialise, new_folder


def parse_pbs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PBS line's parse outcome and any parsed event, with node and core counts."""
    return _parse(spark, data_dir, "pbs").drop("queue")


def parse_lsf_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LSF line's parse outcome and any parsed event."""
    return _parse(spark, data_dir, "lsf").drop("local_user_group")


def parse_sge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Grid Engine line's parse outcome and any event, scaled by host multipliers."""
    return _parse(spark, data_dir, "sge", load_site_formats(spark, data_dir)).drop(
        "queue"
    )


def parse_slurm_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SLURM line's parse outcome and any parsed event, in UTC and kilobytes."""
    return _parse(spark, data_dir, "slurm")


def parse_htcondor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HTCondor line's parse outcome and any parsed event, scaled by its multiplier."""
    return _parse(spark, data_dir, "htcondor").drop("local_user_group", "queue")


def parse_gateway_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway line's parse outcome and any parsed submission and matching window."""
    return _parse(spark, data_dir, "gateway")


def extract_host_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU and wall time multipliers for each execution host."""
    return ingest_host_multipliers(read_input(spark, data_dir, "site_feeds"))


def report_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, ignored and failed lines per log file, and write failure reasons to Parquet."""
    outcome_counts = materialise(
        quality.count_lines_by_outcome(_ingest_all_logs(spark, data_dir))
    )
    quality.count_failures(outcome_counts).write.parquet(
        new_folder(spark, "parse-failures")
    )
    return quality.report_ingest_quality(outcome_counts)


def report_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by log file and reason, to distinguish truncation from misconfiguration."""
    return quality.count_failures(
        quality.count_lines_by_outcome(_ingest_all_logs(spark, data_dir))
    )


def profile_log_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each format can parse per log file, to detect the file's actual format."""
    return quality.profile_log_formats(
        _lines(spark, data_dir), load_site_formats(spark, data_dir)
    )


def logs_to_cpu_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grid CPU hours per site, VO and month directly from raw log lines."""
    ingested = _ingest_all_logs(spark, data_dir).withColumnRenamed(
        "line_id", "arrival_seq"
    )
    jobs = matching.join_grid_jobs(
        first_received(log_lines.select_events(ingested), EVENTS),
        first_received(log_lines.select_submissions(ingested), SUBMISSIONS),
        matching.build_rating_periods(read_input(spark, data_dir, "spec_history")),
    )
    return reports.report_site_vo_cpu(summaries.summarise_jobs_normalised(jobs))


def load_site_formats(spark: SparkSession, data_dir: str) -> list[LogFormat]:
    """Return the built-in log formats, configured with host multipliers from the site feeds."""
    return built_in_formats(extract_host_multipliers(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "log_lines")


def _ingest_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.ingest_mixed_logs(
        _lines(spark, data_dir), load_site_formats(spark, data_dir)
    )


def _parse(
    spark: SparkSession,
    data_dir: str,
    name: str,
    formats: list[LogFormat] | None = None,
) -> DataFrame:
    lines = _lines(spark, data_dir).filter(col("log_format") == name)
    parser_input = lines.select("line_id", "site", "parser_options", "line_text")
    return log_lines.ingest_logs(parser_input, name, formats).drop(
        "site", "parser_options"
    )
