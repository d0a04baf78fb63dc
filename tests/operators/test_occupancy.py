"""Tests for core occupancy per site and day."""

from datetime import date, datetime

from gridtally.operators.occupancy import core_occupancy
from tests.samples import make_jobs
from tests.support import values


def test_handles_multi_day_jobs_midnight_boundaries_and_consecutive_jobs(spark):
    def make_job_row(start, end, processors):
        return {
            "start_time": f"2024-03-{start}",
            "end_time": f"2024-03-{end}",
            "processors": processors,
        }

    jobs_df = make_jobs(
        spark,
        make_job_row("01 23:00", "04 00:00", 2),
        make_job_row("03 10:00", "03 11:00", 4),
        make_job_row("03 11:00:00.9", "03 12:00", 4),
        make_job_row("06 23:00", "07 01:00", None),
        make_job_row("08 00:00", "08 00:00:01", -3),
        make_job_row("09 10:00:00.1", "09 10:00:00.9", 8),
    )
    assert [row[1:] for row in values(core_occupancy(jobs_df))] == [
        (date(2024, 3, 1), 1, 7200, 2, datetime(2024, 3, 1, 23)),
        (date(2024, 3, 2), 1, 172_800, 2, datetime(2024, 3, 2)),
        (date(2024, 3, 3), 3, 201_600, 6, datetime(2024, 3, 3, 10)),
        (date(2024, 3, 6), 1, 3600, 1, datetime(2024, 3, 6, 23)),
        (date(2024, 3, 7), 1, 3600, 1, datetime(2024, 3, 7)),
        (date(2024, 3, 8), 1, 1, 1, datetime(2024, 3, 8)),
    ]
