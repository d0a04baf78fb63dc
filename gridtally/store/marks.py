"""Watermarks that track export progress per table and destination."""

from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import SparkSession

from gridtally.store import files


@dataclass(frozen=True)
class Watermark:
    """The latest ``update_time`` exported to a destination. It never decreases.

    Each timestamp is stored as the name of an empty file, so updates are atomic and concurrent
    jobs cannot overwrite each other's watermarks.
    """

    spark: SparkSession
    folder: str

    def read(self) -> datetime | None:
        """Return the current watermark, or None if it was never set."""
        filenames = files.list_names(self.spark, self.folder)
        return max(map(datetime.fromisoformat, filenames), default=None)

    def advance(self, timestamp: datetime) -> None:
        filename = timestamp.isoformat().replace("-", "").replace(":", "")
        files.touch(self.spark, f"{self.folder}/{filename}")


@dataclass(frozen=True)
class ExportWatermarks:
    """Per-destination export watermarks for one table."""

    spark: SparkSession
    folder: str

    def to(self, destination: str) -> Watermark:
        digest = sha256(destination.rstrip("/").encode()).hexdigest()
        return Watermark(self.spark, f"{self.folder}/export-{digest}")

    def newest(self) -> datetime | None:
        """Return the latest watermark across destinations, or None if nothing was exported."""
        folder_names = files.list_names(self.spark, self.folder)
        timestamps = (
            Watermark(self.spark, f"{self.folder}/{name}").read()
            for name in folder_names
        )
        return max(filter(None, timestamps), default=None)
