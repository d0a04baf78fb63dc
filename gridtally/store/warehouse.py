"""The root directory for the tables of one site or server."""

from pyspark.sql import SparkSession

from gridtally.model.tables import TableSpec
from gridtally.store import files
from gridtally.store.partitions import MAX_PARTS
from gridtally.store.table import Table

DEFAULT_PARTS = 3
_MARKER_PREFIX = "_GRIDTALLY_PARTS_"


class Warehouse:
    """Provides access to tables by spec: ``warehouse[JOBS].read()``.

    Jobs overwrite data in these tables. To protect unrelated files, the root must be a new or
    empty directory, or one previously initialised by this library.

    ``parts`` is the number of partitions per month, or per hash-partitioned table; a correction
    rewrites one of them. It is fixed at creation. Use 31 in a large warehouse for daily partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        create: bool = True,
        parts: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        if parts is not None and not 1 <= parts <= MAX_PARTS:
            raise ValueError(f"The number of parts must be from 1 to {MAX_PARTS}.")
        names = files.list_names(spark, root)
        if not names and not create:
            raise ValueError(f"There is no warehouse at {root}.")
        if not names:
            names = [f"{_MARKER_PREFIX}{parts or DEFAULT_PARTS}"]
            files.touch(spark, f"{self.root}/{names[0]}")
        marker = next((name for name in names if name.startswith(_MARKER_PREFIX)), None)
        if marker is None:
            raise ValueError(
                f"{root} holds other files and cannot be used as a warehouse."
            )
        self.parts = int(marker.removeprefix(_MARKER_PREFIX))
        if parts not in (None, self.parts):
            raise ValueError(f"{root} was created with {self.parts} parts.")

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.root, self.parts)
