"""Shared infrastructure for the streaming services.

Services keep state in warehouse tables rather than Spark's state store, and set no watermark,
so corrections are applied however late they arrive. Spark may replay a micro-batch after a
restart, which is safe because all table writes are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtally.store.warehouse import Warehouse


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention used across the library."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Service:
    """Streaming configuration: the warehouse for tables and checkpoints, and the trigger interval.

    Without an ``interval``, such as "30 seconds", a query processes all available data and stops.
    """

    warehouse: Warehouse
    interval: str | None = None
    clock: Callable[[], datetime] = utc_now

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Warehouse, DataFrame], object],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``."""
        root = self.warehouse.root

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(Warehouse(batch_df.sparkSession, root), batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{root}/_progress/{name}").start()
