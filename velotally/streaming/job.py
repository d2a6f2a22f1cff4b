"""Base class for streaming jobs.

Rows can arrive months late and must not be dropped, so a watermark could never evict Spark's
aggregation state. The jobs store their state in Parquet instead and process each batch idempotently.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velotally.sources.tables import Tables

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job with a dedicated directory for its tables and checkpoint."""

    def __init__(self, tables: Tables):
        self.tables = tables

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger options, resuming from the last checkpoint."""
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.tables.folder}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df, availableNow=True)
        query.awaitTermination()
        for progress in query.recentProgress:
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            log.info("Took in batch %d %s", progress.batchId, metrics or "")
