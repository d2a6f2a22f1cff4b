"""Score a stream of prediction requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from velotally.ml.base import load_model
from velotally.ml.serving import daily_serving_statistics, score_requests
from velotally.sources import schemas
from velotally.sources.dated import DatePartitionedTable
from velotally.sources.tables import Tables
from velotally.streaming.job import StreamJob


class ScoringJob(StreamJob):
    """Maintains one row per request in ``results`` and daily aggregates in ``statistics``.

    A retry keeps the original request timestamp, so it is deduplicated in the same date partition
    however late it arrives. The first result is kept, even if the job restarts with another model.
    """

    def __init__(self, tables: Tables, model_path: str, days_per_partition: int = 1):
        super().__init__(tables)
        make_table = partial(DatePartitionedTable, tables, days=days_per_partition)
        self.results = make_table("results", schemas.REQUEST_RESULTS, "requested_at")
        self.statistics = make_table(
            "statistics", schemas.SERVING_STATISTICS, "request_date"
        )
        self._model = load_model(tables.spark, model_path)

    def _with_new_answers(self, existing: DataFrame, requests: DataFrame) -> DataFrame:
        new_requests = requests.join(existing, "request_id", "left_anti")
        return existing.union(
            score_requests(self._model, new_requests).select(*existing.columns)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_partitions = self.results.upsert(
            batch_id, batch_df, self._with_new_answers
        )
        self.statistics.replace_partitions(daily_serving_statistics(updated_partitions))
