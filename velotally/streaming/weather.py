"""Maintain the latest weather for each site from a stream of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velotally.frames import cached
from velotally.sources import schemas, weather_replies
from velotally.sources.dated import DatePartitionedTable
from velotally.sources.tables import Tables
from velotally.streaming.job import StreamJob


class SiteWeatherJob(StreamJob):
    """Upserts the most recently fetched row for each site and hour, regardless of arrival order."""

    def __init__(self, tables: Tables, days_per_partition: int = 1):
        super().__init__(tables)
        schema = f"{schemas.SITE_WEATHER}, hour_index int"
        self._table = DatePartitionedTable(
            tables, "site_weather", schema, "ts", days_per_partition
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return weather_replies.get_latest_weather(existing.unionByName(updates))

        with cached(weather_replies.parse_responses(batch_df)) as parsed:
            weather_replies.log_rejection_counts(parsed)
            self._table.upsert(
                batch_id, weather_replies.explode_response_hours(parsed), merge_latest
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("hour_index")
