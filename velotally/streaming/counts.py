"""Tables maintained from a stream of readings. Late readings update their event-time hour and day."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally import storage
from velotally.ml.outliers import OutlierModel, fit_outlier_model, volume_histogram
from velotally.operators.cleaning import HOUR_KEY, hourly_sums, merge_hourly_sums
from velotally.operators.enrichment import (
    join_sites,
    join_weather,
    require_unique_sites,
)
from velotally.operators.rollups import build_daily_site_table
from velotally.sources import schemas
from velotally.sources.monthly import MONTH_COLUMN, DeliveryLog, MonthPartitionedTable
from velotally.sources.tables import Tables
from velotally.streaming.job import StreamJob


class _ReadingsJob(StreamJob):
    """Logs each batch's hourly sums and rebuilds the affected months of ``table`` from the log."""

    def __init__(self, table: MonthPartitionedTable):
        super().__init__(table.tables)
        self.table = table
        self._log = DeliveryLog(
            table.tables, "hourly_sums_log", schemas.HOURLY_SUMS, "ts"
        )

    @abstractmethod
    def _derive(self, partial_sums: DataFrame) -> DataFrame:
        """Compute the output rows from all logged hourly sums for the affected months."""

    def _take_in(self, readings: DataFrame, batch_id: int) -> DataFrame:
        self._log.record(batch_id, hourly_sums(readings))
        return self._log.months_touched_by(batch_id)

    def _counts_by_month(self, partial_sums: DataFrame) -> DataFrame:
        """Merge partial sums into hourly counts, partitioned to avoid another shuffle on write."""
        return merge_hourly_sums(
            self.table.arrange(partial_sums, "site_id"), keep=[MONTH_COLUMN]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace_months(self._derive(self._take_in(batch_df, batch_id)))


class HourlyCountsJob(_ReadingsJob):
    """Maintains counts per site, direction and hour."""

    def __init__(self, tables: Tables):
        super().__init__(
            MonthPartitionedTable(tables, "hourly_counts", schemas.HOURLY_COUNTS, "ts")
        )

    def _derive(self, partial_sums: DataFrame) -> DataFrame:
        return self._counts_by_month(partial_sums)


class DailyTableJob(_ReadingsJob):
    """Maintains the daily modelling table without filtering outliers."""

    def __init__(self, tables: Tables, sites: DataFrame, weather: DataFrame):
        super().__init__(
            MonthPartitionedTable(tables, "daily", schemas.DAILY, "obs_date")
        )
        self._sites = require_unique_sites(sites)
        self._weather = weather

    def _derive(self, partial_sums: DataFrame) -> DataFrame:
        # Repartition by site so the merge, site join and daily rollup share one shuffle. Skew is
        # bounded because a site has at most one row per direction, hour and batch.
        counts = merge_hourly_sums(partial_sums.repartition("site_id"))
        hourly = join_sites(counts, self._sites, validate=False)
        return build_daily_site_table(join_weather(hourly, self._weather))


class OutlierFlagsJob(_ReadingsJob):
    """Flags hourly outliers at known sites with an isolation forest fitted once on historical data."""

    _HISTORY = -1

    def __init__(self, tables: Tables, sites: DataFrame):
        super().__init__(
            MonthPartitionedTable(tables, "flagged_hours", schemas.FLAGGED_HOURS, "ts")
        )
        self._sites = require_unique_sites(sites)
        self._model_path = f"{tables.folder}/outlier_model.json"

    def learn(self, historical_readings: DataFrame) -> None:
        """Fit the model on historical readings and flag their outliers. No-op once a model is saved."""
        if storage.exists(self.tables.spark, self._model_path):
            return
        hourly = self._known(self._take_in(historical_readings, self._HISTORY))
        model = fit_outlier_model(volume_histogram(hourly))
        self.table.replace_months(_score_and_flag_outliers(hourly, model))
        model.save(self.tables.spark, self._model_path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(self.tables.spark, self._model_path):
            raise RuntimeError(
                "There is no forest yet; call learn with past readings first"
            )
        super().apply(batch_df, batch_id)

    def _known(self, partial_sums: DataFrame) -> DataFrame:
        return self._counts_by_month(
            partial_sums.join(self._sites, "site_id", "left_semi")
        )

    def _derive(self, partial_sums: DataFrame) -> DataFrame:
        return _score_and_flag_outliers(
            self._known(partial_sums),
            OutlierModel.load(self.tables.spark, self._model_path),
        )


def _score_and_flag_outliers(hourly: DataFrame, model: OutlierModel) -> DataFrame:
    score = model.score(F.col("volume")).alias("score")
    threshold = F.lit(model.threshold).alias("threshold")
    return model.flag(
        hourly.select(*HOUR_KEY, "volume", score, threshold, MONTH_COLUMN)
    )
