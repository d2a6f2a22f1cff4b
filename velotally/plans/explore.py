"""Build the tables for the exploratory charts from the stored hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.concurrency import map_concurrently
from velotally.frames import create_small_df
from velotally.operators import profiles
from velotally.operators.cleaning import HOUR_KEY
from velotally.operators.enrichment import join_weather
from velotally.operators.rollups import aggregate_daily_network_weather
from velotally.sources.tables import Tables


def build_exploration_tables(
    spark: SparkSession, hourly_path: str, weather: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the chart tables and the weather-enriched hourly table; return their row counts."""
    hourly = spark.read.parquet(hourly_path)
    target = Tables(spark, output_dir)

    def with_weather(df: DataFrame) -> DataFrame:
        return join_weather(df.select(*HOUR_KEY, "volume", "municipality"), weather)

    table_builders = {
        "join_weather": with_weather,
        "daily_network_weather": lambda df: aggregate_daily_network_weather(
            with_weather(df)
        ),
        "busiest_site_heatmap": profiles.busiest_site_heatmap,
        "hourly_profile": profiles.hourly_profile,
        "weekday_profile": profiles.weekday_profile,
        "monthly_distribution": profiles.monthly_distribution,
        "yearly_totals": profiles.yearly_totals,
        "top_municipalities": profiles.top_municipalities,
        "site_markers": profiles.site_markers,
        "year_month_comparison": profiles.year_month_comparison,
    }

    def write_table(name: str) -> tuple[str, int]:
        return name, target.write(name, table_builders[name](hourly)).count()

    row_counts = map_concurrently(spark, write_table, table_builders)
    return create_small_df(spark, row_counts, "table_name string, n_rows bigint")
