"""Build small dashboard tables that serve any selection without scanning the hourly data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velotally.ml.importance import top_features
from velotally.operators import selection
from velotally.plans.prepare import DAILY, HOURLY
from velotally.plans.train import IMPORTANCE, PARTIAL_DEPENDENCE
from velotally.sources import schemas
from velotally.sources.tables import Tables


def refresh_dashboard(source: Tables, sites: DataFrame, target: Tables) -> DataFrame:
    """Rebuild the dashboard tables from the prepare and train outputs and return ``patterns``.

    If no model has been trained yet, the two model explanation tables are written empty.
    """
    patterns = target.write(
        "patterns", selection.aggregate_selection_patterns(source.read(HOURLY))
    )
    lookups = {
        "selection_choices": selection.get_filter_options(patterns),
        "municipality_centroids": selection.compute_municipality_centroids(
            sites, source.read(DAILY)
        ),
        "top_features": top_features(
            source.read_optional(IMPORTANCE, schemas.IMPORTANCE)
        ),
        "weather_curves": source.read_optional(
            PARTIAL_DEPENDENCE, schemas.PARTIAL_DEPENDENCE
        ),
    }
    for name, table in lookups.items():
        target.write(name, table)
    return patterns
