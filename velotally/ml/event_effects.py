"""Estimate how local events (festivals, road works) affect daily volume, using a linear model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.frames import collect_at_most
from velotally.functions.values import collection_literal
from velotally.ml.metrics import residuals, mean_absolute_error
from velotally.ml.ridge import Ridge
from velotally.ml.splits import Split
from velotally.operators.rollups import DAY_KEY
from velotally.storage import materialize

_OPEN_END_DATE = "9999-12-31"
_TOLERANCE = 1e-6


def _trim_overlapping_intervals(events: DataFrame) -> DataFrame:
    """Trim each event to exclude dates covered by an earlier event of the same site and kind."""
    partition_cols = ["site_id", "event_kind"]
    window = Window.partitionBy(*partition_cols).orderBy("starts_on")
    max_previous_end = F.max("ends_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.dropna(subset=[*partition_cols, "starts_on"])
        .groupBy(*partition_cols, "starts_on")
        .agg(
            F.max(F.coalesce("ends_on", F.lit(_OPEN_END_DATE).cast("date"))).alias(
                "ends_on"
            )
        )
        .withColumn(
            "starts_on", F.greatest("starts_on", F.date_add(max_previous_end, 1))
        )
        .where("starts_on <= ends_on")
    )


def with_event_kinds(days: DataFrame, events: DataFrame) -> DataFrame:
    """Add the distinct ``event_kinds`` that are active for each row's site and date.

    Start and end dates are inclusive. An event with a null end date is open-ended.
    """
    kinds_by_day = (
        days.select(*DAY_KEY)
        .join(_trim_overlapping_intervals(events), "site_id")
        .where(F.col("obs_date").between(F.col("starts_on"), F.col("ends_on")))
        .groupBy(*DAY_KEY)
        .agg(F.collect_set("event_kind").alias("event_kinds"))
    )
    joined_df = days.join(kinds_by_day, list(DAY_KEY), "left")
    return joined_df.withColumn("event_kinds", F.coalesce("event_kinds", F.array()))


def event_effects(
    split: Split, events: DataFrame, ridge: Ridge | None = None
) -> DataFrame:
    """Return the effect and test errors per ``event_kind``, plus an overall row with a null kind.

    The model is refitted with an indicator feature for each kind in the training data, and
    ``effect`` is its coefficient. ``base_mae`` and ``event_mae`` are the test errors without and
    with these features.
    """
    ridge = ridge or Ridge()
    split = replace(split, rows=materialize(with_event_kinds(split.rows, events)))
    train_kinds_df = split.train.select(F.explode("event_kinds")).distinct()
    kinds = sorted(
        collect_at_most(train_kinds_df, ridge.max_slots, "kinds of event")[
            0
        ].to_pylist()
    )
    kind_by_flag = {f"event_{index}": kind for index, kind in enumerate(kinds)}
    flags = {
        name: F.array_contains("event_kinds", kind)
        for name, kind in kind_by_flag.items()
    }
    split = replace(split, rows=split.rows.withColumns(flags))

    features = replace(ridge.features, flags=(*ridge.features.flags, *kind_by_flag))
    base_model = ridge.fit(split.train)
    event_model = replace(ridge, features=features).fit(split.train)
    weights = {kind: event_model.weights[name] for name, kind in kind_by_flag.items()}
    effects = {kind: w if abs(w) > _TOLERANCE else 0.0 for kind, w in weights.items()}
    effect = F.try_element_at(
        collection_literal(effects, "map<string, double>"), "event_kind"
    )

    def compute_test_mae(prediction_col: str) -> Column:
        return mean_absolute_error(
            F.when(~split.is_train, residuals(features.label, prediction_col))
        )

    return (
        event_model.transform(
            base_model.transform(split.rows).withColumnRenamed("prediction", "base")
        )
        .withColumn("event_kind", F.explode(F.array_append("event_kinds", F.lit(None))))
        .groupBy("event_kind")
        .agg(
            F.count_if(split.is_train).alias("n_train"),
            F.count_if(~split.is_train).alias("n_test"),
            effect.alias("effect"),
            compute_test_mae("base").alias("base_mae"),
            compute_test_mae("prediction").alias("event_mae"),
        )
    )
