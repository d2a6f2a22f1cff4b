"""Regression metrics for scored DataFrames, which have a label and a ``prediction`` column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Scores(NamedTuple):
    mae: float
    rmse: float
    r2: float | None


def residuals(label_col: str = "volume", prediction_col: str = "prediction") -> Column:
    return F.col(label_col) - F.col(prediction_col)


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def r_squared(label_col: str = "volume") -> Column:
    """Compute R squared, or null if there are fewer than two rows.

    A constant label scores 1 if predicted exactly, and 0 otherwise.
    """
    mse = F.avg(residuals(label_col) * residuals(label_col))
    return (
        F.when(F.count("*") < 2, None)
        .when(
            F.min(label_col) < F.max(label_col),
            1 - F.try_divide(mse, F.var_pop(label_col)),
        )
        .otherwise((mse == 0).cast("double"))
    )


def _metric_columns(label_col: str) -> list[Column]:
    return [
        mean_absolute_error(residuals(label_col)).alias("mae"),
        root_mean_squared_error(residuals(label_col)).alias("rmse"),
        r_squared(label_col).alias("r2"),
    ]


def evaluate(scored_df: DataFrame, label_col: str = "volume") -> Scores:
    return Scores(*scored_df.agg(*_metric_columns(label_col)).first())


def regression_metrics(
    scored_df: DataFrame, by: str, label_col: str = "volume"
) -> DataFrame:
    """Compute MAE, RMSE and R squared per group, plus an overall row with a null group key."""
    return scored_df.rollup(by).agg(
        F.count("*").alias("n_rows"), *_metric_columns(label_col)
    )


def predicted_vs_actual(scored_df: DataFrame, label_col: str = "volume") -> DataFrame:
    """Add the overall ``r2`` and a shared ``axis_max`` for a predicted vs. actual plot."""
    r2, axis_max = scored_df.agg(
        r_squared(label_col), F.max(F.greatest(label_col, "prediction"))
    ).first()
    return scored_df.withColumns(
        {"r2": F.lit(r2).cast("double"), "axis_max": F.lit(axis_max).cast("double")}
    )
