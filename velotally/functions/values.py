"""Column helpers for missing values, literals and small arrays."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < float("inf"))


def is_present(value: Column | str) -> Column:
    """Return false for null and NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def truncate_count(total: Column) -> Column:
    """Truncate a sum toward zero, allowing for floating-point error.

    Without the epsilon, ten readings of 0.1 could yield 0 or 1 depending on summation order.
    """
    return (total + F.signum(total) * 1e-9).cast("long")


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal, avoiding one plan node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def format_thousands(value: Column | str) -> Column:
    """Format an integer with thousands separators (``1,234,567``), regardless of locale."""
    return F.format_number(value, 0)
