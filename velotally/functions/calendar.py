"""Weekends, rush hours, cyclical encodings, public holidays and named periods."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotally.functions.times import wall_clock
from velotally.functions.values import collection_literal


class Period(NamedTuple):
    label: str
    first_day: str
    last_day: str


# The phases of the pandemic in Belgium.
PANDEMIC_PERIODS = (
    Period("pre_covid", "2019-01-01", "2020-03-13"),
    Period("first_lockdown", "2020-03-14", "2020-05-03"),
    Period("summer", "2020-05-04", "2020-10-18"),
    Period("second_lockdown", "2020-10-19", "2021-05-08"),
    Period("post_covid", "2022-03-07", "2099-12-31"),
)
DEFAULT_PERIOD_LABEL = "other"

# Belgian public holidays: fixed dates as (month, day), and day offsets from Easter Sunday.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (7, 21), (8, 15), (11, 1), (11, 11), (12, 25))
EASTER_HOLIDAY_OFFSETS = (0, 1, 39, 49, 50)

# Rush-hour windows as inclusive (start hour, end hour).
MORNING_RUSH = (7, 9)
EVENING_RUSH = (16, 18)

_SATURDAY = 5


def is_weekend(day_of_week: Column) -> Column:
    """Return true for Saturday and Sunday. Expects Monday = 0, as in ``weekday``."""
    return day_of_week >= _SATURDAY


def day_type(weekend_flag: Column) -> Column:
    return F.when(weekend_flag, "Weekend").otherwise("Weekday")


def encode_cyclical(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode an integer position in a cycle as ``<name>_sin`` and ``<name>_cos``.

    A cycle has few positions, so the values come from a lookup table. Zeros are exact.
    """
    columns = {}
    for trig_func in (math.sin, math.cos):
        values = [trig_func(math.tau * step / period) for step in range(period)]
        lookup = collection_literal(
            [v if abs(v) > 1e-12 else 0.0 for v in values], "array<double>"
        )
        columns[f"{name}_{trig_func.__name__}"] = F.get(
            lookup, F.pmod(position, period).cast("int")
        )
    return columns


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon (Lichtenberg, 1997)."""
    century = F.floor(year / 100)
    lunar_year = F.pmod(year, 19)
    century_correction = F.floor((3 * century + 3) / 4) - F.floor(
        (8 * century + 13) / 25
    )
    full_moon_offset = F.pmod(19 * lunar_year + 15 + century_correction, 30)
    # Offset 29 always maps to 28, and 28 maps to 27 in the last eight years of the lunar cycle.
    corrected_offsets = collection_literal(
        [[*range(29), 28], [*range(28), 27, 28]], "array<array<int>>"
    )
    days_after_equinox = corrected_offsets[(lunar_year > 10).cast("int")][
        full_moon_offset
    ]
    return F.next_day(
        F.date_add(F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox), "Sun"
    )


def is_holiday(day: Column) -> Column:
    """Return whether a date is a Belgian public holiday. Rule-based, so it works for any year."""
    is_fixed_holiday = (F.month(day) * 100 + F.dayofmonth(day)).isin(
        [m * 100 + d for m, d in FIXED_HOLIDAYS]
    )
    return is_fixed_holiday | F.datediff(day, easter_sunday(F.year(day))).isin(
        *EASTER_HOLIDAY_OFFSETS
    )


def period_label(
    ts: Column,
    periods: Sequence[Period] = PANDEMIC_PERIODS,
    whole_end_day: bool = False,
) -> Column:
    """Return the label of the last listed period that contains a timestamp or date.

    A period ends at 00:00 on its last day, unless ``whole_end_day`` is set.
    """
    ts_ntz = (F.to_date(ts) if whole_end_day else ts).cast("timestamp_ntz")
    label = F.when(ts_ntz.isNull(), DEFAULT_PERIOD_LABEL)
    for name, first_day, last_day in reversed(periods):
        label = label.when(
            ts_ntz.between(wall_clock(first_day), wall_clock(last_day)), name
        )
    return label.otherwise(DEFAULT_PERIOD_LABEL)
