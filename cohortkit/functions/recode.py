"""Recodes and splits of compound codes, as column expressions.

Each function maps a column to a column, so a whole stage of recodes is one
projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region flag: west 1, east 0; anything else is unknown.
REGION_CODES = {"W": 1, "O": 0}

# Youth-decade code 1-15: the decade of youth (40s = 0 ... 90s = 5).
YOUTH_DECADE = {1: 0, 2: 0, 3: 1, 4: 1, 5: 2, 6: 2, 7: 2, 8: 3, 9: 3,
                10: 4, 11: 4, 12: 4, 13: 4, 14: 5, 15: 5}
# Youth-decade code 1-15: the movement (mainstream 0, avant-garde 1).
YOUTH_MOVEMENT = {1: 0, 3: 0, 5: 0, 8: 0, 10: 0, 12: 0, 14: 0,
                  2: 1, 4: 1, 6: 1, 7: 1, 9: 1, 11: 1, 13: 1, 15: 1}

# Coarse life-phase code 1-12: family type.
LIFE_FAMILY = {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 2, 7: 3, 8: 4, 9: 5, 10: 5, 11: 5, 12: 5}
# Coarse life-phase code 1-12: age band (younger 0, older 1).
LIFE_AGE = {1: 0, 9: 0, 11: 0, 2: 1, 4: 1, 10: 1, 12: 1}
# Coarse life-phase code 1-12: income band (lower 0, higher 1).
LIFE_INCOME = {1: 0, 2: 0, 4: 0, 7: 0, 9: 0, 10: 0, 3: 1, 5: 1, 8: 1, 11: 1, 12: 1}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(column: Column, mapping: dict, otherwise: Column | None = None) -> Column:
    """``mapping[column]``; keys not in the map give ``otherwise`` (default null)."""
    found = F.try_element_at(literal_map(mapping), column)
    if otherwise is not None:
        found = F.coalesce(found, otherwise)
    return F.when(column.isNull(), F.lit(None)).otherwise(found)


def region_to_number(column: Column) -> Column:
    """``'W'`` to 1, ``'O'`` to 0, anything else (case and spaces matter) to null."""
    return lookup(column, REGION_CODES).cast("int")


def text_to_number(column: Column) -> Column:
    """Text holding a decimal number as a double.

    Placeholders must already be null; any other non-numeric text fails the
    job under ANSI casting rather than silently becoming null.
    """
    return column.cast("double")


def youth_decade(column: Column) -> Column:
    return lookup(column, YOUTH_DECADE).cast("double")


def youth_movement(column: Column) -> Column:
    """Movement part; a code outside 1-15 is kept as it is."""
    return lookup(column, YOUTH_MOVEMENT, otherwise=column).cast("double")


def tens_digit(column: Column) -> Column:
    return F.floor(column.cast("double") / 10).cast("double")


def units_digit(column: Column) -> Column:
    """Units digit with a non-negative result (``pmod``, not ``%``)."""
    return F.pmod(column.cast("double"), F.lit(10.0)).cast("double")


def life_family(column: Column) -> Column:
    return lookup(column, LIFE_FAMILY).cast("double")


def life_age(column: Column) -> Column:
    return lookup(column, LIFE_AGE).cast("double")


def life_income(column: Column) -> Column:
    return lookup(column, LIFE_INCOME).cast("double")


def parse_timestamp(column: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` without zone as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(column, F.lit(fmt))


def log_offset(column: Column, offset: float) -> Column:
    """``ln(x + offset)``; null, NaN and non-positive arguments give null."""
    x = column.cast("double") + F.lit(float(offset))
    ok = column.isNotNull() & ~F.isnan(column.cast("double")) & (x > 0)
    return F.when(ok, F.log(x))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Day, quarter, month length, period start/end flags and season of a timestamp."""
    d = F.to_date(ts)
    month = F.month(d)
    q_start = F.trunc(d, "quarter")
    q_end = F.last_day(F.add_months(q_start, 2))

    def flag(cond: Column) -> Column:
        return F.when(d.isNull(), F.lit(None)).otherwise(cond.cast("int"))

    season = (F.when(month.isin(12, 1, 2), 0).when(month.isin(3, 4, 5), 1)
              .when(month.isin(6, 7, 8), 2).otherwise(3))
    return {
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "is_month_start": flag(F.dayofmonth(d) == 1),
        "is_month_end": flag(d == F.last_day(d)),
        "is_quarter_start": flag(d == q_start),
        "is_quarter_end": flag(d == q_end),
        "is_year_start": flag((month == 1) & (F.dayofmonth(d) == 1)),
        "is_year_end": flag((month == 12) & (F.dayofmonth(d) == 31)),
        "season": F.when(d.isNull(), F.lit(None)).otherwise(season),
    }
