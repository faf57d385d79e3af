"""Unknown codes and the text form of values.

Every feature has its own list of codes that mean "unknown".  A code is
unknown for a value when it equals the value's text form, where integral
numbers are written without decimals.  Instead of casting every column to text
(slow, and a cast of text to number fails under ANSI mode), each code is
converted once, on the driver, into a literal of the column's own type; codes
that cannot equal any value of that type are skipped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType)

from ..sources.dictionary import FeatureDictionary

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)
_INT_TEXT = re.compile(r"^(0|-?[1-9][0-9]*)$")


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, _INTEGRAL + _FRACTIONAL)


def typed_codes(codes: Iterable[str], dtype: DataType) -> list:
    """The codes that can equal a value of ``dtype``, converted to that type."""
    out = []
    for code in codes:
        if isinstance(dtype, StringType):
            out.append(code)
        elif isinstance(dtype, _INTEGRAL):
            if _INT_TEXT.match(code):
                out.append(int(code))
        elif isinstance(dtype, _FRACTIONAL):
            if _INT_TEXT.match(code):
                out.append(float(int(code)))
            else:
                try:
                    value = float(code)
                except ValueError:
                    continue
                # A fractional value's text form is its shortest repr.
                if math.isfinite(value) and repr(value) == code:
                    out.append(value)
    return out


def null_unknown(column: str, dtype: DataType, codes: Iterable[str]) -> Column:
    """``column`` with its unknown codes (and NaN) replaced by null."""
    col = F.col(column)
    if isinstance(dtype, (FloatType, DoubleType)):
        col = F.when(F.isnan(col), F.lit(None).cast(dtype)).otherwise(col)
    values = typed_codes(codes, dtype)
    if not values:
        return col.alias(column)
    return F.when(col.isin(values), F.lit(None).cast(dtype)).otherwise(col).alias(column)


def null_unknowns(df: DataFrame, dictionary: FeatureDictionary,
                  features: Iterable[str] | None = None) -> DataFrame:
    """Null each dictionary feature's own unknown codes, in one projection.

    Columns outside the dictionary (key, label, cohort, extra columns) pass
    through unchanged.
    """
    wanted = set(features) if features is not None else set(dictionary.features)
    exprs = []
    for f in df.schema.fields:
        if f.name in wanted and f.name in dictionary:
            exprs.append(null_unknown(f.name, f.dataType, dictionary.codes(f.name)))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def is_missing(column: str, dtype: DataType) -> Column:
    """True for null, and for NaN in floating-point columns."""
    col = F.col(column)
    if isinstance(dtype, (FloatType, DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def text_form(column: Column, dtype: DataType) -> Column:
    """Value as text, integral numbers without decimals."""
    if isinstance(dtype, _INTEGRAL):
        return column.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        d = column.cast("double")
        integral = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        return F.when(integral, d.cast("long").cast("string")).otherwise(d.cast("string"))
    return column.cast("string")
