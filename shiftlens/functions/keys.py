"""Surrogate keys and numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.functions.dates import col_of, ts_text_micros


def as_key_text(value: Column, kind: T.DataType) -> Column:
    """Text of one key field: integers as digits, timestamps with six fraction digits."""
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return ts_text_micros(value)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return value.cast("decimal(38,10)").cast("string")
    return value.cast("string")


def surrogate_key(fields: list[tuple[Column, T.DataType]]) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', NULL written as ''."""
    parts = [F.coalesce(as_key_text(c, kind), F.lit("")) for c, kind in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(*cols: str | Column) -> Column:
    """Sum that treats NULL as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(col_of(c), F.lit(0))
    return total


def safe_percentage(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator, 0 when the denominator is 0, NULL when either is NULL."""
    num, den = col_of(numerator).cast("double"), col_of(denominator).cast("double")
    return F.when((den == 0) & num.isNotNull(), F.lit(0.0)).otherwise(F.lit(100.0) * num / den)


def equal_width_bucket(value: str | Column, lo: float, hi: float, n: int) -> Column:
    """Histogram bucket: 0 below ``lo``, ``n + 1`` at or above ``hi``, else
    ``floor((v - lo) * n / (hi - lo)) + 1`` (an inner edge goes to the upper bucket)."""
    v = col_of(value).cast("double")
    inner = F.floor((v - F.lit(float(lo))) * F.lit(float(n)) / F.lit(float(hi - lo))) + 1
    return (F.when(v.isNull(), F.lit(None))
            .when(v < F.lit(float(lo)), F.lit(0))
            .when(v >= F.lit(float(hi)), F.lit(n + 1))
            .otherwise(inner)).cast("int")
