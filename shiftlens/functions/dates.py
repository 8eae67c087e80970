"""Calendar arithmetic on zoneless timestamps, independent of the session zone.

Date differences here count **boundaries crossed**, as warehouse ``DATEDIFF``
does: 10:59 to 11:01 is one hour, and Saturday to Sunday is one week because
weeks turn over on Sunday. Spark's own ``timestampdiff`` counts whole elapsed
units instead, so the features use :func:`elapsed`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
}


def col_of(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col_of(ts).cast("timestamp_ntz"))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for longs."""
    if divisor == 1:
        return value
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def unit_index(ts: str | Column, part: str) -> Column:
    """The ordinal of the unit containing ``ts`` (unit boundaries since the epoch)."""
    part = part.lower()
    c = col_of(ts)
    if part in _MICROS:
        return floor_div(epoch_micros(c), _MICROS[part])
    day = F.unix_date(F.to_date(c)).cast("bigint")
    if part == "day":
        return day
    if part == "week":
        # Weeks turn over on Sunday; 1970-01-01 was a Thursday.
        return floor_div(day + F.lit(4), 7)
    if part == "month":
        return F.year(c).cast("bigint") * 12 + F.month(c).cast("bigint")
    if part == "quarter":
        return F.year(c).cast("bigint") * 4 + F.quarter(c).cast("bigint")
    if part == "year":
        return F.year(c).cast("bigint")
    raise ValueError(f"unknown date part {part!r}")


def elapsed(part: str, start: str | Column, end: str | Column) -> Column:
    """Boundaries of ``part`` crossed from ``start`` to ``end`` (negative if end is earlier)."""
    return unit_index(end, part) - unit_index(start, part)


def add_periods(ts: str | Column, part: str, n: int | Column) -> Column:
    """``ts`` moved by ``n`` units of ``part``."""
    amount = n if isinstance(n, Column) else F.lit(n)
    part = part.upper()
    if part == "WEEK":
        return F.timestamp_add("DAY", amount * 7, col_of(ts))
    if part == "QUARTER":
        return F.timestamp_add("MONTH", amount * 3, col_of(ts))
    return F.timestamp_add(part, amount, col_of(ts))


def period_start(ts: str | Column, part: str) -> Column:
    """First day of the week (Monday), month, quarter or year containing ``ts``."""
    part = part.lower()
    d = F.to_date(col_of(ts))
    if part == "day":
        return d
    if part in ("week", "month", "quarter", "year"):
        return F.trunc(d, part)
    raise ValueError(f"unsupported period {part!r}")


def period_last_day(ts: str | Column, part: str) -> Column:
    """Last day of the period containing ``ts``: add one period to its start, minus one day."""
    part = part.lower()
    start = period_start(ts, part)
    if part == "day":
        return start
    if part == "week":
        return F.date_add(start, 6)
    months = {"month": 1, "quarter": 3, "year": 12}[part]
    return F.date_sub(F.add_months(start, months), 1)


def day_of_week(ts: str | Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(col_of(ts)) - 1).cast("int")


def local_time(ts: str | Column, zone: str | Column) -> Column:
    """Read a zoneless UTC timestamp and show it in ``zone`` (a zone name or a column)."""
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, col_of(ts).cast("timestamp_ntz"))


def local_time_in_column(ts: str | Column, zone_column: str | Column) -> Column:
    """Per-row zone taken from a column; a NULL zone gives NULL."""
    return F.convert_timezone(F.lit("UTC"), col_of(zone_column), col_of(ts).cast("timestamp_ntz"))


def shift_hours(ts: str | Column, hours: int) -> Column:
    """``ts`` moved by a fixed number of hours (a fixed UTC offset)."""
    return F.timestamp_add("HOUR", F.lit(hours), col_of(ts))


def days_since(today: Column, *candidates: str | Column) -> Column:
    """Day boundaries from the first non-NULL candidate to ``today``, never below 0."""
    first = F.coalesce(*[col_of(c) for c in candidates])
    return F.greatest(F.datediff(today, F.to_date(first)), F.lit(0)).cast("int")


def month_start(month_text: str | Column, year_text: str | Column) -> Column:
    """First day of a month written as text: the month as 1-12 (NULL means January,
    one or two characters, zero-padded) and the year as exactly four digits.
    Anything else gives NULL."""
    m = F.lpad(F.coalesce(col_of(month_text), F.lit("1")), 2, "0")
    y = col_of(year_text)
    valid = m.rlike("^(0[1-9]|1[0-2])$") & y.rlike("^[0-9]{4}$")
    return F.when(valid, F.try_to_date(F.concat(y, F.lit("-"), m, F.lit("-01")), "yyyy-MM-dd"))


def ts_text(ts: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` when it has a fraction."""
    c = col_of(ts).cast("timestamp_ntz")
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.pmod(epoch_micros(c), F.lit(1_000_000))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == 0, whole).otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def ts_text_micros(ts: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` (always six fraction digits)."""
    c = col_of(ts).cast("timestamp_ntz")
    frac = F.pmod(epoch_micros(c), F.lit(1_000_000))
    return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("."),
                                          F.lpad(frac.cast("string"), 6, "0")))


def calendar_features(df, col: str, prefix: str = ""):
    """Add day of week (Sunday 0), hour, weekend flag and night flag (hour above 18)."""
    dow = day_of_week(col)
    return (df.withColumn(f"{prefix}day_of_week", dow)
              .withColumn(f"{prefix}hour", F.hour(col_of(col)).cast("int"))
              .withColumn(f"{prefix}weekend", F.when(dow.isin(0, 6), 1).otherwise(0).cast("int"))
              .withColumn(f"{prefix}night", F.when(F.hour(col_of(col)) > 18, 1).otherwise(0).cast("int")))
