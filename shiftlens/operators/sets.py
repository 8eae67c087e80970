"""Set operations over whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (NULLs compare equal)."""
    return a.subtract(b)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def union_tables(tables: list[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                 include: list[str] | None = None, exclude: list[str] | None = None,
                 source_column: str = "_source_table") -> DataFrame:
    """``UNION ALL`` of named tables over every column seen, in first-seen order.

    A column missing from a table is NULL there; the first type seen for a
    column wins (others are cast to it) unless ``column_override`` names one.
    ``source_column`` holds each row's table name. Giving both ``include`` and
    ``exclude`` is an error.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if not tables:
        raise ValueError("no tables to union")
    order: list[str] = []
    kinds: dict[str, str] = {}
    for _, df in tables:
        for field in df.schema.fields:
            if field.name.lower() not in {c.lower() for c in order}:
                order.append(field.name)
                kinds[field.name] = field.dataType.simpleString()
    kinds.update(column_override or {})
    if include:
        wanted = {c.lower() for c in include}
        order = [c for c in order if c.lower() in wanted]
    if exclude:
        dropped = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in dropped]
    parts = []
    for name, df in tables:
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column)]
        for c in order:
            src = present.get(c.lower())
            expr = F.col(f"`{src}`") if src else F.lit(None)
            cols.append(expr.cast(kinds[c]).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
