"""Filters, time slices, distinct counts, calendars, spines and pivots on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from shiftlens.plans.reports import number_series, period_spine

T = dt.datetime


def test_spines_and_series(spark):
    months = [r["date_month"] for r in period_spine(spark, "month", "2026-01-15", "2026-04-01").collect()]
    assert months == [dt.date(2026, 1, 15), dt.date(2026, 2, 15), dt.date(2026, 3, 15)]
    assert [r["generated_number"] for r in number_series(spark, 3).collect()] == [1, 2, 3]
    try:
        number_series(spark, 0)
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_scale_settings_stay_within_core_bounds():
    from shiftlens.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(32000)
    assert scale_settings(10 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"] == "16"


def test_text_fields(spark):
    from shiftlens.functions.text import position_of, right_chars, split_part_of
    row = spark.createDataFrame([("a-b-c",)], "s string").select(
        position_of("b", "s").alias("p"), position_of("z", "s").alias("p0"), right_chars("s", 3).alias("r"),
        split_part_of("s", "-", 2).alias("sp"), split_part_of("s", "-", 5).alias("sp5")).first()
    assert (row["p"], row["p0"], row["r"], row["sp"], row["sp5"]) == (3, 0, "b-c", "b", "")


def test_union_tables_pads_and_tags(spark):
    import pytest
    from shiftlens.operators.sets import except_rows, intersect_rows, union_distinct, union_tables
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2, 5)], "id bigint, extra int")
    u = union_tables([("a", a), ("b", b)])
    assert u.columns == ["_source_table", "id", "v", "extra"]
    assert dict(u.dtypes)["id"] == "int"
    assert sorted(map(tuple, u.collect())) == [("a", 1, "x", None), ("b", 2, None, 5)]
    with pytest.raises(ValueError):
        union_tables([("a", a)], include=["id"], exclude=["v"])
    c = spark.createDataFrame([(1, "x"), (1, "x"), (3, "z")], "id int, v string")
    assert union_distinct(a, c).count() == 2
    assert [tuple(r) for r in except_rows(c, a).collect()] == [(3, "z")]
    assert [tuple(r) for r in intersect_rows(c, a).collect()] == [(1, "x")]
