"""Calendar, text, key and geography helpers on hand-checked values."""

from __future__ import annotations

import datetime as dt
import hashlib

from shiftlens.functions.dates import elapsed, month_start
from shiftlens.functions.text import digits_to_integer, url_host, url_parameter, url_path


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_elapsed_counts_boundaries(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    t = dt.datetime
    assert _one(spark, elapsed("hour", "a", "b"), schema, (t(2026, 1, 1, 10, 59), t(2026, 1, 1, 11, 1))) == 1
    assert _one(spark, elapsed("hour", "a", "b"), schema, (t(2026, 1, 1, 10, 59), t(2026, 1, 2, 11, 1))) == 25
    # Saturday to Sunday crosses a week boundary; Tuesday back to Friday is -1 week
    assert _one(spark, elapsed("week", "a", "b"), schema, (t(2026, 1, 3), t(2026, 1, 4))) == 1
    assert _one(spark, elapsed("week", "a", "b"), schema, (t(2026, 1, 6), t(2026, 1, 2))) == -1
    assert _one(spark, elapsed("month", "a", "b"), schema, (t(2026, 1, 31, 23), t(2026, 2, 1))) == 1
    assert _one(spark, elapsed("day", "a", "b"), schema, (t(2026, 1, 1, 23, 59), t(2026, 1, 2, 0, 1))) == 1


def test_month_start_text_rules(spark):
    schema = "m string, y string"
    assert _one(spark, month_start("m", "y"), schema, ("3", "2019")) == dt.date(2019, 3, 1)
    assert _one(spark, month_start("m", "y"), schema, (None, "2019")) == dt.date(2019, 1, 1)
    for bad in [("13", "2019"), ("Sept", "2019"), ("3", " 2019"), ("3", "20l9"), ("3", "19"), ("", "2019")]:
        assert _one(spark, month_start("m", "y"), schema, bad) is None, bad


def test_digits_to_integer(spark):
    cases = {" 12 ": 12, "007": 7, "-5": None, "1.0": None, "1 2": None, "anonymous": None, "": None,
             None: None, "99999999999999999999": None}
    for text, want in cases.items():
        assert _one(spark, digits_to_integer("u"), "u string", (text,)) == want, text


def test_url_rules(spark):
    url = "https://app.example.com/jobs/view?uid=7&id=&ref=mail#top"
    schema = "u string"
    assert _one(spark, url_host("u"), schema, (url,)) == "app.example.com"
    assert _one(spark, url_path("u"), schema, (url,)) == "jobs/view"
    # 'id=' first matches inside 'uid='
    assert _one(spark, url_parameter("u", "id"), schema, (url,)) == "7"
    assert _one(spark, url_parameter("u", "ref"), schema, (url,)) == "mail#top"
    assert _one(spark, url_host("u"), schema, ("android-app://com.example/page?x=1",)) == "com.example"
    assert _one(spark, url_path("u"), schema, ("example.com?x=1",)) == ""
