"""Scalar expressions: timestamps, text clean-up and derived features."""

import datetime as dt


from spark_outliers.functions import (
    combine_date_time,
    contains_any,
    map_codes,
    parse_date,
    parse_log_timestamp,
    strip_page_param,
    strip_quotes,
    weekday_name,
)
from spark_outliers.plans.page_views import DATA_SCIENCE_COHORT_PATTERNS


def test_log_timestamp_forms(spark):
    df = spark.createDataFrame([("[03/Feb/2024:01:02:03 +0100]",), ("[03/Feb/2024:01:02:03+0000]",), ("junk",), (None,)], "s string")
    got = [r.t for r in df.select(parse_log_timestamp("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 3, 0, 2, 3)
    assert got[1] == dt.datetime(2024, 2, 3, 1, 2, 3)
    assert got[2] is None and got[3] is None


def test_combine_date_time_is_strict(spark):
    rows = [("2019-01-07", "10:15:18"), ("2019-1-7", "1:2:3"), ("2019-01-07", "25:00:00"), (None, "10:00:00"), ("2019-02-30", "00:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r.x for r in df.select(combine_date_time("d", "t").alias("x")).collect()]
    assert got == [dt.datetime(2019, 1, 7, 10, 15, 18), None, None, None, None]


def test_parse_date_and_weekday(spark):
    df = spark.createDataFrame([("2024-01-01",), ("", ), ("2024-13-01",), ("x",)], "d string")
    got = df.select(parse_date("d").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 1), None, None, None]
    day = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),)], "t timestamp_ntz").select(weekday_name("t").alias("w")).first().w
    assert day == "Monday"


def test_data_science_flag_laws(spark):
    names = ["Bayesian", "Ada Lane", "Florence Bay", "BAYES-night", "Nevada Sun", None, "florence"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r.f for r in df.select(contains_any("c", DATA_SCIENCE_COHORT_PATTERNS).alias("f")).collect()]
    assert got == [True, True, False, False, False, False, True]


def test_text_cleanup(spark):
    df = spark.createDataFrame([('"GET /api/v1/sales?page=79/HTTP/1.1"',), ('"a\\"b?page=x"',)], "s string")
    got = [r.s for r in df.select(strip_page_param(strip_quotes("s")).alias("s")).collect()]
    assert got == ["GET /api/v1/sales/HTTP/1.1", 'a\\b?page=x']


def test_fips_names(spark):
    df = spark.createDataFrame([(6037,), (6059,), (9999,), (None,)], "f bigint")
    got = [r.c for r in df.select(map_codes("f").alias("c")).collect()]
    assert got == ["Los_Angeles", "Orange", "Ventura", "Ventura"]
