"""Operators on small inputs with known answers (hand, pandas or NumPy calculations)."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from spark_outliers.operators.ordering import ordered_concat, ordered_split
from spark_outliers.operators.profile import describe_categorical, table_profile
from spark_outliers.operators.timeseries import daily_counts, ew_bollinger_bands


def test_bands_golden(spark):
    # One user, 2, 2, 0, 1, 9 views on consecutive days; no input rows on day 3.
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5)]
    daily = spark.createDataFrame([(7, d, n) for d, n in zip(days, [2, 2, 1, 9])], "user_id long, date date, pages long")
    got = ew_bollinger_bands(daily, ["user_id"], span=3, weight=1).orderBy("date").collect()
    assert [r.pages for r in got] == [2, 2, 0, 1, 9]
    assert [round(r.midband, 6) for r in got] == [2.0, 2.0, 0.857143, 0.933333, 5.096774]
    assert got[0].std is None and got[1].std == 0.0
    assert [round(r.std, 6) for r in got[2:]] == [1.309307, 0.861892, 5.053265]
    assert got[0].pct_b is None and got[1].pct_b is None
    assert [round(r.pct_b, 6) for r in got[2:]] == [0.172673, 0.538675, 0.886208]


def test_bands_match_pandas_ewm(spark):
    rng = np.random.default_rng(3)
    rows = [(u, dt.date(2024, 1, 1) + dt.timedelta(days=int(d)), int(rng.integers(0, 20))) for u in range(3) for d in sorted(rng.choice(60, 25, replace=False))]
    daily = spark.createDataFrame(rows, "user_id long, date date, pages long")
    got = ew_bollinger_bands(daily, ["user_id"], span=30, weight=2).toPandas()
    for u, g in got.groupby("user_id"):
        g = g.sort_values("date")
        ew = g["pages"].astype(float).ewm(span=30, adjust=True)
        np.testing.assert_allclose(g["midband"], ew.mean(), rtol=1e-12)
        np.testing.assert_allclose(g["std"].iloc[1:], ew.std(bias=False).iloc[1:], rtol=1e-9)
        assert (g["lb"].iloc[1:] <= g["midband"].iloc[1:] + 1e-12).all() and (g["midband"].iloc[1:] <= g["ub"].iloc[1:] + 1e-12).all()


def test_daily_counts_spine(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 1, 3), None), (1, dt.date(2024, 1, 3), "b")], "k long, d date, v string")
    got = daily_counts(df, ["k"], "d", "v").orderBy("d").collect()
    assert [(r.d.day, r.pages) for r in got] == [(1, 1), (2, 0), (3, 1)]


def _missing_frame(spark):
    rows = [(1, 1, 1, 1), (2, 2, None, None), (3, None, None, 3), (4, None, None, None), (None, None, None, 5)]
    return spark.createDataFrame(rows, "a long, b long, c long, d long")


def _brute_dbscan(pts, eps, min_samples):
    n = len(pts)
    dist = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    nb = dist <= eps
    core = nb.sum(1) >= min_samples
    comp = -np.ones(n, int)
    order = []
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], len(order)
            order.append(i)
            while stack:
                j = stack.pop()
                for k in np.where(nb[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = comp[i]
                        stack.append(k)
    labels = -np.ones(n, int)
    for i in range(n):
        if core[i]:
            labels[i] = comp[i]
        else:
            near = [comp[k] for k in np.where(nb[i] & core)[0]]
            labels[i] = min(near) if near else -1
    return labels


@pytest.mark.parametrize("n,train", [(15, 10), (45, 31)])
def test_ordered_split_rounds_half_even(spark, n, train):
    df = spark.range(n).withColumn("t", (F.lit(n) - F.col("id")).cast("long")).repartition(3)
    out = ordered_split(df, ["t"], 0.7).collect()
    tr = [r.t for r in out if r.split == "train"]
    te = [r.t for r in out if r.split == "test"]
    assert len(tr) == train and len(te) == n - train and max(tr) < min(te)


def test_ordered_concat(spark):
    rows = [("Mon", 3, "c"), ("Mon", 1, "a"), ("Mon", 2, None), ("Tue", 1, None), ("Mon", None, "z")]
    df = spark.createDataFrame(rows, "k string, t long, ip string").repartition(3)
    got = {r.k: r.ip for r in ordered_concat(df, "k", "ip", ["t"]).collect()}
    assert got == {"Mon": "zac", "Tue": None}


def test_profiles(spark):
    df = spark.createDataFrame([(1, "x", True), (2, "x", None), (None, "y", False)], "a long, s string, f boolean")
    cat = {r.column_name: r for r in describe_categorical(df, df.columns).collect()}
    assert (cat["s"]["count"], cat["s"].unique, cat["s"].top, cat["s"].freq) == (3, 2, "x", 2)
    assert (cat["a"].top, cat["a"].freq) == ("1", 1)
    prof = {r.column_name: (r.data_type, r.non_null, r.total_rows) for r in table_profile(df).collect()}
    assert prof == {"a": ("bigint", 2, 3), "s": ("string", 3, 3), "f": ("boolean", 2, 3)}
