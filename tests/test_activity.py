"""Sessions, isolation scores, sparse bands and test-period findings against plain versions."""

import datetime as dt
import random
from math import ceil, log2
from statistics import fmean, median, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spark_outliers.operators import isolation, sessions, timeseries
from spark_outliers.plans import access_log, activity

START = dt.datetime(2022, 3, 26, 20)


def plain_sessions(events: list[tuple]) -> list[tuple]:
    out = []
    for user in {u for u, _ in events}:
        times = sorted(t for u, t in events if u == user)
        runs = [[times[0]]]
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 1800:
                runs.append([])
            runs[-1].append(b)
        for k, run in enumerate(runs):
            gaps = [(b - a).total_seconds() for a, b in zip(run, run[1:])]
            peak = max(sum(0 <= (b - a).total_seconds() < 60 for b in run) for a in run)
            before = int((run[0] - runs[k - 1][-1]).total_seconds()) if k else None
            out.append((user, k + 1, run[0], run[-1], len(run), before, median(gaps) if gaps else None, peak))
    return out


def made_views() -> list[tuple]:
    """One user with most views, in sessions and bursts that run over midnight, and odd rows."""
    rng = random.Random(1)
    events, at = [], START
    for _ in range(1500):
        at += dt.timedelta(seconds=rng.choice([0, 0, 1, 5, 20, 59, 60, 61, 300, 1800, 1801, 20_000]))
        events.append((1, at))
    midnight = dt.datetime(2023, 1, 1)
    events += [(2, midnight + dt.timedelta(seconds=s)) for s in (-45, -45, -30, -1, 0, 14, 15, 1700, 90_000)]
    events += [(3, midnight), (4, midnight), (4, midnight)]
    return events


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_sessions_of_a_busy_user(spark, zone):
    events = made_views()
    was = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([*events, (None, START), (5, None)], "user long, seen timestamp_ntz").repartition(4)
        got = [tuple(r) for r in sessions.sessions(df, "user", "seen").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", was)
    assert sorted(got) == sorted(plain_sessions(events))


def test_bursts_stand_out_from_all_sessions(spark):
    peaks = [1] * 30 + [2] * 10 + [9, 4]
    found = spark.createDataFrame([(k, p) for k, p in enumerate(peaks)], "session long, peak_views long")
    marked = {r["session"] for r in sessions.mark_bursts(found).where("is_burst").collect()}
    assert marked == {k for k, p in enumerate(peaks) if p - fmean(peaks) >= 3 * pstdev(peaks)} == {40}
    assert sessions.mark_bursts(found.where("peak_views = 1")).where("is_burst").isEmpty()
    assert sessions.mark_bursts(found.limit(0)).isEmpty()


def expected_depth(points: np.ndarray, row: np.ndarray, depth: int, limit: int) -> float:
    """Mean depth of ``row`` over all trees on ``points``: every feature and every gap in turn."""
    varied = [f for f in range(points.shape[1]) if points[:, f].min() < points[:, f].max()]
    if depth == limit or not varied:
        return depth + isolation.average_depth(len(points))
    total = 0.0
    for f in varied:
        values = np.unique(points[:, f])
        for a, b in zip(values, values[1:]):
            side = points[:, f] <= a if row[f] <= a else points[:, f] > a
            total += (b - a) / (values[-1] - values[0]) * expected_depth(points[side], row, depth + 1, limit)
    return total / len(varied)


def test_isolation_scores_are_near_their_expected_value(spark):
    points = np.array([[1, 1], [1, 1], [2, 1], [2, 3], [3, 2], [4, 2], [3, 3], [20, 1], [2, 2]], float)
    df = spark.createDataFrame([tuple(p) for p in points.tolist()], "a double, b double").repartition(3)
    got = df.select("a", "b", isolation.isolation_scores(df, ["a", "b"]).alias("score")).collect()
    for r in got:
        depth = expected_depth(points, np.array([r["a"], r["b"]]), 0, ceil(log2(len(points))))
        assert r["score"] == pytest.approx(2 ** (-depth / isolation.average_depth(len(points))), abs=0.03)
    assert len({r["score"] for r in got if (r["a"], r["b"]) == (1, 1)}) == 1
    assert max(got, key=lambda r: r["score"])["a"] == 20


def test_isolation_scores_of_many_rows(spark, monkeypatch):
    """A tree of 256 rows drawn from a part of the table scores like trees over other samples."""
    monkeypatch.setattr(isolation, "POOL", 3000)
    df = spark.range(6000).select((F.xxhash64("id") % 50).alias("a"), (F.col("id") % 7).alias("b"))
    scores = [np.array([r[0] for r in df.select(isolation.isolation_scores(df, ["a", "b"], seed).alias("s")).collect()]) for seed in (1, 2)]
    assert np.abs(scores[0] - scores[1]).max() < 0.05
    one = df.limit(1)
    assert one.select(isolation.isolation_scores(one, ["a"]).alias("s")).first()["s"] is None


def test_user_days_count_what_the_day_holds(spark):
    rows = [("2022-01-03", "09:00:00", "a", 1, None, "x"), ("2022-01-03", "09:59:59", "A", 1, None, None), ("2022-01-03", "23:00:00", None, 1, None, "x"), ("2022-01-04", "00:00:00", "a", 1, None, "y"), ("junk", "00:00:00", "a", 1, None, "y")]
    views = spark.createDataFrame(rows, "date string, time string, path string, user_id long, cohort_id long, ip string")
    got = {r["date"].day: tuple(r)[2:6] for r in activity.isolation_user_days(views).collect()}
    assert got == {3: (3, 2, 1, 2), 4: (1, 1, 1, 1)}


def test_sparse_bands_equal_dense_ones(spark):
    rng = random.Random(2)
    rows = {(key, rng.randrange(400) if key != "idle" else k * 9_000_000): rng.choice([1, 1, 5, 90]) for key in ("a", "b", "idle") for k in range(60 if key != "idle" else 2)}
    rows |= {("flat", k): 3 for k in range(9)} | {("one", 5): 8}
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()], "key string, hour long, n long").repartition(4)
    got = {(r["key"], r["hour"]): r for r in timeseries.sparse_bands(df, ["key"], "hour", "n", span=24, weight=2).collect()}
    assert set(got) == set(rows)
    for key in ("a", "b", "flat", "one"):
        own = {h: n for (k, h), n in rows.items() if k == key}
        dense = pd.Series([own.get(h, 0) for h in range(min(own), max(own) + 1)], index=range(min(own), max(own) + 1)).ewm(span=24)
        for h, n in own.items():
            mean, std, r = dense.mean()[h], dense.std()[h], got[key, h]
            assert r["midband"] == pytest.approx(mean)
            if np.isnan(std):
                assert r["ub"] is r["lb"] is r["pct_b"] is None
            else:
                assert (r["ub"], r["lb"]) == pytest.approx((mean + 2 * std, mean - 2 * std))
                assert r["pct_b"] is None if std < 1e-9 else r["pct_b"] == pytest.approx((n - mean + 2 * std) / (4 * std))
    late = got["idle", 9_000_000]
    assert late["midband"] == pytest.approx(rows["idle", 9_000_000] * 2 / 25)


def test_train_views_alone_decide_what_is_usual(spark):
    rows = [("train", "Monday", 9)] * 199 + [("train", "Monday", 3)] + [("test", "Monday", 3)] * 2 + [("test", "Monday", 9), ("test", "Monday", 4), ("test", "Sunday", 9), ("train", None, None)]
    views = spark.createDataFrame(rows, "split string, weekday string, hour int").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("user_id", "long"), ("cohort", "string"), ("path", "string"), ("ip", "string"))])
    views = views.withColumn("datetime", F.when(F.col("hour").isNotNull(), F.lit(START)))
    got = sorted((r["weekday"], r["hour"], r["share"]) for r in activity.test_period_anomalies(views).collect())
    assert got == [("Monday", 3, 0.005), ("Monday", 3, 0.005), ("Monday", 4, 0.0), ("Sunday", 9, 0.0)]


def test_findings_of_clients_add_up(spark, sf_small):
    cleaned = access_log.write_clean_requests(spark, access_log.clean_requests(access_log.parse_access_log(spark, sf_small)))
    bands = access_log.hourly_ip_bands(cleaned)
    assert bands.agg(F.sum("requests")).first()[0] == cleaned.where("ip is not null and timestamp is not null").count()
    found = access_log.suspicious_clients(cleaned).toPandas().set_index("ip")
    sources = {
        "burst_hours": bands.where("pct_b > 1"),
        "odd_sizes": access_log.large_response_outliers(cleaned).where("ip is not null"),
        "rare_statuses": access_log.rare_status_given_ip(cleaned).where("share < 0.01"),
    }
    requests = cleaned.groupBy("ip").count().toPandas().set_index("ip")["count"]
    for name, rows in sources.items():
        own = rows.groupBy("ip").count().toPandas().set_index("ip")["count"]
        assert own.sum() > 0 and found[name][found[name] > 0].to_dict() == own.to_dict()
    assert found["requests"].to_dict() == requests[found.index].to_dict()
    assert (found["kinds"] == (found[list(sources)] > 0).sum(axis=1)).all() and (found["kinds"] > 0).all()


def test_sessions_keep_fractions_of_seconds(spark):
    times = ["1969-12-31 23:59:59.25", "1970-01-01 00:00:01.000001", "2022-03-04 05:06:07.999999", "2022-03-04 05:06:07.5"]
    events = spark.createDataFrame([(1, t) for t in times], "user long, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    got = sessions.sessions(events, "user", "at").orderBy("session").select("session_start", "session_end").collect()
    first, second, _, last = (dt.datetime.fromisoformat(t) for t in times[:2] + times[2:])
    assert [tuple(r) for r in got] == [(first, second), (last, last)]
