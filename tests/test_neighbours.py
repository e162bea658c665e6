"""Nearest rows on the globe, the reports built on them, and accounts used from several addresses."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from spark_outliers.plans import activity


def metres(a: tuple, b: tuple) -> int:
    (lat, lon), (lat2, lon2) = ([math.radians(v) for v in p[1:3]] for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(min(1.0, math.sqrt(h))) + 0.5)


def scattered() -> list[tuple]:
    """A crowded place, a town, lone rows far out, both poles and both sides of the date line."""
    rng = random.Random(3)
    rows = [(34.05, -118.25)] * 150
    rows += [(34 + rng.random() / 50, -118 - rng.random() / 50) for _ in range(200)]
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    rows += [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.01, 179.99), (0.01, -179.99), (34.051, -118.25)]
    rng.shuffle(rows)
    return [(k, *place, k * 0.5) for k, place in enumerate(rows)]


def test_visits_that_touch_overlap(spark):
    """Visits share their first and last moments; one of user 2's visits lasts over midnight."""
    views = [(1, "a", "09:00:00"), (1, "a", "09:20:00"), (1, "b", "09:20:00"), (1, "c", "09:20:00"), (1, "b", "12:00:00")]
    views += [(2, "a", "23:50:00"), (3, "a", "09:00:00"), (3, "a", "10:00:00"), (3, "b", "09:30:00"), (3, None, "09:00:00")]
    rows = [("2022-01-03", time, user, ip) for user, ip, time in views] * 2 + [("2022-01-04", "00:10:00", 2, "a"), ("2022-01-04", "00:05:00", 2, "b")]
    df = spark.createDataFrame(rows, "date string, time string, user_id long, ip string").withColumn("path", F.lit("x"))
    got = {tuple(r) for r in activity.shared_accounts(df).collect()}
    assert got == {(1, 4, 3, 3, dt.datetime(2022, 1, 3, 9, 20)), (2, 2, 1, 2, dt.datetime(2022, 1, 4, 0, 5))}
