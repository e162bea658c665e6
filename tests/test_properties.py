"""Property tests: results do not depend on how the input is partitioned."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from spark_outliers.operators.timeseries import ew_bollinger_bands

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(0, 9)), min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_bands_do_not_depend_on_partitioning(spark, rows, parts):
    dedup = {(u, d): n for u, d, n in rows}
    data = [(u, dt.date(2024, 1, 1) + dt.timedelta(days=d), n) for (u, d), n in dedup.items()]
    df = spark.createDataFrame(data, "user_id long, date date, pages long")
    a = ew_bollinger_bands(df, ["user_id"]).orderBy("user_id", "date").collect()
    b = ew_bollinger_bands(df.repartition(parts), ["user_id"]).orderBy("user_id", "date").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.user_id, x.date, x.pages) == (y.user_id, y.date, y.pages)
        assert x.midband == y.midband and x.pct_b == y.pct_b
        assert x.lb is None or x.lb <= x.midband + 1e-12 <= x.ub + 2e-12
