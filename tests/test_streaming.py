"""Streaming jobs across a stop and a restart: nothing lost, nothing counted twice."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from spark_outliers.plans.page_views import user_activity_bands
from spark_outliers.sources.schemas import TEXT_LINES
from spark_outliers.sources.text_logs import whitespace_log_scan
from spark_outliers.streaming import jobs

# Made-up page-view lines for the test; the 2024-01-02 line arrives late, after a restart.
FIRST = [
    "2024-01-01 09:00:00 toc 7 1 10.0.0.1",
    "2024-01-01 09:05:00 toc 7 1 10.0.0.1",
    "2024-01-04 10:00:00 a/b 7 1 10.0.0.2",
    "2024-01-03 11:00:00 toc 8 2 10.0.0.3",
    "",
    "junk line",
]
SECOND = [
    "2024-01-02 08:00:00 late 7 1 10.0.0.1",
    "2024-01-04 10:00:00 a/b 7 1 10.0.0.2",
    "2024-01-06 10:00:00 x 8 2 ",
]

# Made-up access-log lines: two good, one with a bad timestamp, one empty.
LOG_FIRST = [
    '1.1.1.1 - - [03/Feb/2024:01:02:03 +0000] "GET /a?page=2 HTTP/1.1" 200 12 "-" "ua"',
    '1.1.1.1 - - [bad time] "GET /a HTTP/1.1" 200 12 "-" "ua"',
]
LOG_SECOND = [
    '2.2.2.2 - - [03/Feb/2024:01:02:04+0000] "GET /b HTTP/1.1" 404 - "-" "ua"',
    "",
    '1.1.1.1 - - [03/Feb/2024:01:02:05 +0000] "GET /a?page=3 HTTP/1.1" 200 15 "-" "ua"',
]


def _add_files(spark, lines, source):
    for line in lines:
        spark.createDataFrame([(line,)], TEXT_LINES).coalesce(1).write.mode("append").parquet(source)


def _run(spark, tmp_dir, start, batches, **paths):
    source = f"{tmp_dir}/source"
    for lines in batches:
        _add_files(spark, lines, source)
        start(jobs.file_stream(spark, source, TEXT_LINES, max_files_per_trigger=2), **paths)


def test_daily_counts_survive_restart(spark, tmp_dir):
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _run(spark, tmp_dir, lambda s, **p: jobs.user_daily_counts_stream(s, out, ck), [FIRST, SECOND])
    got = {(r.user_id, r.date.day): (r.pages, r.lines) for r in jobs.read_user_daily_counts(spark, out).collect()}
    assert got == {(7, 1): (2, 2), (7, 2): (1, 1), (7, 4): (2, 2), (8, 3): (1, 1), (8, 6): (1, 1)}


def test_bands_stream_equals_batch(spark, tmp_dir):
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _run(spark, tmp_dir, lambda s, **p: jobs.user_bands_stream(s, out, ck, span=3, weight=1), [FIRST, SECOND])
    streamed = jobs.read_user_bands(spark, out)
    lines = spark.createDataFrame([(x,) for x in FIRST + SECOND], TEXT_LINES)
    batch = user_activity_bands(whitespace_log_scan(lines), span=3, weight=1)
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert rounded(streamed).exceptAll(rounded(batch)).count() == 0
    assert rounded(batch).exceptAll(rounded(streamed)).count() == 0
    user7 = streamed.where("user_id = 7").orderBy("date").collect()
    assert [r.pages for r in user7] == [2, 1, 0, 2] and user7[0].date == dt.date(2024, 1, 1)


def test_access_log_stream_quarantines_bad_lines(spark, tmp_dir):
    good, bad, ck = f"{tmp_dir}/good", f"{tmp_dir}/bad", f"{tmp_dir}/ck"
    _run(spark, tmp_dir, lambda s, **p: jobs.access_log_parse_stream(s, good, bad, ck), [LOG_FIRST, LOG_SECOND])
    rows = spark.read.parquet(good).drop(jobs.BATCH_COL).orderBy("timestamp").collect()
    assert [(r.ip, r.request_method, r.status, r.size) for r in rows] == [
        ("1.1.1.1", "GET /a HTTP/1.1", "200", 12),
        ("2.2.2.2", "GET /b HTTP/1.1", "404", None),
        ("1.1.1.1", "GET /a HTTP/1.1", "200", 15),
    ]
    quarantined = sorted(r.line for r in spark.read.parquet(bad).collect())
    assert quarantined == sorted(["", LOG_FIRST[1]])


def test_good_lines_are_not_held_as_text(spark, tmp_dir, monkeypatch):
    lines = spark.createDataFrame([(x,) for x in [*LOG_FIRST, *LOG_SECOND, None]], TEXT_LINES)
    held, frame, persist = [], type(lines), type(lines).persist
    monkeypatch.setattr(frame, "persist", lambda df: held.extend(df.select("good", "line").collect()) or persist(df))
    lines.coalesce(1).write.parquet(f"{tmp_dir}/source")
    jobs.access_log_parse_stream(jobs.file_stream(spark, f"{tmp_dir}/source", TEXT_LINES), f"{tmp_dir}/good", f"{tmp_dir}/bad", f"{tmp_dir}/ck")
    assert [r.line for r in held if r.good] == [None] * 3
    assert {r.line for r in held if not r.good} == {LOG_FIRST[1], "", None}
    assert {r.line for r in spark.read.parquet(f"{tmp_dir}/bad").collect()} == {LOG_FIRST[1], "", None}


def test_ip_status_counts_stream(spark, tmp_dir):
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _run(spark, tmp_dir, lambda s, **p: jobs.ip_status_counts_stream(s, out, ck), [LOG_FIRST, LOG_SECOND])
    got = {(r.ip, r.status): r.requests for r in jobs.read_ip_status_counts(spark, out).collect()}
    assert got == {("1.1.1.1", "200"): 2, ("2.2.2.2", "404"): 1}


def test_clean_page_views_stream_is_exactly_once(spark, tmp_dir):
    from spark_outliers.sources.schemas import COHORTS, PAGE_VIEWS

    cohorts = spark.createDataFrame([(1, "Ada", None, 1, dt.date(2020, 1, 1), dt.date(2020, 6, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), None)], COHORTS)
    rows = [("2024-01-01", "09:00:00", "toc", 7, 1, "ip"), ("2024-01-01", "09:00:00", "toc", 7, 1, "ip"), ("2024-01-02", "bad", None, 8, None, None)]
    source, out, ck = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    for chunk in (rows[:2], rows[2:]):
        spark.createDataFrame(chunk, PAGE_VIEWS).coalesce(1).write.mode("append").parquet(source)
        jobs.clean_page_views_stream(jobs.file_stream(spark, source, PAGE_VIEWS, 1), cohorts, out, ck)
    jobs.clean_page_views_stream(jobs.file_stream(spark, source, PAGE_VIEWS, 1), cohorts, out, ck)
    got = spark.read.parquet(out).orderBy("date").collect()
    assert len(got) == 3
    assert [r.is_data_science for r in got] == [True, True, False]
    assert got[2].datetime is None and got[2].cohort is None


def test_busy_user_is_summed_before_the_shuffle(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"user_id": [7] * 500 + [8], "day": [1] * 400 + [2] * 100 + [1], "page": [1] * 499 + [0, 1]})
    expected = [(7, 1, 400), (7, 2, 99), (8, 1, 1)]
    sent = [tuple(r.values()) for b in jobs._sum_days(iter([batch])) for r in b.to_pylist()]
    assert sorted(sent) == expected
    monkeypatch.setattr(jobs, "MAX_HELD_DAYS", 4)
    parts = [tuple(r.values()) for b in jobs._sum_days(iter([batch] * 3)) for r in b.to_pylist()]
    assert len(parts) == 6 and sum(n for *_, n in parts) == 3 * 500
    assert list(jobs._sum_days(iter([]))) == []
