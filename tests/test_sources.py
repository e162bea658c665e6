"""Text log readers, CSV round trips and saved extracts."""

import datetime as dt
import glob
import os
from spark_outliers.sources.csv import csv_scan, csv_sink
from spark_outliers.sources.text_logs import access_log_scan, whitespace_log_scan


def test_access_log_tokens_golden(spark):
    line = '10.0.0.1 - - [03/Feb/2024:01:02:03 +0000] "GET /a?page=2 HTTP/1.1" 200 12 "-" "ua 1.0 (x)"'
    row = access_log_scan(spark.createDataFrame([(line,)], "line string")).first()
    assert row.ip == "10.0.0.1"
    assert row.timestamp == "[03/Feb/2024:01:02:03 +0000]"
    assert row.request_method == '"GET /a?page=2 HTTP/1.1"'
    assert row.status == 200 and row.size == 12
    assert row.destination is None
    assert row.request_agent == '"ua 1.0 (x)"'


def test_access_log_odd_lines(spark):
    # Made-up log lines for the test: escaped quotes, a bare '-' size, junk, an unclosed quote.
    lines = [
        ("1.2.3.4 - - [x] \"GET / HTTP/1.1\" 304 - \"-\" \"a \\\"q\\\" b\"",),
        ("",),
        ("junk",),
        ("5.6.7.8 - - [t] \"unclosed quote here",),
        ("9.9.9.9  - [t] \"G\" 200 1 \"r\" \"u\"",),
    ]
    rows = access_log_scan(spark.createDataFrame(lines, "line string")).collect()
    assert len(rows) == 4
    assert rows[0].size is None and rows[0].status == 304
    assert rows[0].request_agent == '"a \\"q\\" b"'
    assert rows[1].ip == "junk" and rows[1].timestamp is None
    assert rows[2].request_method == '"unclosed quote here'
    # Two spaces after the address give an empty field of their own.
    assert rows[3].timestamp == "[t]" and rows[3].request_method == '"G"' and rows[3].request_agent == '"u"'


def test_whitespace_scan(spark):
    lines = [
        ("2019-01-07 10:00:00 toc 1 1 10.0.0.1",),
        ("2019-01-07 10:00:00 toc 1  ",),
        ("2019-01-07\t10:00:00 a/b 2 3 ip\r",),
        ("   ",),
        ("#",),
        ("2019-01-07 10:00:00 a b 2 3 ip",),
    ]
    rows = whitespace_log_scan(spark.createDataFrame(lines, "line string")).collect()
    assert len(rows) == 5
    assert rows[0].date == dt.date(2019, 1, 7) and rows[0].user_id == 1 and rows[0].source_ip == "10.0.0.1"
    assert rows[1].cohort_id is None and rows[1].source_ip is None
    assert rows[2].endpoint == "a/b" and rows[2].source_ip == "ip"
    assert rows[3].date is None and rows[3].endpoint is None
    # A space inside the path shifts the later fields; nothing repairs it.
    assert rows[4].endpoint == "a" and rows[4].user_id is None and rows[4].cohort_id == 2


def test_csv_round_trip_keeps_nulls_blanks_and_bits(spark, tmp_dir):
    rows = [(1, None, 0.1), (2, "", 1.0000000000000002), (3, ' a, "b"\nc ', None), (4, "é(x)", 1e-300)]
    df = spark.createDataFrame(rows, "id long, t string, x double")
    csv_sink(df, f"{tmp_dir}/out")
    back = csv_scan(spark, f"{tmp_dir}/out", df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_csv_quotes_only_what_needs_it(spark, tmp_dir):
    texts = ["plain", "two words", " lead", "trail ", "tab\t", "a,b", 'say "x"', "", None, "line\r\nbreak", "é", "\\N", "\\"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "`row, no` long, t string").coalesce(1)
    csv_sink(df, f"{tmp_dir}/out", rows_per_file=5)
    files = [open(f, newline="").read() for f in sorted(glob.glob(f"{tmp_dir}/out/part-*"))]
    assert len(files) == 3 and all(f.startswith('"row, no",t\n') for f in files)
    lines = "".join(f.split("\n", 1)[1] for f in files)
    assert lines == '0,plain\n1,two words\n2," lead"\n3,"trail "\n4,"tab\t"\n5,"a,b"\n6,"say ""x"""\n7,""\n8,\n9,"line\r\nbreak"\n10,é\n11,\\N\n12,\\\n'
    assert [r["t"] for r in csv_scan(spark, f"{tmp_dir}/out", df.schema).orderBy("`row, no`").collect()] == texts


def test_saved_extract_outlives_the_application(tmp_dir):
    """A second application finds the copy, though its source has changed meanwhile."""
    import subprocess
    import sys

    code = """
import sys
from pyspark.sql import SparkSession
from spark_outliers.session import stable_path
from spark_outliers.sources.cached import cached_extract
spark = SparkSession.builder.master("local[1]").config("spark.checkpoint.dir", sys.argv[1]).config("spark.ui.enabled", "false").getOrCreate()
paths = [stable_path(spark, "extracts", "t", d) for d in ("/a/b_c", "/a/b/c", "/a/b%2Fc")]
assert len(set(paths)) == 3
print("ROWS", cached_extract(spark, paths[0], lambda: spark.range(int(sys.argv[2]))).count())
"""
    runs = [subprocess.run([sys.executable, "-c", code, tmp_dir, n], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__)))) for n in ("3", "5")]
    assert ["ROWS 3" in r.stdout for r in runs] == [True, True], runs[0].stderr[-500:]
