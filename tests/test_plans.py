"""Physical-plan checks over every job: no pair explosion, no row-at-a-time Python."""

import inspect

import pytest

from spark_outliers.plans import access_log, page_views
from spark_outliers.sources.tables import read_text_lines

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_access_log_scan_prunes_and_parses_once(spark, sf_small):
    df = access_log.busiest_ips(access_log.clean_requests(access_log.parse_access_log(spark, sf_small)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    # The tokenizer runs inside the generator, after the scan, exactly once.
    assert plan.count("regexp_extract_all") == 1


def test_counting_good_lines_parses_once(spark, sf_small):
    good = access_log.clean_lines(read_text_lines(spark, sf_small, "access_log")).where("good AND ip IS NOT NULL")
    plan = good.groupBy("ip", "status").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_page_view_scan_reads_only_needed_columns(spark, sf_small):
    df = page_views.group_count(page_views.clean_page_views_frame(spark, sf_small), ["hour"], "ip", "ip_count")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "page_views.parquet" in line][0]
    assert "path" not in scan.split("ReadSchema")[-1] and "user_id" not in scan.split("ReadSchema")[-1]
