"""Counts, summaries and outliers of requests, and cluster reports, against rows worked out by hand."""

import datetime as dt

import pytest

from spark_outliers.plans import access_log

T = dt.datetime(2019, 4, 16, 12)
REQUESTS = [
    ("1.1.1.1", T, "GET /a", "200", 100, None, "x", 0.1),
    ("1.1.1.1", T, "GET /a", "200", 100, "/", "x", 0.1),
    ("1.1.1.1", None, "GET /b", "404", None, None, None, None),
    ("2.2.2.2", T, None, "200", 300, None, "x", 0.3),
    (None, T, "GET /a", "500", 500, None, "x", 0.5),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "ip string, timestamp timestamp, request_method string, status string, size long, destination string, request_agent string, size_mb double")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_value_counts_keep_missing_values(requests):
    assert rows(access_log.ip_value_counts(requests)) == [("1.1.1.1", 3), ("2.2.2.2", 1), (None, 1)]
    assert rows(access_log.request_value_counts(requests)) == [("GET /a", 3), ("GET /b", 1), (None, 1)]


def test_column_counts_leave_out_nulls(requests):
    by_ip = access_log.ip_column_counts(requests)
    assert by_ip.columns == ["ip", "timestamp", "request_method", "status", "size", "destination", "request_agent", "size_mb"]
    assert sorted(rows(by_ip)) == [("1.1.1.1", 2, 3, 3, 2, 1, 2, 2), ("2.2.2.2", 1, 0, 1, 1, 0, 1, 1)]
    by_request = access_log.request_column_counts(requests)
    assert by_request.columns == ["request_method", "ip", "timestamp", "status", "size", "destination", "request_agent", "size_mb"]
    assert sorted(rows(by_request)) == [("GET /a", 2, 3, 3, 3, 1, 3, 3), ("GET /b", 1, 0, 1, 0, 0, 0, 0)]


def test_statuses_and_busiest_addresses(requests):
    crossed = access_log.ip_status_crosstab(requests)
    assert crossed.columns == ["ip", "200", "404"]
    assert sorted(rows(crossed)) == [("1.1.1.1", 2, 1), ("2.2.2.2", 1, None)]
    assert rows(access_log.busiest_ips(requests, 1)) == [(1, "1.1.1.1", 3)]


def test_summary_of_sizes(requests):
    size = {r["column_name"]: r for r in access_log.describe_requests(requests).collect()}["size"]
    assert tuple(size)[1:] == pytest.approx((4, 250.0, 191.485421551268, 100, 100.0, 200.0, 350.0, 500))


def test_rare_requests_and_large_responses(spark, requests):
    assert sorted(rows(access_log.rare_requests(requests, 0.3))) == [("GET /a", 3, 0.75, False), ("GET /b", 1, 0.25, True)]
    many = spark.range(99).selectExpr("'3.3.3.3' ip", "null timestamp", "'GET /c' request_method", "'200' status", "10L size")
    one = spark.range(1).selectExpr("'4.4.4.4' ip", "null timestamp", "'GET /d' request_method", "'200' status", "1010L size")
    found = access_log.large_response_outliers(many.union(one)).collect()
    # Mean 20 and variance 0.01 * 0.99 * 1000 ** 2.
    assert [(r["ip"], r["size"], r["z"], r["beyond_3"]) for r in found] == [("4.4.4.4", 1010, pytest.approx(990 / 9900**0.5), True)]
