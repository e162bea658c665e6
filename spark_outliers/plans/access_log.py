"""Jobs over the web server access log: parsing, cleaning and frequency-based anomalies.

The cleaning step optionally appends extra request rows (for example planted anomalies) by
column name before typing, so they go through exactly the same clean-up as parsed lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.functions import bytes_to_mb, parse_log_timestamp, strip_page_param, strip_quotes
from spark_outliers.operators.io import materialize, write_table
from spark_outliers.operators.outliers import heavy_hitters, rare_values, sigma_outliers
from spark_outliers.operators.profile import (
    crosstab_counts,
    describe_numeric,
    group_count_all,
    top_values,
    value_counts,
)
from spark_outliers.operators.timeseries import sparse_bands
from spark_outliers.session import scratch_path
from spark_outliers.sources.tables import read_text_lines
from spark_outliers.sources.text_logs import access_log_scan, access_log_tokens, computed_once, parse_access_log_tokens

REQUEST_COLUMNS = ["ip", "timestamp", "request_method", "status", "size", "destination", "request_agent"]
CLEAN_COLUMNS = [*REQUEST_COLUMNS, "size_mb"]
TEXT_COLUMNS = ["request_method", "destination", "request_agent"]


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-log lines of ``data_dir`` parsed into seven raw fields."""
    return access_log_scan(read_text_lines(spark, data_dir, "access_log"))


def clean_requests(parsed: DataFrame, extra_rows: DataFrame | None = None) -> DataFrame:
    """Typed, cleaned requests: UTC instant, status as a category, unquoted text, no paging.

    ``extra_rows`` (same seven columns, any order) are appended by name before cleaning;
    repeats are kept.
    """
    rows = parsed.select(*REQUEST_COLUMNS)
    if extra_rows is not None:
        rows = rows.unionByName(extra_rows.select(*REQUEST_COLUMNS), allowMissingColumns=True)
    cleaned = rows.select(
        F.col("ip"),
        parse_log_timestamp(F.col("timestamp")).alias("timestamp"),
        strip_page_param(strip_quotes(F.col("request_method"))).alias("request_method"),
        F.col("status").cast("string").alias("status"),
        F.col("size").cast("bigint").alias("size"),
        strip_quotes(F.col("destination")).alias("destination"),
        strip_quotes(F.col("request_agent")).alias("request_agent"),
    )
    return cleaned.withColumn("size_mb", bytes_to_mb(F.col("size")))


def clean_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw ``line`` next to its cleaned request columns and a ``good`` flag.

    A line is good when it is non-empty and its timestamp and status both parse; repeats
    are kept.  Used by the streaming job, which quarantines the lines that are not good.
    """
    line = F.col(line_col)
    cut = lines.select(line.alias("line"), computed_once(access_log_tokens(line), "_tokens"))
    raw = cut.select("line", *[c.alias(n) for n, c in parse_access_log_tokens(F.col("_tokens")).items()])
    cleaned = raw.select(
        "line",
        F.col("ip"),
        parse_log_timestamp(F.col("timestamp")).alias("timestamp"),
        strip_page_param(strip_quotes(F.col("request_method"))).alias("request_method"),
        F.col("status").cast("string").alias("status"),
        F.col("size").cast("bigint").alias("size"),
        strip_quotes(F.col("destination")).alias("destination"),
        strip_quotes(F.col("request_agent")).alias("request_agent"),
    ).withColumn("size_mb", bytes_to_mb(F.col("size")))
    good = F.col("line").isNotNull() & (F.col("line") != F.lit("")) & F.col("timestamp").isNotNull() & F.col("status").isNotNull()
    return cleaned.withColumn("good", F.coalesce(good, F.lit(False)))


def write_clean_requests(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Write the cleaned request table to a new folder and return it read back."""
    return write_table(cleaned, scratch_path(spark, "clean_access_log"))


def ip_value_counts(cleaned: DataFrame) -> DataFrame:
    """Requests per address, most first; a missing address counts as a value of its own."""
    return value_counts(cleaned, "ip", dropna=False)


def ip_column_counts(cleaned: DataFrame) -> DataFrame:
    """Per non-null address, the non-null count of every other column."""
    return group_count_all(cleaned.select(*CLEAN_COLUMNS), "ip")


def ip_status_crosstab(cleaned: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Requests per (address, status) as one column per status text; absent pairs are null."""
    return crosstab_counts(cleaned, "ip", "status", statuses)


def request_value_counts(cleaned: DataFrame) -> DataFrame:
    """Requests per cleaned request line, most first; null counts as a value."""
    return value_counts(cleaned, "request_method", dropna=False)


def request_column_counts(cleaned: DataFrame) -> DataFrame:
    """Per non-null request line, the non-null count of every other column."""
    cols = ["request_method"] + [c for c in CLEAN_COLUMNS if c != "request_method"]
    return group_count_all(cleaned.select(*cols), "request_method")


def describe_requests(cleaned: DataFrame) -> DataFrame:
    """Summary statistics of the numeric columns (status is a category and is left out)."""
    return describe_numeric(cleaned, ["size", "size_mb"])


def size_density_by_ip(cleaned: DataFrame, grid_points: int = 100) -> DataFrame:
    """Gaussian kernel density of response size per address on a fixed grid of points.

    Per address with at least two sizes and positive sample std ``s``: bandwidth
    ``s * n**(-1/5)``, grid from ``min - 2 bw`` to ``max + 2 bw``.  Sizes are first reduced to
    (address, size, multiplicity), so a busy address with few distinct sizes costs little;
    each distinct size then contributes to every grid point, and the sums run as a grouped
    aggregate, never as one task per address.
    """
    base = cleaned.where(F.col("ip").isNotNull() & F.col("size").isNotNull()).select("ip", F.col("size").cast("double").alias("x"))
    stats = base.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo_x"),
        F.max("x").alias("hi_x"),
    )
    stats = materialize(stats.where((F.col("n") >= 2) & (F.col("s") > 0)), "size_density_stats")
    bw = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("bw", bw).withColumn("lo", F.col("lo_x") - 2 * F.col("bw")).withColumn("hi", F.col("hi_x") + 2 * F.col("bw"))
    distinct_sizes = base.groupBy("ip", "x").agg(F.count(F.lit(1)).alias("m"))
    # One row of statistics per address is joined; the grid is laid out afterwards.
    grid = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index")
    joined = distinct_sizes.join(stats.select("ip", "n", "bw", "lo", "hi"), "ip").select("*", grid)
    joined = joined.withColumn("size", F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(float(grid_points - 1)))
    u = (F.col("size") - F.col("x")) / F.col("bw")
    phi = F.exp(F.lit(-0.5) * u * u) / F.lit((2 * math.pi) ** 0.5)
    summed = joined.groupBy("ip", "grid_index", "size", "n", "bw").agg(F.sum(F.col("m") * phi).alias("_k"))
    return summed.select(
        "ip", F.col("grid_index").cast("int"), "size", (F.col("_k") / (F.col("n") * F.col("bw"))).alias("density")
    )


def rare_status_given_ip(cleaned: DataFrame, max_share: float = 0.01) -> DataFrame:
    """Share of each status within each address's requests; rare below ``max_share``."""
    return rare_values(cleaned, "status", given="ip", max_share=max_share).select("ip", "status", "count", "share", "is_rare")


def rare_requests(cleaned: DataFrame, max_share: float = 0.01) -> DataFrame:
    """Share of each request line among all requests; rare below ``max_share``."""
    return rare_values(cleaned, "request_method", max_share=max_share).select("request_method", "count", "share", "is_rare")


def busiest_ips(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most requests, ranked, ties by address."""
    return top_values(cleaned, "ip", k, "requests")


def approx_busiest_ips(cleaned: DataFrame, min_share: float = 0.01, max_error_share: float = 0.001) -> DataFrame:
    """Heavy-hitter addresses with approximate counts from mergeable sketches."""
    out = heavy_hitters(cleaned, "ip", min_share, max_error_share)
    return out.select("ip", F.col("approx_count").alias("approx_requests"))


def large_response_outliers(cleaned: DataFrame, k: float = 2.0) -> DataFrame:
    """Requests whose size is at least ``k`` population standard deviations from the mean."""
    keyed = cleaned.select("ip", "timestamp", "request_method", "status", "size")
    cols = ["ip", "timestamp", "request_method", "status", "size"]
    out = sigma_outliers(keyed.withColumn("_size", F.col("size")), ["_size"], cols, k=k)
    return out.select(*cols, "z", "beyond_3")


def hourly_ip_bands(cleaned: DataFrame, span: float = 24, weight: float = 2) -> DataFrame:
    """Requests per address and UTC hour, with exponentially weighted bands; bursts lie above them.

    Hours without requests count 0 in the bands and have no row.
    """
    timed = cleaned.where(F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
    counts = timed.groupBy("ip", F.expr("unix_seconds(timestamp) div 3600").alias("step")).agg(F.count("*").alias("requests"))
    bands = sparse_bands(counts, ["ip"], "step", "requests", span, weight)
    hour = F.timestamp_seconds(F.col("step") * 3600).alias("hour")
    return bands.select("ip", hour, "requests", "midband", "ub", "lb", "pct_b", F.coalesce(F.col("pct_b") > 1, F.lit(False)).alias("is_burst"))


def suspicious_clients(cleaned: DataFrame) -> DataFrame:
    """One row for each address with a finding: burst hours, outlying sizes or rare statuses.

    ``cleaned`` is read once for each kind of finding, so it should be a written table.
    """
    rows = {
        "requests": cleaned,
        "burst_hours": hourly_ip_bands(cleaned).where("is_burst"),
        "odd_sizes": large_response_outliers(cleaned),
        "rare_statuses": rare_status_given_ip(cleaned).where("is_rare"),
    }
    counted = None
    for name, found in rows.items():
        own = found.where(F.col("ip").isNotNull()).groupBy("ip").agg(*[F.count("*" if c == name else F.lit(None)).alias(c) for c in rows])
        counted = own if counted is None else counted.unionByName(own)
    kinds = sum((F.col(c) > 0).cast("int") for c in list(rows)[1:])
    summed = counted.groupBy("ip").agg(*[F.sum(c).alias(c) for c in rows])
    return summed.withColumn("kinds", kinds).where("kinds > 0")
