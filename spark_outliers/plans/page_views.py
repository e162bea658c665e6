"""Jobs over the curriculum page-view log: cleaning, profiling, splits and activity bands.

Two inputs describe the same kind of traffic: ``page_views`` rows with a cohort id, joined to
the small ``cohorts`` lookup, and ``curriculum_lines``, a raw whitespace-separated text dump.
Job functions take ``(spark, data_dir)``; the DataFrame functions they call take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.functions import combine_date_time, contains_any, date_parts, parse_date, weekday_name
from spark_outliers.operators.io import materialize, write_table
from spark_outliers.operators.joins import align_series, left_enrich
from spark_outliers.operators.ordering import ordered_concat, ordered_split
from spark_outliers.operators.profile import (
    describe_categorical,
    group_count,
    group_count_all,
    group_sum,
    table_profile,
    value_counts,
)
from spark_outliers.operators.timeseries import band_anomalies, band_series, daily_counts, ew_bollinger_bands
from spark_outliers.session import scratch_path, stable_path
from spark_outliers.sources.cached import cached_extract
from spark_outliers.sources.tables import read_table, read_text_lines
from spark_outliers.sources.text_logs import computed_once, whitespace_log_scan

PAGE_VIEW_COLUMNS = ["date", "time", "path", "user_id", "cohort_id", "ip"]

# Cohort-name fragments that mark the data-science programme (case-sensitive, as recorded).
DATA_SCIENCE_COHORT_PATTERNS = ["Ada", "Bayes", "Curie", "Darden", "Easley", "florence"]

# Total order of page views used wherever position matters; ties are identical rows.
PAGE_VIEW_ORDER = ["datetime", "path", "user_id", "cohort_id", "ip"]

# Band parameters of the activity jobs.
BAND_SPAN = 30
BAND_WEIGHT = 2


# --------------------------------------------------------------------------- DataFrame level


def join_cohorts(page_views: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every page view with all columns of its cohort (null when unmatched); rows are kept."""
    return left_enrich(page_views.select(*PAGE_VIEW_COLUMNS), cohorts, "cohort_id", "id")


def clean_page_views(page_views: DataFrame, cohorts: DataFrame, patterns=DATA_SCIENCE_COHORT_PATTERNS) -> DataFrame:
    """Page views with cohort name, parsed timestamp, calendar parts, weekday and programme flag."""
    enriched = join_cohorts(page_views, cohorts.select("id", "name"))
    with_ts = enriched.select("*", computed_once(combine_date_time("date", "time"), "datetime"))
    parts = date_parts(F.col("datetime"))
    return with_ts.select(
        *PAGE_VIEW_COLUMNS,
        F.col("id"),
        F.col("name").alias("cohort"),
        F.col("datetime"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["hour"].alias("hour"),
        weekday_name(F.col("datetime")).alias("weekday"),
        contains_any(F.col("name"), patterns).alias("is_data_science"),
    )


def user_activity_bands(parsed_lines: DataFrame, span: float = BAND_SPAN, weight: float = BAND_WEIGHT) -> DataFrame:
    """Per user and day of each user's gap-free span: pages viewed, EW bands and percent-b."""
    # Null users and days form their own groups here and are dropped by the band fold.
    daily = parsed_lines.groupBy("user_id", "date").agg(F.count(F.col("endpoint")).alias("pages"))
    bands = ew_bollinger_bands(daily, ["user_id"], "date", "pages", span=span, weight=weight, fill_gaps=True)
    return bands.select("user_id", "date", "pages", "midband", "ub", "lb", "pct_b")


def missing_cohort_counts(clean: DataFrame) -> DataFrame:
    """Data-quality counts: rows, null cohort ids, rows without a cohort name, flagged rows."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("cohort_id").isNull()).cast("bigint").alias("null_cohort_id"),
        F.count_if(F.col("cohort").isNull()).cast("bigint").alias("null_cohort"),
        F.count_if(F.col("is_data_science")).cast("bigint").alias("data_science_rows"),
    )


def distinct_ips_per_user(page_views: DataFrame) -> DataFrame:
    """Distinct non-null addresses (exact text) and row count per user."""
    return page_views.groupBy("user_id").agg(
        F.count_distinct(F.col("ip")).cast("bigint").alias("distinct_ips"),
        F.count(F.lit(1)).cast("bigint").alias("views"),
    )


def approx_distinct_ips_per_user(page_views: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per user (standard error ``relative_sd``)."""
    return page_views.groupBy("user_id").agg(
        F.approx_count_distinct(F.col("ip"), relative_sd).cast("bigint").alias("approx_distinct_ips"),
        F.count(F.lit(1)).cast("bigint").alias("views"),
    )


def user_ip_outliers(per_user: DataFrame, k: float = 1.5) -> DataFrame:
    """Users whose distinct-address count is strictly above ``q3 + k * (q3 - q1)`` over users."""
    q = per_user.agg(F.percentile(F.col("distinct_ips").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()["q"]
    if q is None:
        return per_user.select("user_id", "distinct_ips", F.lit(None).cast("double").alias("upper_bound")).limit(0)
    upper = q[1] + k * (q[1] - q[0])
    return per_user.where(F.col("distinct_ips") > F.lit(upper)).select(
        "user_id", "distinct_ips", F.lit(upper).cast("double").alias("upper_bound")
    )


def data_science_split(clean: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Data-science page views split in time order: the first 70 percent are ``train``."""
    flagged = clean.where(F.col("is_data_science"))
    return ordered_split(flagged, PAGE_VIEW_ORDER, train_fraction)


def split_timeline(split: DataFrame) -> DataFrame:
    """Views per (split, calendar date, address) for rows with an address and a timestamp."""
    base = split.where(F.col("ip").isNotNull() & F.col("datetime").isNotNull())
    return base.groupBy("split", F.to_date("datetime").alias("date"), "ip").agg(F.count(F.lit(1)).cast("bigint").alias("views"))


def hour_boxes(views: DataFrame, group: str) -> DataFrame:
    """Box-plot statistics of the access hour per (weekday, ``group``).

    Rows are first reduced to an hour histogram per group (at most 24 rows a group), which is
    written once; the quartiles are weighted percentiles over that histogram, and the
    whiskers and outlier counts a second pass over it.
    """
    keys = ["weekday", group]
    base = views.where(F.col("hour").isNotNull())
    hist = materialize(base.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("n")), "hour_histogram")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quart = hist.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.percentile(F.col("hour").cast("double"), probs, F.col("n")).alias("q")
    )
    quart = quart.select(
        *keys, "n_rows",
        F.col("q").getItem(0).alias("q1"), F.col("q").getItem(1).alias("median"), F.col("q").getItem(2).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_lo", F.col("q1") - F.lit(1.5) * iqr).withColumn("_hi", F.col("q3") + F.lit(1.5) * iqr)
    joined = hist.join(fences, keys, "inner")
    stats = joined.groupBy(*keys, "n_rows", "q1", "median", "q3").agg(
        F.min(F.when(F.col("hour") >= F.col("_lo"), F.col("hour"))).cast("int").alias("whisker_low"),
        F.max(F.when(F.col("hour") <= F.col("_hi"), F.col("hour"))).cast("int").alias("whisker_high"),
    )
    outliers = joined.join(stats.select(*keys, "whisker_low", "whisker_high"), keys)
    out_counts = outliers.groupBy(*keys).agg(
        F.sum(F.when((F.col("hour") < F.col("whisker_low")) | (F.col("hour") > F.col("whisker_high")), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("outliers")
    )
    return stats.join(out_counts, keys).select(
        *keys, F.col("n_rows").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def hour_box_stats(clean: DataFrame) -> DataFrame:
    """Box-plot statistics of the access hour per (weekday, cohort) for data-science views."""
    return hour_boxes(clean.where(F.col("is_data_science")), "cohort")


def box_stats_by_program(clean: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Box-plot statistics of the access hour per (weekday, programme).

    Cohort names repeat across programmes, so the programme comes from the cohort's id.
    Views without a programme are left out.
    """
    programs = cohorts.select("id", "program_id").where(F.col("program_id").isNotNull())
    return hour_boxes(clean.join(programs, "id"), "program_id")


def access_after_course(page_views: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Users who read the curriculum after their cohort's last day, per user and cohort.

    Views are first counted per user, cohort and day, so a busy user costs one row a day.
    """
    dated = page_views.select("user_id", "cohort_id", computed_once(combine_date_time("date", "time"), "datetime"))
    dated = dated.where(F.col("datetime").isNotNull()).select("user_id", "cohort_id", F.to_date("datetime").alias("day"))
    days = dated.groupBy("user_id", "cohort_id", "day").agg(F.count(F.lit(1)).alias("n"))
    ends = cohorts.select(F.col("id").alias("cohort_id"), "end_date")
    late = F.col("day") > F.col("end_date")
    return (
        days.join(ends, "cohort_id")
        .groupBy("user_id", "cohort_id", "end_date")
        .agg(
            F.sum("n").cast("bigint").alias("views"),
            F.sum(F.when(late, F.col("n"))).cast("bigint").alias("late_views"),
            F.count_if(late).cast("bigint").alias("late_days"),
            F.max(F.when(late, F.col("day"))).alias("last_view"),
        )
        .where(F.col("late_views") > 0)
    )


def reconcile_page_logs(page_views: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Daily views per user in the database log and in the text dump, side by side.

    A day that only one source holds has a null count for the other one.
    """
    keys = ["user_id", "date"]
    log = page_views.select("user_id", parse_date(F.col("date")).alias("date"))
    sides = align_series(
        daily_counts(log, ["user_id"], "date", None, "log_views", fill_gaps=False),
        daily_counts(parsed_lines.select(*keys), ["user_id"], "date", None, "dump_views", fill_gaps=False),
        keys,
    )
    none = F.lit(0).cast("bigint")
    return sides.select(
        *keys, "log_views", "dump_views", (F.coalesce("log_views", none) - F.coalesce("dump_views", none)).alias("difference")
    )


# --------------------------------------------------------------------------- job level


def load_page_views(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "cohorts")


def clean_page_views_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    views, cohorts = load_page_views(spark, data_dir)
    return clean_page_views(views, cohorts)


def parsed_curriculum_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitespace_log_scan(read_text_lines(spark, data_dir, "curriculum_lines"))


def cached_log_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views joined to every cohort column, saved once under the checkpoint root and reused."""
    path = stable_path(spark, "extracts", "page_views_with_cohorts", data_dir)

    def build() -> DataFrame:
        views, cohorts = load_page_views(spark, data_dir)
        return join_cohorts(views, cohorts)

    return cached_extract(spark, path, build)


def clean_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the page views and write the cleaned table; returns the written table."""
    return write_table(clean_page_views_frame(spark, data_dir), scratch_path(spark, "clean_page_views"))


def whitespace_log_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_curriculum_lines(spark, data_dir)


def user_activity_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_bands(parsed_curriculum_lines(spark, data_dir))


def unusual_activity_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days above their upper band (``pct_b > 1``)."""
    bands = user_activity_bands_job(spark, data_dir)
    return band_anomalies(bands, side="upper").drop("side")


def band_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_anomalies(user_activity_bands_job(spark, data_dir), side="both")


def band_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_series(user_activity_bands_job(spark, data_dir), ["user_id"], "date", "pages")


def data_science_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_science_split(clean_page_views_frame(spark, data_dir))


def split_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_timeline(data_science_train_test_split_job(spark, data_dir))


def hour_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_box_stats(clean_page_views_frame(spark, data_dir))


def box_stats_by_program_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats_by_program(clean_page_views_frame(spark, data_dir), read_table(spark, data_dir, "cohorts"))


def access_after_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_after_course(*load_page_views(spark, data_dir))


def reconcile_page_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_page_logs(read_table(spark, data_dir, "page_views"), parsed_curriculum_lines(spark, data_dir))


def distinct_ips_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_ips_per_user(read_table(spark, data_dir, "page_views"))


def approx_distinct_ips_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_ips_per_user(read_table(spark, data_dir, "page_views"))


def user_ip_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_ip_outliers(distinct_ips_per_user_job(spark, data_dir))


def missing_cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_cohort_counts(clean_page_views_frame(spark, data_dir))


def hits_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(clean_page_views_frame(spark, data_dir), ["weekday"], "ip", "ip_count")


def hits_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(clean_page_views_frame(spark, data_dir), ["hour"], "ip", "ip_count")


def data_science_hits_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_page_views_frame(spark, data_dir).where(F.col("is_data_science"))
    return group_count(clean, ["hour"], "ip", "ip_count")


def hits_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(clean_page_views_frame(spark, data_dir), ["weekday", "hour"], "ip", "ip_count")


def counts_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count_all(clean_page_views_frame(spark, data_dir), "weekday")


def user_id_sum_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_sum(clean_page_views_frame(spark, data_dir), "weekday", "user_id")


def ip_concat_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_concat(clean_page_views_frame(spark, data_dir), "weekday", "ip", PAGE_VIEW_ORDER)


def data_science_date_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_page_views_frame(spark, data_dir).where(F.col("is_data_science"))
    return value_counts(clean, "date", dropna=False)


def describe_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_page_views_frame(spark, data_dir)
    return describe_categorical(clean, [c for c in clean.columns if c != "datetime"])


def page_view_table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(clean_page_views_frame(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the raw tables, stating what each job returns.

_WS = r"[ \t\n\x0B\f\r]"

WHITESPACE_LOG_SCAN_SQL = f"""
WITH t AS (
  SELECT string_split_regex(line, '{_WS}') AS f FROM curriculum_lines
  WHERE line IS NOT NULL AND NOT regexp_full_match(line, '{_WS}*')
)
SELECT
  CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[1] AS DATE) END AS date,
  nullif(f[3], '') AS endpoint,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS cohort_id,
  nullif(f[6], '') AS source_ip
FROM t
"""

CLEAN_PAGE_VIEWS_SQL = """
SELECT v.date, v.time, v.path, v.user_id, v.cohort_id, v.ip, c.id, c.name AS cohort,
  CASE WHEN regexp_full_match(v.date || ' ' || v.time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(v.date || ' ' || v.time AS TIMESTAMP) END AS datetime,
  CAST(year(datetime) AS INT) AS year, CAST(month(datetime) AS INT) AS month,
  CAST(day(datetime) AS INT) AS day, CAST(hour(datetime) AS INT) AS hour,
  dayname(datetime) AS weekday,
  coalesce(regexp_matches(c.name, 'Ada|Bayes|Curie|Darden|Easley|florence'), false) AS is_data_science
FROM page_views v LEFT JOIN cohorts c ON v.cohort_id = c.id
"""

CACHED_LOG_EXTRACT_SQL = """
SELECT v.date, v.time, v.path, v.user_id, v.cohort_id, v.ip, c.*
FROM page_views v LEFT JOIN cohorts c ON v.cohort_id = c.id
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_PAGE_VIEWS_SQL})\n{body}"


USER_ACTIVITY_BANDS_SQL = f"""
WITH parsed AS ({WHITESPACE_LOG_SCAN_SQL}),
daily AS (
  SELECT user_id, date, count(endpoint) AS pages FROM parsed
  WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id, date
),
spans AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY user_id),
spine AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
series AS (SELECT s.user_id, s.date, coalesce(d.pages, 0) AS pages FROM spine s LEFT JOIN daily d USING (user_id, date)),
pairs AS (
  SELECT a.user_id, a.date, a.pages, b.pages AS x, pow(1 - 2.0 / ({BAND_SPAN} + 1), a.date - b.date) AS w
  FROM series a JOIN series b ON a.user_id = b.user_id AND b.date <= a.date
),
m AS (SELECT user_id, date, pages, sum(w) AS W, sum(w * w) AS W2, sum(w * x) / sum(w) AS mid FROM pairs GROUP BY user_id, date, pages),
v AS (
  SELECT p.user_id, p.date, m.pages, m.mid, m.W, m.W2, sum(p.w * (p.x - m.mid) * (p.x - m.mid)) / any_value(m.W) AS var
  FROM pairs p JOIN m USING (user_id, date) GROUP BY p.user_id, p.date, m.pages, m.mid, m.W, m.W2
),
s AS (SELECT *, CASE WHEN W * W - W2 > 0 THEN sqrt(greatest(var, 0) * W * W / (W * W - W2)) END AS std FROM v)
SELECT user_id, date, pages, mid AS midband, mid + {BAND_WEIGHT} * std AS ub, mid - {BAND_WEIGHT} * std AS lb,
  CASE WHEN std >= 1e-9 THEN (pages - (mid - {BAND_WEIGHT} * std)) / (2 * {BAND_WEIGHT} * std) END AS pct_b
FROM s
"""

UNUSUAL_ACTIVITY_DAYS_SQL = f"SELECT * FROM ({USER_ACTIVITY_BANDS_SQL}) WHERE pct_b > 1"

BAND_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN pct_b > 1 THEN 'upper' ELSE 'lower' END AS side
FROM ({USER_ACTIVITY_BANDS_SQL}) WHERE pct_b > 1 OR pct_b < 0
"""

BAND_SERIES_SQL = f"""
SELECT user_id, date, series, value FROM (
  UNPIVOT (SELECT user_id, date, CAST(pages AS DOUBLE) AS pages, midband, ub, lb FROM ({USER_ACTIVITY_BANDS_SQL}))
  ON pages, midband, ub, lb INTO NAME series VALUE value
) WHERE value IS NOT NULL
"""

DISTINCT_IPS_PER_USER_SQL = "SELECT user_id, count(DISTINCT ip) AS distinct_ips, count(*) AS views FROM page_views GROUP BY user_id"

USER_IP_OUTLIERS_SQL = f"""
WITH d AS ({DISTINCT_IPS_PER_USER_SQL}),
b AS (SELECT quantile_cont(distinct_ips, 0.75) + 1.5 * (quantile_cont(distinct_ips, 0.75) - quantile_cont(distinct_ips, 0.25)) AS ub FROM d)
SELECT user_id, distinct_ips, ub AS upper_bound FROM d, b WHERE distinct_ips > ub
"""

MISSING_COHORT_COUNTS_SQL = _with_clean(
    "SELECT count(*) AS total_rows, count_if(cohort_id IS NULL) AS null_cohort_id, "
    "count_if(cohort IS NULL) AS null_cohort, count_if(is_data_science) AS data_science_rows FROM clean"
)
HITS_BY_WEEKDAY_SQL = _with_clean("SELECT weekday, count(ip) AS ip_count FROM clean WHERE weekday IS NOT NULL GROUP BY weekday")
HITS_BY_HOUR_SQL = _with_clean("SELECT hour, count(ip) AS ip_count FROM clean WHERE hour IS NOT NULL GROUP BY hour")
DATA_SCIENCE_HITS_BY_HOUR_SQL = _with_clean(
    "SELECT hour, count(ip) AS ip_count FROM clean WHERE is_data_science AND hour IS NOT NULL GROUP BY hour"
)
HITS_BY_WEEKDAY_HOUR_SQL = _with_clean(
    "SELECT weekday, hour, count(ip) AS ip_count FROM clean WHERE weekday IS NOT NULL AND hour IS NOT NULL GROUP BY weekday, hour"
)
COUNTS_BY_WEEKDAY_SQL = _with_clean(
    "SELECT weekday, count(date) AS date, count(time) AS time, count(path) AS path, count(user_id) AS user_id, "
    "count(cohort_id) AS cohort_id, count(ip) AS ip, count(id) AS id, count(cohort) AS cohort, count(datetime) AS datetime, "
    "count(year) AS year, count(month) AS month, count(day) AS day, count(hour) AS hour, count(is_data_science) AS is_data_science "
    "FROM clean WHERE weekday IS NOT NULL GROUP BY weekday"
)
USER_ID_SUM_BY_WEEKDAY_SQL = _with_clean(
    "SELECT weekday, coalesce(sum(user_id), 0) AS user_id FROM clean WHERE weekday IS NOT NULL GROUP BY weekday"
)
IP_CONCAT_BY_WEEKDAY_SQL = _with_clean(
    "SELECT weekday, string_agg(ip, '' ORDER BY datetime NULLS FIRST, path NULLS FIRST, user_id NULLS FIRST, "
    "cohort_id NULLS FIRST, ip NULLS FIRST) AS ip FROM clean WHERE weekday IS NOT NULL GROUP BY weekday"
)
DATA_SCIENCE_DATE_COUNTS_SQL = _with_clean("SELECT date, count(*) AS count FROM clean WHERE is_data_science GROUP BY date")
DATA_SCIENCE_TRAIN_TEST_SPLIT_SQL = _with_clean(
    """, ds AS (SELECT * FROM clean WHERE is_data_science),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY datetime NULLS FIRST, path NULLS FIRST, user_id NULLS FIRST,
                                        cohort_id NULLS FIRST, ip NULLS FIRST) AS rn,
         count(*) OVER () AS n
  FROM ds
)
SELECT * EXCLUDE (rn, n), CASE WHEN rn <= round_even(0.7 * n, 0) THEN 'train' ELSE 'test' END AS split FROM ranked"""
).replace("clean AS (", "clean AS (", 1)
SPLIT_TIMELINE_SQL = f"""
SELECT split, CAST(datetime AS DATE) AS date, ip, count(*) AS views FROM ({DATA_SCIENCE_TRAIN_TEST_SPLIT_SQL})
WHERE ip IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
"""
ACCESS_AFTER_COURSE_SQL = _with_clean(
    """SELECT v.user_id, v.cohort_id, c.end_date, count(*) AS views,
  count_if(CAST(v.datetime AS DATE) > c.end_date) AS late_views,
  count(DISTINCT CAST(v.datetime AS DATE)) FILTER (CAST(v.datetime AS DATE) > c.end_date) AS late_days,
  max(CAST(v.datetime AS DATE)) FILTER (CAST(v.datetime AS DATE) > c.end_date) AS last_view
FROM clean v JOIN cohorts c ON v.cohort_id = c.id WHERE v.datetime IS NOT NULL
GROUP BY v.user_id, v.cohort_id, c.end_date HAVING late_views > 0"""
)
RECONCILE_PAGE_LOGS_SQL = f"""
WITH parsed AS ({WHITESPACE_LOG_SCAN_SQL}),
days AS (SELECT user_id, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day FROM page_views),
a AS (SELECT user_id, day AS date, count(*) AS log_views FROM days WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
b AS (SELECT user_id, date, count(*) AS dump_views FROM parsed WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(log_views, 0) - coalesce(dump_views, 0) AS difference FROM a FULL JOIN b USING (user_id, date)
"""
HOUR_BOX_STATS_SQL = _with_clean(
    """, b AS (SELECT * FROM clean WHERE is_data_science AND hour IS NOT NULL),
q AS (SELECT weekday, cohort, count(*) AS n, quantile_cont(hour, 0.25) AS q1, quantile_cont(hour, 0.5) AS median,
             quantile_cont(hour, 0.75) AS q3 FROM b GROUP BY weekday, cohort),
w AS (SELECT q.*, (SELECT min(hour) FROM b WHERE b.weekday = q.weekday AND b.cohort = q.cohort AND hour >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT max(hour) FROM b WHERE b.weekday = q.weekday AND b.cohort = q.cohort AND hour <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT w.*, (SELECT count(*) FROM b WHERE b.weekday = w.weekday AND b.cohort = w.cohort AND (hour < whisker_low OR hour > whisker_high)) AS outliers
FROM w"""
)
BOX_STATS_BY_PROGRAM_SQL = _with_clean(
    """, b AS (SELECT v.weekday, c.program_id, v.hour FROM clean v JOIN cohorts c ON v.cohort_id = c.id
            WHERE c.program_id IS NOT NULL AND v.hour IS NOT NULL),
q AS (SELECT weekday, program_id, count(*) AS n, quantile_cont(hour, 0.25) AS q1, quantile_cont(hour, 0.5) AS median,
             quantile_cont(hour, 0.75) AS q3 FROM b GROUP BY weekday, program_id),
w AS (SELECT q.*, min(b.hour) FILTER (b.hour >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(b.hour) FILTER (b.hour <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN b USING (weekday, program_id) GROUP BY ALL)
SELECT w.*, count_if(b.hour < whisker_low OR b.hour > whisker_high) AS outliers
FROM w JOIN b USING (weekday, program_id) GROUP BY ALL"""
)
