"""Jobs that look for unusual users in the curriculum logs, each in its own way, and a report that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_outliers.functions import combine_date_time
from spark_outliers.operators.io import materialize
from spark_outliers.operators.isolation import isolation_scores
from spark_outliers.operators.sessions import mark_bursts, sessions, wall_seconds
from spark_outliers.operators.timeseries import ZERO_WIDTH
from spark_outliers.plans import page_views as pv
from spark_outliers.sources.tables import read_table
from spark_outliers.sources.text_logs import computed_once

DAY_FEATURES = ["views", "paths", "ips", "hours"]


def timed_views(page_views: DataFrame) -> DataFrame:
    """Page views with their parsed ``datetime``; those without one are left out."""
    timed = page_views.select("user_id", "path", "ip", computed_once(combine_date_time("date", "time"), "datetime"))
    return timed.where(F.col("datetime").isNotNull())


def session_gaps_per_user(page_views: DataFrame, pause: int = 1800, k: float = 3.0) -> DataFrame:
    """Sessions of each user, with those marked whose busiest minute is far above the usual one."""
    return mark_bursts(sessions(timed_views(page_views), "user_id", "datetime", pause), k)


def isolation_user_days(page_views: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Each user's days, scored by how easily random splits isolate them from all others."""
    days = timed_views(page_views).groupBy("user_id", F.to_date("datetime").alias("date")).agg(
        F.count("*").alias("views"),
        F.count_distinct("path").alias("paths"),
        F.count_distinct("ip").alias("ips"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("datetime")))).cast("bigint").alias("hours"),
    )
    days = materialize(days, "user_days")
    scored = days.withColumn("score", isolation_scores(days, DAY_FEATURES))
    return scored.withColumn("is_anomaly", F.coalesce(F.col("score") > min_score, F.lit(False)))


def test_period_anomalies(split: DataFrame, max_share: float = 0.01) -> DataFrame:
    """Test views at hours that were rare for their weekday in the train part.

    ``share`` is the part of a weekday's train views that fell into the hour, 0 if none did or
    if train holds no such weekday.  Test views never count towards it.
    """
    timed = materialize(split.where(F.col("datetime").isNotNull()), "split_views")
    usual = timed.where("split = 'train'").groupBy("weekday", "hour").count()
    total = usual.groupBy("weekday").agg(F.sum("count").alias("total"))
    shares = usual.join(total, "weekday").select("weekday", "hour", (F.col("count") / F.col("total")).alias("share"))
    judged = timed.where("split = 'test'").join(shares, ["weekday", "hour"], "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    return judged.where(F.col("share") < max_share).select("user_id", "cohort", "datetime", "path", "ip", "weekday", "hour", "share")


def suspicious_users(unusual_days: DataFrame, ip_outliers: DataFrame, user_sessions: DataFrame, rare_hours: DataFrame) -> DataFrame:
    """One row for each user with a finding, with the number of findings of each kind.

    The four tables are counted apart and added up, so a user may occur in any of them.
    """
    findings = {"unusual_days": unusual_days, "many_ips": ip_outliers, "burst_sessions": user_sessions.where("is_burst"), "rare_hour_views": rare_hours}
    counted = None
    for name, rows in findings.items():
        own = rows.groupBy("user_id").agg(*[F.count("*" if c == name else F.lit(None)).alias(c) for c in findings])
        counted = own if counted is None else counted.unionByName(own)
    summed = counted.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in findings])
    kinds = sum((F.col(c) > 0).cast("int") for c in findings)
    return summed.select("user_id", *[(F.col(c) > 0).alias(c) if c == "many_ips" else F.col(c) for c in findings], kinds.alias("kinds"))


def shared_accounts(page_views: DataFrame, pause: int = 1800) -> DataFrame:
    """Users whose visits from different addresses overlap, with how often and how many at once.

    A visit is a run of views of one user from one address without a longer ``pause``.  Starts and ends
    are added up in time order, an hour of a user at a time, on top of the visits open before
    that hour; so a busy user is spread over many tasks.
    """
    views = timed_views(page_views).where(F.col("user_id").isNotNull() & F.col("ip").isNotNull())
    visits = sessions(views.select(F.struct("user_id", "ip").alias("account"), "datetime"), "account", "datetime", pause)
    turns = F.array(*[F.struct(F.col(c).alias("at"), F.lit(step).alias("step")) for c, step in (("session_start", 1), ("session_end", -1))])
    turns = visits.select("account.user_id", F.inline(turns)).withColumn("hour", F.floor(wall_seconds(F.col("at")) / 3600))
    turns = materialize(turns, "visit_turns")

    by_hour = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = turns.groupBy("user_id", "hour").agg(F.sum("step").alias("change"))
    before = hours.select("user_id", "hour", F.coalesce(F.sum("change").over(by_hour), F.lit(0)).alias("before"))
    # At the same moment starts come before ends, since both belong to the visit.
    within = Window.partitionBy("user_id", "hour").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    opened = turns.withColumn("open", F.sum("step").over(within)).join(before, ["user_id", "hour"]).where("step = 1")
    opened = opened.select("user_id", "at", (F.col("open") + F.col("before")).alias("open"))
    found = opened.groupBy("user_id").agg(
        F.count("*").alias("visits"),
        F.sum(F.col("open") - 1).alias("overlaps"),
        F.max("open").alias("peak_addresses"),
        F.min(F.when(F.col("open") > 1, F.col("at"))).alias("first_overlap"),
    )
    return found.where("overlaps > 0")


def cohort_page_outliers(page_views: DataFrame, cohorts: DataFrame, k: float = 3.0) -> DataFrame:
    """Pages whose share of one cohort's views is far from that of the programme's other cohorts.

    Shares are compared by a two-sample z-test; pages with fewer than five expected views on either
    side are left out.  Everything after the first count works on one row per cohort and page.
    """
    programmes = cohorts.where(F.col("program_id").isNotNull()).select(F.col("id").alias("cohort_id"), "program_id").distinct()
    read = page_views.where(F.col("path").isNotNull()).groupBy("cohort_id", "path").agg(F.count("*").alias("views"))
    read = materialize(read.join(programmes, "cohort_id"), "cohort_pages")
    own = read.groupBy("program_id", "cohort_id").agg(F.sum("views").alias("n"))
    both = own.join(own.groupBy("program_id").agg(F.sum("n").alias("all_n")), "program_id").where("all_n > n")
    # Fewer than ten views of a page in all can never give five expected ones on both sides.
    pages = read.groupBy("program_id", "path").agg(F.sum("views").alias("all_views")).where("all_views >= 10")
    enough = F.col("all_views") * F.least(F.col("n"), F.col("all_n") - F.col("n")) >= 5 * F.col("all_n")
    judged = pages.join(both, "program_id").where(enough & (F.col("all_views") < F.col("all_n")))
    judged = judged.join(read.select("cohort_id", "path", "views"), ["cohort_id", "path"], "left").withColumn("views", F.coalesce("views", F.lit(0)))
    m, q = F.col("all_n") - F.col("n"), F.col("all_views") / F.col("all_n")
    shares = judged.select("cohort_id", "path", "views", (F.col("views") / F.col("n")).alias("share"), ((F.col("all_views") - F.col("views")) / m).alias("other_share"), F.sqrt(q * (1 - q) * (1 / F.col("n") + 1 / m)).alias("error"))
    z = (F.col("share") - F.col("other_share")) / F.col("error")
    return shares.withColumn("z", z).drop("error").where(F.abs("z") >= k)


def rolling_user_bands(bands: DataFrame, window: int = 30, weight: float = 2.0) -> DataFrame:
    """Bands over each user's last ``window`` days, beside the exponentially weighted percent-b.

    ``bands`` holds a row for every day of each user, so rows can be counted for days.  Sums of
    whole numbers keep days that left the window from leaving a trace.
    """
    last = Window.partitionBy("user_id").orderBy("date").rowsBetween(-(window - 1), 0)
    pages = F.col("pages").cast("decimal(19, 0)")
    n, total, squares = F.count("*").over(last), F.sum("pages").over(last), F.sum(pages * pages).over(last)
    summed = bands.select("user_id", "date", "pages", F.col("pct_b").alias("ew_pct_b"), n.alias("n"), total.alias("total"), squares.alias("squares"))
    apart = F.col("n") * F.col("squares") - F.col("total").cast("decimal(19, 0)") * F.col("total")
    std = F.when(F.col("n") > 1, F.sqrt(apart.cast("double") / (F.col("n") * (F.col("n") - 1))))
    banded = summed.select("*", (F.col("total") / F.col("n")).alias("midband"), std.alias("std"))
    banded = banded.select("*", (F.col("midband") + weight * F.col("std")).alias("ub"), (F.col("midband") - weight * F.col("std")).alias("lb"))
    pct_b = F.when(F.col("std") >= ZERO_WIDTH, (F.col("pages") - F.col("lb")) / (F.col("ub") - F.col("lb")))
    return banded.select("user_id", "date", "pages", "midband", "ub", "lb", pct_b.alias("pct_b"), "ew_pct_b")


def session_gaps_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_gaps_per_user(read_table(spark, data_dir, "page_views"))


def isolation_user_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return isolation_user_days(read_table(spark, data_dir, "page_views"))


def test_period_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_period_anomalies(pv.data_science_train_test_split_job(spark, data_dir))


def suspicious_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four findings of every user, each taken over the whole logs."""
    return suspicious_users(
        pv.unusual_activity_days_job(spark, data_dir),
        pv.user_ip_outliers_job(spark, data_dir),
        session_gaps_per_user_job(spark, data_dir),
        test_period_anomalies_job(spark, data_dir),
    )


def shared_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_accounts(read_table(spark, data_dir, "page_views"))


def cohort_page_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_page_outliers(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "cohorts"))


def rolling_user_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_user_bands(pv.user_activity_bands_job(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL

SESSION_GAPS_PER_USER_SQL = f"""
WITH clean AS ({pv.CLEAN_PAGE_VIEWS_SQL}),
v AS (SELECT user_id, datetime, epoch(datetime)::BIGINT AS sec FROM clean WHERE datetime IS NOT NULL),
g AS (SELECT *, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS gap FROM v),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY sec) AS session,
    count(*) OVER (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS peak
  FROM g
),
t AS (
  SELECT user_id, session::BIGINT AS session, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS views,
    max(gap) FILTER (gap > 1800) AS gap_before, quantile_cont(gap, 0.5) FILTER (gap <= 1800) AS median_gap, max(peak) AS peak_views
  FROM s GROUP BY user_id, session
),
m AS (SELECT avg(peak_views) AS mean, stddev_pop(peak_views) AS std FROM t)
SELECT t.*, std > 0 AND peak_views - mean >= 3 * std AS is_burst FROM t, m
"""

TEST_PERIOD_ANOMALIES_SQL = f"""
WITH split AS ({pv.DATA_SCIENCE_TRAIN_TEST_SPLIT_SQL}),
train AS (SELECT weekday, hour, count(*) AS n FROM split WHERE split = 'train' AND datetime IS NOT NULL GROUP BY ALL),
days AS (SELECT weekday, sum(n) AS total FROM train GROUP BY weekday)
SELECT user_id, cohort, datetime, path, ip, weekday, hour, coalesce(n / total, 0) AS share
FROM split LEFT JOIN train USING (weekday, hour) LEFT JOIN days USING (weekday)
WHERE split = 'test' AND datetime IS NOT NULL AND coalesce(n / total, 0) < 0.01
"""

SUSPICIOUS_USERS_SQL = f"""
WITH found AS (
  SELECT user_id, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM ({pv.UNUSUAL_ACTIVITY_DAYS_SQL})
  UNION ALL SELECT user_id, 0, 1, 0, 0 FROM ({pv.USER_IP_OUTLIERS_SQL})
  UNION ALL SELECT user_id, 0, 0, 1, 0 FROM ({SESSION_GAPS_PER_USER_SQL}) WHERE is_burst
  UNION ALL SELECT user_id, 0, 0, 0, 1 FROM ({TEST_PERIOD_ANOMALIES_SQL})
)
SELECT user_id, sum(a) AS unusual_days, sum(b) > 0 AS many_ips, sum(c) AS burst_sessions, sum(d) AS rare_hour_views,
  (sum(a) > 0)::INT + (sum(b) > 0)::INT + (sum(c) > 0)::INT + (sum(d) > 0)::INT AS kinds
FROM found GROUP BY user_id
"""

ROLLING_USER_BANDS_SQL = f"""
WITH b AS (SELECT user_id, date, pages, pct_b AS ew_pct_b FROM ({pv.USER_ACTIVITY_BANDS_SQL})),
s AS (SELECT *, avg(pages) OVER w AS midband, stddev_samp(pages) OVER w AS std FROM b
      WINDOW w AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT user_id, date, pages, midband, midband + 2 * std AS ub, midband - 2 * std AS lb,
  CASE WHEN std >= 1e-9 THEN (pages - midband + 2 * std) / (4 * std) END AS pct_b, ew_pct_b
FROM s
"""

SHARED_ACCOUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, ip, datetime FROM ({pv.CLEAN_PAGE_VIEWS_SQL}) WHERE datetime IS NOT NULL AND ip IS NOT NULL),
g AS (SELECT *, datetime - lag(datetime) OVER (PARTITION BY user_id, ip ORDER BY datetime) <= INTERVAL 1800 SECOND AS goes_on FROM v),
s AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id, ip ORDER BY datetime) AS visit FROM g),
t AS (SELECT user_id, ip, min(datetime) AS a, max(datetime) AS b FROM s GROUP BY user_id, ip, visit),
o AS (
  SELECT x.user_id, greatest(x.a, y.a) AS moment FROM t x JOIN t y ON x.user_id = y.user_id AND x.ip < y.ip AND x.a <= y.b AND y.a <= x.b
),
c AS (SELECT o.user_id, moment, count(DISTINCT t.ip) AS n FROM (SELECT DISTINCT * FROM o) o JOIN t ON t.user_id = o.user_id AND moment BETWEEN t.a AND t.b GROUP BY ALL)
SELECT user_id, (SELECT count(*) FROM t WHERE t.user_id = o.user_id) AS visits, count(*) AS overlaps,
  (SELECT max(n) FROM c WHERE c.user_id = o.user_id) AS peak_addresses, min(moment) AS first_overlap
FROM o GROUP BY user_id
"""

COHORT_PAGE_OUTLIERS_SQL = """
WITH r AS (SELECT program_id, cohort_id, path FROM page_views JOIN cohorts ON cohort_id = cohorts.id WHERE path IS NOT NULL AND program_id IS NOT NULL),
c AS (SELECT program_id, cohort_id, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT program_id, path, count(*) AS t FROM r GROUP BY ALL),
o AS (SELECT cohort_id, path, count(*) AS views FROM r GROUP BY ALL),
j AS (
  SELECT c.cohort_id, p.path, coalesce(views, 0) AS views, n, (SELECT sum(n) FROM c d WHERE d.program_id = c.program_id) - n AS m, t
  FROM c JOIN p USING (program_id) LEFT JOIN o ON o.cohort_id = c.cohort_id AND o.path = p.path
),
z AS (
  SELECT cohort_id, path, views, views / n AS share, (t - views) / m AS other_share,
    (views / n - (t - views) / m) / sqrt(t / (n + m) * (1 - t / (n + m)) * (1 / n + 1 / m)) AS z
  FROM j WHERE m > 0 AND t < n + m AND t * least(n, m) >= 5 * (n + m)
)
SELECT * FROM z WHERE abs(z) >= 3
"""
