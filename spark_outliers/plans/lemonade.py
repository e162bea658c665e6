"""Jobs over daily lemonade stand results: summaries, fences, sigma rules and a normality screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.operators.ordering import with_position
from spark_outliers.operators.outliers import iqr_bounds, iqr_outliers, normality_screen, sigma_outliers
from spark_outliers.operators.profile import describe_numeric
from spark_outliers.sources.tables import read_table

# Continuous measures of a stand day (stand_id is an identifier, Date and Day are labels).
MEASURES = ["Temperature", "Rainfall", "Flyers", "Price", "Sales"]
ROW_ID = ["stand_id", "Date"]


def lemonade(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemonade")


def lemonade_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(lemonade(spark, data_dir), MEASURES)


def lemonade_describe_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = lemonade(spark, data_dir).where(F.col("Day").isNotNull())
    return describe_numeric(days, MEASURES, group_cols=["Day"])


def lemonade_iqr_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_bounds(lemonade(spark, data_dir), MEASURES, ks=(1.5, 3.0))


def lemonade_iqr_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = iqr_outliers(lemonade(spark, data_dir), MEASURES, ROW_ID, ks=(1.5, 3.0))
    return out.select(*ROW_ID, "column_name", "k", "value", "side")


def normality_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normality_screen(lemonade(spark, data_dir), MEASURES, alpha=0.05)


def lemonade_sigma_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sigma_outliers(lemonade(spark, data_dir), MEASURES, ROW_ID, k=2.0)
    return out.select(*ROW_ID, "column_name", "value", "z", "beyond_3")


def position_bins(df: DataFrame, order: list[str], cols: list[str], x_bins: int = 100, y_bins: int = 20) -> DataFrame:
    """Each column against row position in ``order``, as counts of a grid's cells.

    Null values keep their position and are not counted; a constant column lies in bin 0.
    """
    placed, total = with_position(df, order)
    x = F.floor(F.lit(x_bins) * F.col("position") / F.lit(float(max(total, 1)))).cast("int").alias("x_bin")
    long = placed.select(x, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(["x_bin"], cols, "column_name", "v")
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "x_bin", "v").agg(F.count(F.lit(1)).alias("n"))
    ends = df.agg(*[f(F.col(c).cast("double")).alias(f"{c}_{end}") for c in cols for end, f in (("lo", F.min), ("hi", F.max))])
    ends = ends.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_lo").alias("lo"), F.col(f"{c}_hi").alias("hi")) for c in cols])))
    part = F.try_divide(F.lit(float(y_bins)) * (F.col("v") - F.col("lo")), F.col("hi") - F.col("lo"))
    y = F.least(F.coalesce(F.floor(part), F.lit(0)), F.lit(y_bins - 1)).cast("int").alias("y_bin")
    return counts.join(ends, "column_name").groupBy("column_name", "x_bin", y).agg(F.sum("n").cast("bigint").alias("count"))


def lemonade_position_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure against the stand days in date order, to show drifts and outlying days."""
    days = lemonade(spark, data_dir).withColumn("_day", F.try_to_date("Date", "M/d/yy"))
    return position_bins(days, ["_day", "stand_id", "Date"], MEASURES)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``lemonade``, stating what each job returns.


def _per_measure(template: str, joiner: str = "\nUNION ALL\n") -> str:
    return joiner.join(template.format(c=c) for c in MEASURES)


LEMONADE_POSITION_BINS_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (ORDER BY try_strptime(Date, '%m/%d/%y') NULLS FIRST, stand_id NULLS FIRST, Date NULLS FIRST) - 1 AS position,
         count(*) OVER () AS total
  FROM lemonade
),
v AS ({_per_measure(
    "SELECT '{c}' AS column_name, position, total, CAST({c} AS DOUBLE) AS v, CAST(min({c}) OVER () AS DOUBLE) AS lo, "
    "CAST(max({c}) OVER () AS DOUBLE) AS hi FROM p")})
SELECT column_name, CAST(floor(100 * position / total) AS INT) AS x_bin,
       CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor(20 * (v - lo) / (hi - lo)), 19) AS INT) END AS y_bin, count(*) AS count
FROM v WHERE v IS NOT NULL GROUP BY ALL
"""


_DESCRIBE = (
    "SELECT {group}'{{c}}' AS column_name, count({{c}}) AS count, avg({{c}}) AS mean, stddev_samp({{c}}) AS std, "
    "CAST(min({{c}}) AS DOUBLE) AS min, quantile_cont({{c}}, 0.25) AS q25, quantile_cont({{c}}, 0.5) AS q50, "
    "quantile_cont({{c}}, 0.75) AS q75, CAST(max({{c}}) AS DOUBLE) AS max FROM lemonade {where}"
)

LEMONADE_DESCRIBE_SQL = _per_measure(_DESCRIBE.format(group="", where=""))
LEMONADE_DESCRIBE_BY_DAY_SQL = _per_measure(_DESCRIBE.format(group="Day, ", where="WHERE Day IS NOT NULL GROUP BY Day"))

LEMONADE_IQR_BOUNDS_SQL = f"""
WITH q AS ({_per_measure("SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM lemonade")})
SELECT column_name, k, q1, q3, q3 - q1 AS iqr, q1 - k * (q3 - q1) AS lower_bound, q3 + k * (q3 - q1) AS upper_bound
FROM q, (VALUES (1.5), (3.0)) ks(k)
"""

LEMONADE_IQR_OUTLIERS_SQL = f"""
WITH b AS ({LEMONADE_IQR_BOUNDS_SQL}),
v AS ({_per_measure("SELECT stand_id, Date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM lemonade WHERE {c} IS NOT NULL")})
SELECT stand_id, Date, v.column_name, k, value, CASE WHEN value < lower_bound THEN 'lower' ELSE 'upper' END AS side
FROM v JOIN b USING (column_name) WHERE value < lower_bound OR value > upper_bound
"""

LEMONADE_SIGMA_OUTLIERS_SQL = f"""
WITH s AS ({_per_measure("SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std FROM lemonade")}),
v AS ({_per_measure("SELECT stand_id, Date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM lemonade WHERE {c} IS NOT NULL")}),
z AS (SELECT stand_id, Date, column_name, value, (value - mean) / std AS z FROM v JOIN s USING (column_name) WHERE std > 0)
SELECT stand_id, Date, column_name, value, z, abs(z) >= 3 AS beyond_3 FROM z WHERE abs(z) >= 2
"""

NORMALITY_SCREEN_SQL = f"""
WITH m AS ({_per_measure("SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mu FROM lemonade")}),
c AS ({_per_measure(
    "SELECT '{c}' AS column_name, avg(power({c} - mu, 2)) AS m2, avg(power({c} - mu, 3)) AS m3, avg(power({c} - mu, 4)) AS m4 "
    "FROM lemonade, (SELECT mu FROM m WHERE column_name = '{c}') WHERE {c} IS NOT NULL")}),
s AS (SELECT m.column_name, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
             CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM m JOIN c USING (column_name))
SELECT *, n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4) AS jb,
       exp(-(n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4)) / 2) AS p_value,
       exp(-(n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4)) / 2) >= 0.05 AS is_normal
FROM s
"""
