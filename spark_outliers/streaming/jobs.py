"""Structured Streaming versions of the cleaning and counting jobs.

Every job reads files arriving in a source folder, records its progress in a checkpoint
folder and can be stopped and restarted at any time without losing or repeating rows:

* page-view cleaning appends to a Parquet file sink, whose commit log makes it exactly-once;
* access-log parsing writes each micro-batch's good rows and quarantined raw lines into a
  folder named after the batch id, overwriting it, so a batch replayed after a failure
  replaces its own output instead of adding to it;
* the counting jobs keep running counts in Spark's state store and write the keys updated
  by each batch, tagged with the batch id; the current value of a key is its latest row;
* the band job keeps each user's daily counts as state and re-emits the user's bands
  whenever new (possibly late) lines for that user arrive.

No watermark is set: the counting state is one row per key (not per line), and a junk line
with a far-future date must not push genuine late lines out of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from spark_outliers.operators.timeseries import bands_from_days
from spark_outliers.plans.access_log import CLEAN_COLUMNS, clean_lines
from spark_outliers.plans.page_views import BAND_SPAN, BAND_WEIGHT, clean_page_views
from spark_outliers.session import ship_package
from spark_outliers.sources.text_logs import whitespace_log_scan

BATCH_COL = "batch_id"
MAX_HELD_DAYS = 200_000  # user-day sums a task holds before it sends them on


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch output: the batch's folder is replaced, never appended to."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The most recent row of each key from per-batch update folders."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(path)
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# --------------------------------------------------------------------------- page views


def clean_page_views_stream(
    views: DataFrame,
    cohorts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Clean arriving page views (stream-static join to cohorts) and append them to Parquet."""
    cleaned = clean_page_views(views, cohorts)
    writer = cleaned.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path).outputMode("append")
    return _start(writer, available_now, processing_time)


# --------------------------------------------------------------------------- access log


def labelled_requests(lines: DataFrame) -> DataFrame:
    """Cleaned requests with their ``good`` flag; only lines that are not good keep their raw text."""
    return clean_lines(lines).withColumn("line", F.when(~F.col("good"), F.col("line")))


def access_log_parse_stream(
    lines: DataFrame,
    requests_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Parse and clean arriving log lines; good rows to ``requests_path``, bad lines quarantined."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = labelled_requests(batch).persist()
        _write_batch(parsed.where(F.col("good")).select(*CLEAN_COLUMNS), requests_path, batch_id)
        _write_batch(parsed.where(~F.col("good")).select("line"), quarantine_path, batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return _start(writer, available_now, processing_time)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by a per-batch job, without the batch column."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(path).drop(BATCH_COL)


IP_STATUS_SCHEMA = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("status", T.StringType()), T.StructField("requests", T.LongType())]
)


def ip_status_counts_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Running request counts per (address, status) over the good lines."""
    good = clean_lines(lines).where(F.col("good") & F.col("ip").isNotNull())
    counts = good.groupBy("ip", "status").agg(F.count(F.lit(1)).alias("requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("ip", "status", F.col("requests").cast("bigint")), output_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return _start(writer, available_now, processing_time)


def read_ip_status_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_per_key(spark, output_path, ["ip", "status"], IP_STATUS_SCHEMA)


# --------------------------------------------------------------------------- page-view text dump

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("pages", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


def user_daily_counts_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Running pages and lines per (user, day) from arriving raw lines, late lines included."""
    parsed = whitespace_log_scan(lines).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    counts = parsed.groupBy("user_id", "date").agg(F.count(F.col("endpoint")).alias("pages"), F.count(F.lit(1)).alias("lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("user_id", "date", F.col("pages").cast("bigint"), F.col("lines").cast("bigint")), output_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return _start(writer, available_now, processing_time)


def read_user_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_per_key(spark, output_path, ["user_id", "date"], DAILY_SCHEMA)


BAND_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("pages", T.LongType()),
        T.StructField("midband", T.DoubleType()),
        T.StructField("ub", T.DoubleType()),
        T.StructField("lb", T.DoubleType()),
        T.StructField("pct_b", T.DoubleType()),
    ]
)
_BAND_STATE = T.StructType([T.StructField("days", T.ArrayType(T.LongType())), T.StructField("pages", T.ArrayType(T.LongType()))])


def _sum_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Page counts per user and day within one task, so that a busy user sends few rows on."""

    def summed(table: pa.Table) -> pa.Table:
        total = table.group_by(["user_id", "day"]).aggregate([("page", "sum")])
        return pa.table({"user_id": total["user_id"], "day": total["day"], "page": total["page_sum"]})

    held: list[pa.Table] = []
    for batch in batches:
        held.append(summed(pa.Table.from_batches([batch])))
        if sum(t.num_rows for t in held) > MAX_HELD_DAYS:
            yield from summed(pa.concat_tables(held)).to_batches()
            held = []
    if held:
        yield from summed(pa.concat_tables(held)).to_batches()


def user_bands_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    span: float = BAND_SPAN,
    weight: float = BAND_WEIGHT,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Keep every user's EW bands current as lines arrive; late lines revise later days too.

    State per user is its daily page counts (one entry per day of its span, bounded by the
    calendar, not by the data).  Each task first sums its lines per user and day; only those
    sums are shuffled and folded into the state.  The user's whole band series is then
    re-emitted.
    """
    ship_package(lines.sparkSession)
    parsed = whitespace_log_scan(lines).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    events = parsed.select("user_id", F.datediff(F.col("date"), F.lit("1970-01-01")).cast("bigint").alias("day"), F.col("endpoint").isNotNull().cast("bigint").alias("page"))

    events = events.mapInArrow(_sum_days, "user_id long, day long, page long")

    def update(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            days, pages = state.get
            totals = dict(zip(list(days), list(pages)))
        else:
            totals = {}
        for pdf in chunks:
            summed = pdf.groupby("day")["page"].sum()
            for day, n in summed.items():
                totals[int(day)] = totals.get(int(day), 0) + int(n)
        if not totals:
            return
        day_arr = np.fromiter(totals.keys(), dtype="int64")
        page_arr = np.fromiter(totals.values(), dtype="int64")
        state.update((day_arr.tolist(), page_arr.tolist()))
        day_out, counts, mean, std, ub, lb, pct_b = bands_from_days(day_arr, page_arr, span, weight, True)
        yield pd.DataFrame(
            {
                "user_id": np.repeat(key[0], len(day_out)).astype("int64"),
                "date": day_out.astype("datetime64[D]"),
                "pages": counts,
                "midband": mean,
                "ub": ub,
                "lb": lb,
                "pct_b": pct_b,
            }
        )

    bands = events.groupBy("user_id").applyInPandasWithState(update, BAND_SCHEMA, _BAND_STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output_path, batch_id)

    writer = bands.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return _start(writer, available_now, processing_time)


def read_user_bands(spark: SparkSession, output_path: str) -> DataFrame:
    """Each user's rows from the latest batch that re-emitted that user."""
    rows = spark.read.schema(T.StructType([*BAND_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(output_path)
    latest = rows.withColumn("_last", F.max(BATCH_COL).over(Window.partitionBy("user_id")))
    return latest.where(F.col(BATCH_COL) == F.col("_last")).select(*[f.name for f in BAND_SCHEMA.fields])


__all__ = [
    "file_stream",
    "clean_page_views_stream",
    "access_log_parse_stream",
    "read_batches",
    "ip_status_counts_stream",
    "read_ip_status_counts",
    "user_daily_counts_stream",
    "read_user_daily_counts",
    "user_bands_stream",
    "read_user_bands",
    "latest_per_key",
]
