"""Sessions: runs of one key's events with no long pause between them.

A busy key can hold most events, so no task ever sees all events of a key.  Events are first
counted per key and second, then worked on in chunks of one day, which hold at most 86,400
rows of a key.  What crosses a border between chunks travels in small tables with one row per
key and day: the last event before a chunk, and how many sessions started before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_outliers.operators.io import materialize

CHUNK = 86_400  # seconds


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a naive timestamp by its own clock, whatever the session's zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def sessions(events: DataFrame, key: str, time: str, pause: int = 1800, burst: int = 60) -> DataFrame:
    """One row per session of each ``key``: a gap of more than ``pause`` seconds starts a new one.

    Returns ``key``, ``session`` (from 1 in time order), ``session_start``, ``session_end``, ``views``,
    ``gap_before``, ``median_gap`` and ``peak_views``.  ``gap_before`` is null for a key's first session and
    ``median_gap`` for a session of one event.  ``peak_views`` is the largest number of events
    that lie less than ``burst`` seconds apart, first to last.  Events without a key or a time
    are left out; repeated events count each time.  ``time`` is a naive timestamp, and ``burst``
    may not exceed ``pause`` or a day.
    """
    if not 0 < burst <= min(pause, CHUNK):
        raise ValueError("burst must be positive and no longer than pause or a day")
    timed = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_time"))
    # A time is kept as its second and the rest, which is mostly 0 and takes hardly any room in shuffles.
    rest = ((F.date_part(F.lit("SECOND"), F.col("_time")) - F.second("_time")) * 1_000_000).cast("int")
    seconds = timed.groupBy("_key", wall_seconds(F.col("_time")).alias("_at")).agg(F.count("*").alias("_n"), F.min(rest).alias("_rest"))
    seconds = materialize(seconds, "session_seconds")
    own_chunk = F.floor(F.col("_at") / CHUNK)

    # The last event before each chunk.
    chunks = seconds.groupBy("_key", own_chunk.alias("_chunk")).agg(F.max("_at").alias("_last"))
    in_order = Window.partitionBy("_key").orderBy("_chunk")
    before = chunks.select("_key", "_chunk", F.lag("_last").over(in_order).alias("_before"))

    # The last seconds of a chunk also stand at the head of the next one, where bursts go on.
    reach = F.floor((F.col("_at") + burst - 1) / CHUNK)
    placed = seconds.select("*", F.explode(F.sequence(own_chunk, reach)).alias("_chunk"))
    within = Window.partitionBy("_key", "_chunk").orderBy("_at")
    peak = F.sum("_n").over(within.rangeBetween(-(burst - 1), 0))
    placed = placed.select("*", peak.alias("_peak"), F.lag("_at").over(within).alias("_previous")).where(F.col("_chunk") == own_chunk)
    placed = placed.join(before, ["_key", "_chunk"]).withColumn("_gap", F.col("_at") - F.coalesce("_previous", "_before"))
    placed = placed.withColumn("_first", F.col("_gap").isNull() | (F.col("_gap") > pause))
    marked = materialize(placed.drop("_previous", "_before"), "session_marks")

    # Sessions are numbered within each chunk, after all that started in earlier ones.
    started = marked.groupBy("_key", "_chunk").agg(F.count_if("_first").alias("_started"))
    earlier = F.coalesce(F.sum("_started").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = marked.join(started.select("_key", "_chunk", earlier.alias("_earlier")), ["_key", "_chunk"])
    number = F.col("_earlier") + F.sum(F.col("_first").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    # Events of the same second are 0 apart.  No gap inside a session exceeds ``pause``, which
    # bounds the distinct values behind the median.
    gaps = F.array(F.struct(F.lit(0).cast("long").alias("gap"), (F.col("_n") - 1).alias("times")), F.struct(F.col("_gap").alias("gap"), F.when(F.col("_first"), 0).otherwise(1).cast("long").alias("times")))
    numbered = numbered.withColumn("session", number).select("*", F.posexplode(gaps).alias("_side", "_between"))
    once = F.col("_side") == 0
    moment = F.expr("timestamp_ntz '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(_at as decimal(18, 6)) + _rest * 0.000001)").cast(timed.schema["_time"].dataType)
    return numbered.groupBy(F.col("_key").alias(key), "session").agg(
        F.min(moment).alias("session_start"),
        F.max(moment).alias("session_end"),
        F.sum(F.when(once, F.col("_n"))).alias("views"),
        F.max(F.when(F.col("_first"), F.col("_gap"))).alias("gap_before"),
        F.percentile(F.when(F.col("_between.times") > 0, F.col("_between.gap")), F.lit(0.5), F.greatest("_between.times", F.lit(1))).alias("median_gap"),
        F.max("_peak").alias("peak_views"),
    )


def mark_bursts(found: DataFrame, k: float = 3.0) -> DataFrame:
    """``found`` with ``is_burst``: ``peak_views`` at least ``k`` population deviations above the mean."""
    found = materialize(found, "sessions")
    spread = found.agg(F.avg("peak_views").alias("mean"), F.stddev_pop("peak_views").alias("std")).first()
    if not spread["std"]:
        return found.withColumn("is_burst", F.lit(False))
    return found.withColumn("is_burst", F.col("peak_views") - F.lit(spread["mean"]) >= F.lit(k * spread["std"]))
