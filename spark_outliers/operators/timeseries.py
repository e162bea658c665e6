"""Daily activity series and exponentially weighted Bollinger bands, for every key at once.

Raw rows are first reduced to one count per (key, day) with a partial (map-side) aggregate,
so a key holding a large share of the rows costs no more than any other after the first
shuffle.  A key's daily series is bounded by its calendar span, not by data volume; the
band fold then runs per key in a grouped Pandas function, which is linear in that span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_outliers.session import ship_package

# Bands narrower than this are treated as zero width: percent-b is undefined there.
ZERO_WIDTH = 1e-9


def daily_counts(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str | None,
    out_col: str = "pages",
    fill_gaps: bool = True,
) -> DataFrame:
    """Non-null ``value_col`` values per key and day; missing days inside a key's span count 0.

    With ``value_col=None`` every row counts.  The gap-free spine is one
    ``sequence(first_day, last_day)`` per key, exploded and left-joined to the counts.
    """
    keys = list(keys)
    counted = F.count(F.col(value_col)) if value_col else F.count(F.lit(1))
    base = df.where(F.col(day_col).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    counts = base.groupBy(*keys, day_col).agg(counted.alias(out_col))
    if not fill_gaps:
        return counts
    spine = (
        counts.groupBy(*keys)
        .agg(F.min(day_col).alias("_first"), F.max(day_col).alias("_last"))
        .select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias(day_col))
    )
    return spine.join(counts, [*keys, day_col], "left").select(
        *keys, day_col, F.coalesce(F.col(out_col), F.lit(0)).cast("bigint").alias(out_col)
    )


def _ew_frame(values: np.ndarray, span: float) -> tuple[np.ndarray, np.ndarray]:
    """EW mean and bias-corrected EW std of one series; std is NaN on the first value."""
    ewm = pd.Series(values).ewm(span=span)
    return ewm.mean().to_numpy(), ewm.std().to_numpy()


def bands_from_days(
    day_num: np.ndarray, counts_in: np.ndarray, span: float, weight: float, fill_gaps: bool = True
) -> tuple[np.ndarray, ...]:
    """Bands of one series given as day numbers and counts (repeated days are added).

    Returns ``(days, counts, midband, std, ub, lb, pct_b)`` as arrays in day order.
    """
    if fill_gaps:
        first = int(day_num.min())
        day_out = np.arange(first, int(day_num.max()) + 1, dtype="int64")
        counts = np.zeros(len(day_out), dtype="int64")
        np.add.at(counts, day_num - first, counts_in)
    else:
        day_out, inverse = np.unique(day_num, return_inverse=True)
        counts = np.zeros(len(day_out), dtype="int64")
        np.add.at(counts, inverse, counts_in)
    mean, std = _ew_frame(counts.astype("float64"), span)
    ub = mean + weight * std
    lb = mean - weight * std
    with np.errstate(divide="ignore", invalid="ignore"):
        pct_b = np.where(np.isnan(std) | (std < ZERO_WIDTH), np.nan, (counts - lb) / (ub - lb))
    return day_out, counts, mean, std, ub, lb, pct_b


def _band_schema(df: DataFrame, keys: Sequence[str], day_col: str, value_col: str) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    fields.append(T.StructField(day_col, T.DateType()))
    fields.append(T.StructField(value_col, T.LongType()))
    fields += [T.StructField(n, T.DoubleType()) for n in ("midband", "std", "ub", "lb", "pct_b")]
    return T.StructType(fields)


def _empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row pandas frame whose dtypes Arrow maps onto ``schema``."""
    dtypes = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64", T.BooleanType: "bool"}
    return pd.DataFrame({f.name: pd.Series([], dtype=dtypes.get(type(f.dataType), "object")) for f in schema.fields})


def ew_bollinger_bands(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str = "date",
    value_col: str = "pages",
    span: float = 30.0,
    weight: float = 2.0,
    fill_gaps: bool = True,
) -> DataFrame:
    """EW Bollinger bands and percent-b over each key's daily series.

    ``daily`` holds one row per (key, day) with a count; rows with a null key or day are
    ignored.  With ``fill_gaps`` each key's
    series is completed with zero days from its first to its last day before folding.
    Output adds ``midband``, ``std``, ``ub``, ``lb`` and ``pct_b``; ``ub``/``lb`` are null
    where ``std`` is, and ``pct_b`` is null for a null or zero-width band.
    """
    keys = list(keys)
    schema = _band_schema(daily, keys, day_col, value_col)
    names = [f.name for f in schema.fields]
    empty = _empty_frame(schema)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows without a key or a day are dropped here rather than by a filter, which the
        # optimizer would push back into the text parsing and evaluate there once per field.
        pdf = pdf[pdf[day_col].notna() & pdf[keys].notna().all(axis=1)]
        if pdf.empty:
            return empty
        day_num = pd.to_datetime(pdf[day_col]).to_numpy(dtype="datetime64[D]").astype("int64")
        counts_in = pdf[value_col].to_numpy(dtype="int64")
        day_out, counts, mean, std, ub, lb, pct_b = bands_from_days(day_num, counts_in, span, weight, fill_gaps)
        out = {k: np.repeat(pdf[k].iloc[0], len(day_out)) for k in keys}
        out.update(
            {
                day_col: day_out.astype("datetime64[D]"),
                value_col: counts,
                "midband": mean,
                "std": std,
                "ub": ub,
                "lb": lb,
                "pct_b": pct_b,
            }
        )
        out = pd.DataFrame(out)
        return out[names]

    ship_package(daily.sparkSession)
    cleaned = daily.select(*keys, F.col(day_col).cast("date").alias(day_col), F.col(value_col).cast("bigint").alias(value_col))
    return cleaned.groupBy(*keys).applyInPandas(fold, schema)


def percent_b(value: str = "pages", ub: str = "ub", lb: str = "lb", std: str = "std"):
    """``(value - lb) / (ub - lb)`` as a column; null for a null or zero-width band."""
    width_ok = F.col(std).isNotNull() & (F.col(std) >= F.lit(ZERO_WIDTH))
    return F.when(width_ok, F.try_divide(F.col(value) - F.col(lb), F.col(ub) - F.col(lb)))


def band_anomalies(bands: DataFrame, side: str = "both", pct_col: str = "pct_b") -> DataFrame:
    """Rows outside their band: ``pct_b > 1`` is ``upper``, ``pct_b < 0`` is ``lower``."""
    pct = F.col(pct_col)
    tagged = bands.withColumn("side", F.when(pct > 1, F.lit("upper")).when(pct < 0, F.lit("lower")))
    if side == "upper":
        return tagged.where(F.col("side") == "upper")
    if side == "lower":
        return tagged.where(F.col("side") == "lower")
    return tagged.where(F.col("side").isNotNull())


def band_series(bands: DataFrame, keys: Sequence[str], day_col: str = "date", value_col: str = "pages") -> DataFrame:
    """Long chart form: one ``(key, day, series, value)`` row per non-null count or band."""
    series = [value_col, "midband", "ub", "lb"]
    wide = bands.select(*keys, day_col, *[F.col(c).cast("double").alias(c) for c in series])
    long = wide.unpivot([*keys, day_col], series, "series", "value")
    return long.where(F.col("value").isNotNull())


def sparse_bands(counts: DataFrame, keys: Sequence[str], step: str, value: str, span: float, weight: float) -> DataFrame:
    """EW bands of each key's series over whole-numbered steps, at the steps that have a row.

    The series runs from a key's first step to its last, and steps without a row count 0, as in
    ``ew_bollinger_bands``.  They are not laid out: a run of zeros of any length is merged into
    the weighted mean and spread by formula, so an idle key costs nothing.  ``counts`` has one
    row per key and step.  Adds ``midband``, ``ub``, ``lb`` and ``pct_b``.
    """
    keys = list(keys)
    ship_package(counts.sparkSession)
    rate = 1 - 2 / (span + 1)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at = None, 0
        total = squares = mean = spread = 0.0  # sums of weights and of their squares, mean, weighted squared deviations
        for batch in batches:
            out: list[tuple[float | None, ...]] = []
            for *key, now, x in zip(*(batch.column(c).to_pylist() for c in [*keys, step, value])):
                if key != last:
                    last, total, squares, mean, spread = key, 0.0, 0.0, 0.0, 0.0
                else:
                    fade = rate ** (now - at)
                    # Weights of the empty steps since then, one step back from now.
                    idle, idle_squares = (rate - fade) / (1 - rate), (rate**2 - fade**2) / (1 - rate**2)
                    total, squares, spread = total * fade, squares * fade**2, spread * fade
                    if idle > 0:
                        spread += total * idle / (total + idle) * mean**2
                        mean *= total / (total + idle)
                        total, squares = total + idle, squares + idle_squares
                spread += total / (total + 1) * (x - mean) ** 2
                mean += (x - mean) / (total + 1)
                total, squares, at = total + 1, squares + 1, now
                free = total**2 - squares
                std = (spread * total / free) ** 0.5 if free > 1e-12 else None
                width = None if std is None else weight * std
                out.append((mean, *((None, None, None) if width is None else (mean + width, mean - width, None if std < ZERO_WIDTH else (x - mean + width) / (2 * width)))))
            columns = [pa.array(c, pa.float64()) for c in zip(*out)] if out else [pa.array([], pa.float64())] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "midband", "ub", "lb", "pct_b"])

    schema = T.StructType([*counts.schema.fields, *(T.StructField(c, T.DoubleType()) for c in ("midband", "ub", "lb", "pct_b"))])
    return counts.repartition(*keys).sortWithinPartitions(*keys, step).mapInArrow(fold, schema)
