"""Profiling: grouped counts, value frequencies, cross-tabs and summary statistics.

Summary statistics are computed in one wide aggregate per input (one pass, partial
aggregation on every executor) and reshaped afterwards, so the input is never exploded to
one row per (row, column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = [0.25, 0.5, 0.75]


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def quantiles(value: Column | str, probabilities: Sequence[float], exact: bool = True, accuracy: int = 10000) -> Column:
    """Quantiles of a column as an array.

    ``exact=True`` interpolates linearly between order statistics at ``p * (n - 1)``; its
    buffer holds each distinct value of a group once.  ``exact=False`` uses the
    Greenwald-Khanna sketch with relative rank error ``1 / accuracy``.
    """
    value = F.col(value) if isinstance(value, str) else value
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    if exact:
        return F.percentile(value, probs)
    return F.percentile_approx(value, probs, accuracy)


def _stat_aggs(col: str, exact: bool) -> list[Column]:
    v = F.col(col).cast("double")
    tag = _safe(col)
    q = quantiles(v, QUARTILES, exact)
    return [
        F.count(v).alias(f"{tag}__count"),
        F.avg(v).alias(f"{tag}__mean"),
        F.stddev_samp(v).alias(f"{tag}__std"),
        F.min(v).alias(f"{tag}__min"),
        q.alias(f"{tag}__q"),
        F.max(v).alias(f"{tag}__max"),
    ]


def _stat_struct(col: str) -> Column:
    tag = _safe(col)
    q = F.col(f"{tag}__q")
    return F.struct(
        F.lit(col).alias("column_name"),
        F.col(f"{tag}__count").cast("bigint").alias("count"),
        F.col(f"{tag}__mean").alias("mean"),
        F.col(f"{tag}__std").alias("std"),
        F.col(f"{tag}__min").alias("min"),
        q.getItem(0).alias("q25"),
        q.getItem(1).alias("q50"),
        q.getItem(2).alias("q75"),
        F.col(f"{tag}__max").alias("max"),
    )


def describe_numeric(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (), exact: bool = True, method: str = "sort"
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column (per group if given).

    One row per (group, column_name).  Nulls are ignored; std is null below two values.
    Exact quartiles come from the sort-based method of ``operators.quantiles``, whatever the
    size of the input; ``method="buffer"`` asks for Spark's in-memory ``percentile`` instead.
    ``exact=False`` uses the Greenwald-Khanna sketch.
    """
    from spark_outliers.operators.quantiles import quantile_table

    group_cols = list(group_cols)
    chosen = "approx" if not exact else method
    if chosen != "sort":
        aggs = [a for c in cols for a in _stat_aggs(c, chosen == "buffer")]
        wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
        return wide.select(*group_cols, F.inline(F.array(*[_stat_struct(c) for c in cols])))
    aggs = [a for c in cols for a in _stat_aggs(c, True)[:4] + _stat_aggs(c, True)[5:]]
    wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{_safe(c)}__count").cast("bigint").alias("count"),
                F.col(f"{_safe(c)}__mean").alias("mean"),
                F.col(f"{_safe(c)}__std").alias("std"),
                F.col(f"{_safe(c)}__min").alias("min"),
                F.col(f"{_safe(c)}__max").alias("max"),
            )
            for c in cols
        ]
    )
    stats = wide.select(*group_cols, F.inline(rows))
    q = quantile_table(df, cols, QUARTILES, group_cols, method="sort")
    key = F.struct(*group_cols, "column_name").alias("_key")
    joined = stats.withColumn("_key", key).join(q.select(key, "q"), "_key", "left")
    return joined.select(
        *group_cols, "column_name", "count", "mean", "std", "min",
        F.col("q").getItem(0).alias("q25"), F.col("q").getItem(1).alias("q50"), F.col("q").getItem(2).alias("q75"), "max",
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top and freq of every column, each value read as text.

    ``top`` is the most frequent non-null value, ties going to the smallest in binary
    order; ``top`` and ``freq`` are null for an all-null column.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], list(cols), "column_name", "value")
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    non_null = F.col("value").isNotNull()
    best = F.min_by(F.when(non_null, F.col("value")), F.when(non_null, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    summary = freq.groupBy("column_name").agg(
        F.sum(F.when(non_null, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("count"),
        F.count(F.when(non_null, F.lit(1))).cast("bigint").alias("unique"),
        best.alias("top"),
        F.max(F.when(non_null, F.col("n"))).cast("bigint").alias("freq"),
    )
    # Keep every requested column, even one that never appears (all rows null give one null group).
    order = F.array(*[F.lit(c) for c in cols])
    return summary.withColumn("_pos", F.array_position(order, F.col("column_name"))).orderBy("_pos").drop("_pos")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: its SQL type, its non-null count and the table's row count."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    wide = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows), F.col("_total").cast("bigint").alias("total_rows"))


def value_counts(df: DataFrame, col: str, dropna: bool = True, count_col: str = "count") -> DataFrame:
    """Rows per distinct value, most frequent first, ties by value ascending, nulls last.

    With ``dropna=False`` null is counted as a value of its own.
    """
    base = df if not dropna else df.where(F.col(col).isNotNull())
    counts = base.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(col).asc_nulls_last())


def group_count(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str, dropna: bool = True) -> DataFrame:
    """Non-null ``value_col`` values per key combination; null keys are dropped by default."""
    base = df
    if dropna:
        for k in keys:
            base = base.where(F.col(k).isNotNull())
    return base.groupBy(*keys).agg(F.count(F.col(value_col)).cast("bigint").alias(out_col))


def group_count_all(df: DataFrame, key: str, dropna: bool = True) -> DataFrame:
    """Per key, the number of non-null values in every other column, under its own name."""
    base = df.where(F.col(key).isNotNull()) if dropna else df
    others = [c for c in df.columns if c != key]
    return base.groupBy(key).agg(*[F.count(F.col(c)).cast("bigint").alias(c) for c in others])


def group_sum(df: DataFrame, key: str, value_col: str, dropna: bool = True) -> DataFrame:
    """Numeric sum per key; 0 when every value of the group is null."""
    base = df.where(F.col(key).isNotNull()) if dropna else df
    return base.groupBy(key).agg(F.coalesce(F.sum(value_col), F.lit(0)).cast("bigint").alias(value_col))


def crosstab_counts(df: DataFrame, row_col: str, col_col: str, values: Sequence | None = None) -> DataFrame:
    """Rows per (row value, column value) as a wide table; absent pairs are null, not 0.

    The pair counts are aggregated once (partial aggregation first) and written to the
    checkpoint folder; the column values, which become column names in ascending order,
    are read from that small table, and the pivot runs over it instead of the raw rows.
    """
    from spark_outliers.operators.io import materialize

    base = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    pairs = materialize(base.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("_n")), "crosstab_pairs")
    if values is None:
        values = [r[0] for r in pairs.select(col_col).distinct().orderBy(col_col).collect()]
    out = pairs.groupBy(row_col).pivot(col_col, list(values)).agg(F.first("_n"))
    return out.select(row_col, *[F.col(f"`{c}`").cast("bigint").alias(str(c)) for c in out.columns if c != row_col])


def top_values(df: DataFrame, col: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values with their rank (ties by value, binary order)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(col).asc()).limit(k)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(col).asc())))
    return ranked.select(F.col("rank").cast("int"), col, count_col)
