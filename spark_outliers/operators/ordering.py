"""Operators that depend on a row order: previews, an ordered train/test split, ordered concatenation.

Spark rows have no position, so each operator takes explicit order columns.  None of them
funnels all rows through one task: the split range-partitions the sorted rows and numbers
them from per-partition offsets; the concatenation joins per-partition pieces in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_outliers.operators.io import materialize

# monotonically_increasing_id() keeps the partition index in the bits above this shift.
_PARTITION_SHIFT = 33


def _order_cols(order: Sequence[str], nulls_first: bool = True) -> list[Column]:
    return [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in order]


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n: each task keeps only its own first ``n``)."""
    return df.orderBy(*_order_cols(order)).limit(n)


def with_position(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``df`` with each row's ``position`` (from 0) in ``order``, and the number of rows.

    The rows are range-partitioned and sorted, each row gets ``monotonically_increasing_id``
    (partition index and position inside the partition) and the numbered table is written to
    the checkpoint folder, which fixes the numbering once for every later step.  Per-partition
    row counts (one number per partition) give each partition's offset.  Rows that tie on
    every order column are interchangeable.
    """
    mask = (1 << _PARTITION_SHIFT) - 1
    numbered = materialize(df.orderBy(*_order_cols(order)).withColumn("_mid", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT).alias("_part")
    counts = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("_n")).orderBy("_part").collect()
    offsets, total = [], 0
    for r in counts:
        offsets.append((int(r["_part"]), total))
        total += int(r["_n"])
    offset_df = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part BIGINT, _offset BIGINT"))
    position = (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask))).alias("position")
    return numbered.select("*", part).join(offset_df, "_part").select(*df.columns, position), total


def ordered_split(
    df: DataFrame,
    order: Sequence[str],
    train_fraction: float = 0.7,
    split_col: str = "split",
) -> DataFrame:
    """The first ``round(train_fraction * n)`` rows in ``order`` are ``train``, the rest ``test``.

    ``round`` is Python's: half to even on a double.
    """
    placed, total = with_position(df, order)
    first = F.col("position") < F.lit(round(train_fraction * total))
    return placed.select(*df.columns, F.when(first, F.lit("train")).otherwise(F.lit("test")).alias(split_col))


def ordered_concat(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    separator: str = "",
    dropna: bool = True,
) -> DataFrame:
    """Per key, the non-null ``value`` texts concatenated in ``order`` (nulls first).

    Rows are range-partitioned on (key, order); each partition concatenates its own run of
    every key, and the runs are joined in partition order.  The result is null for a key
    whose values are all null.  No cap applies: the output holds every value.
    """
    base = df.where(F.col(key).isNotNull()) if dropna else df
    ranged = base.repartitionByRange(F.col(key).asc_nulls_first(), *_order_cols(order)).withColumn("_part", F.spark_partition_id())
    order_sql = ", ".join(f"`{c}` ASC NULLS FIRST" for c in order)
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    # listagg skips nulls and returns null for a group of nulls only, at both levels.
    pieces = ranged.groupBy(key, "_part").agg(
        F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY {order_sql})").alias("_piece")
    )
    return pieces.groupBy(key).agg(F.expr(f"listagg(_piece, '{sep}') WITHIN GROUP (ORDER BY _part)").alias(value))
