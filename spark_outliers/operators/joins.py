"""Joins: lookup enrichment, star decoding, aligned series.

No side is forced to broadcast: Spark broadcasts a side below its byte threshold and
shuffles otherwise, which adaptive execution decides from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_enrich(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
) -> DataFrame:
    """Left-join every fact row to at most one lookup row (``lookup_key`` must be unique).

    Unmatched and null-keyed fact rows keep null lookup columns; the fact row count is kept.
    """
    return facts.join(lookup, facts[fact_key] == lookup[lookup_key], "left")


def star_lookup(
    facts: DataFrame,
    codes: DataFrame,
    lookups: Mapping[str, tuple[str, str]],
    table_col: str = "code_table",
    id_col: str = "type_id",
    desc_col: str = "type_desc",
) -> DataFrame:
    """Decode several code columns through one long lookup table.

    ``lookups`` maps an output description column to ``(code_table value, fact id column)``.
    The lookup is de-duplicated on (table, id) before each left join.
    """
    distinct_codes = codes.select(table_col, id_col, desc_col).dropDuplicates([table_col, id_col])
    out = facts
    for out_col, (table, fact_col) in lookups.items():
        dim = distinct_codes.where(F.col(table_col) == F.lit(table)).select(
            F.col(id_col).alias(f"_{out_col}_id"), F.col(desc_col).alias(out_col)
        )
        out = out.join(dim, out[fact_col] == dim[f"_{out_col}_id"], "left").drop(f"_{out_col}_id")
    return out


def align_series(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set two keyed series side by side on their keys (outer alignment)."""
    return left.join(right, list(keys), "full")

