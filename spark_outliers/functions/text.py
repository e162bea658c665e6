"""Text clean-up expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column | str, patterns: Iterable[str], ignore_case: bool = False) -> Column:
    """True when ``text`` contains any of the literal ``patterns``; false for null text."""
    alternation = "|".join(re.escape(p) for p in patterns)
    if ignore_case:
        alternation = "(?i)" + alternation
    return F.coalesce(_col(text).rlike(alternation), F.lit(False))


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote; backslashes are kept."""
    return F.replace(_col(text), F.lit('"'), F.lit(""))


def strip_page_param(text: Column | str) -> Column:
    """Remove every ``?page=<digits>`` so paged reads of one endpoint group together."""
    return F.regexp_replace(_col(text), r"\?page=[0-9]+", "")


def base10_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Read text as a base-10 integer (optional sign, digits only); null otherwise or on overflow."""
    text = _col(text)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name))
