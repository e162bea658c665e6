"""Readers for raw text logs: the whitespace page-view dump and combined-format access logs.

Both parse with built-in string and regular-expression functions on the JVM side, so a text
scan splits across as many tasks as the input has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.functions.dates import parse_date
from spark_outliers.functions.text import base10_integer
from spark_outliers.sources.schemas import TEXT_LINES

# One field of a combined-format log line: any run of double-quoted spans (closed by the next
# quote not preceded by a backslash, or by the end of the line), bracketed spans (closed by the
# next ``]`` or the end) and other non-blank characters.  A field starts at the line start or
# right after a white-space character, so adjacent separators give empty fields.
# Runs of plain characters are matched possessively in one step each, so a field of
# thousands of characters costs a handful of regex iterations (no deep backtracking stack).
_ACCESS_LOG_FIELD = r'(?:^|(?<=\s))(?:"(?:[^"\\]++|\\"|\\)*+"?|\[[^\]]*+\]?|[^\s"\[]++)*+'

# Field positions of the access-log columns (fields 1, 2 and those after 8 are not used).
ACCESS_LOG_FIELDS = {
    "ip": 0,
    "timestamp": 3,
    "request_method": 4,
    "status": 5,
    "size": 6,
    "destination": 7,
    "request_agent": 8,
}

# Field positions of the page-view dump: date, time (not used), endpoint, user, cohort, address.
WHITESPACE_LOG_FIELDS = {"date": 0, "endpoint": 2, "user_id": 3, "cohort_id": 4, "source_ip": 5}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``line`` column with an explicit schema."""
    return spark.read.schema("value STRING").text(path).withColumnRenamed("value", "line").select(
        F.col("line").cast(TEXT_LINES["line"].dataType)
    )


def _field(tokens: Column, position: int) -> Column:
    return F.try_element_at(tokens, F.lit(position + 1))


def whitespace_log_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each page-view line at every single white-space character and type the fields.

    Lines that are empty or only white space give no row; every other line gives one row.
    Text fields are kept byte for byte; an empty or untypable field is null.
    """
    line = F.col(line_col)
    tokens = F.split(line, r"\s", -1)

    toks = F.col("_tokens")
    cols = {
        "date": parse_date(F.nullif(_field(toks, WHITESPACE_LOG_FIELDS["date"]), F.lit(""))),
        "endpoint": F.nullif(_field(toks, WHITESPACE_LOG_FIELDS["endpoint"]), F.lit("")),
        "user_id": base10_integer(_field(toks, WHITESPACE_LOG_FIELDS["user_id"])),
        "cohort_id": base10_integer(_field(toks, WHITESPACE_LOG_FIELDS["cohort_id"])),
        "source_ip": F.nullif(_field(toks, WHITESPACE_LOG_FIELDS["source_ip"]), F.lit("")),
    }
    kept = lines.where(line.isNotNull() & ~line.rlike(r"^\s*$")).select(computed_once(tokens, "_tokens"))
    return kept.select(*[c.alias(n) for n, c in cols.items()])


def access_log_tokens(line: Column) -> Column:
    """The fields of a combined-format line, cut at white space outside quotes and brackets."""
    return F.regexp_extract_all(line, F.lit(_ACCESS_LOG_FIELD), 0)


def parse_access_log_tokens(tokens: Column) -> dict[str, Column]:
    """Typed access-log columns from the token array; ``"-"`` with its quotes is null."""

    def text(name: str) -> Column:
        return F.nullif(_field(tokens, ACCESS_LOG_FIELDS[name]), F.lit('"-"'))

    return {
        "ip": text("ip"),
        "timestamp": text("timestamp"),
        "request_method": text("request_method"),
        "status": base10_integer(_field(tokens, ACCESS_LOG_FIELDS["status"]), "int"),
        "size": base10_integer(_field(tokens, ACCESS_LOG_FIELDS["size"]), "bigint"),
        "destination": text("destination"),
        "request_agent": text("request_agent"),
    }


def access_log_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse combined-format access-log lines into seven fields, quotes and brackets kept.

    An empty line gives no row; every other line, junk included, gives exactly one.
    """
    line = F.col(line_col)
    parsed = lines.where(line.isNotNull() & (line != F.lit(""))).select(computed_once(access_log_tokens(line), "_tokens"))
    cols = parse_access_log_tokens(F.col("_tokens"))
    return parsed.select(*[c.alias(n) for n, c in cols.items()])


def computed_once(expr: Column, name: str) -> Column:
    """``expr`` as column ``name``, produced by a one-row generator.

    The value is computed once per row, and filters that use it stay above the generator
    instead of being pushed (and re-evaluated) further down, for example into a scan task.
    Ordinary projections on top of it keep column pruning intact.
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


