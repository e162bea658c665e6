"""CSV with a header, written and read back without losing nulls, blanks or bits.

A null is an empty unquoted field and empty text is ``""``.  On reading, a quoted empty field is
mapped to a marker and back to the empty string, so null and empty text stay distinct.  Text is
quoted where it holds a separator, a quote, a line break, or a blank at either end, and only
there; quotes are doubled (the RFC 4180 convention).  Doubles are written in their shortest
round-trip form, so they come back equal to the last bit.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker standing for a quoted empty field while reading; text equal to it is refused on write.
EMPTY_TEXT_MARKER = "\u0000￾empty￾\u0000"

ROWS_PER_FILE = 500_000
_QUOTED = r'[,"\r\n]|^\s|\s$'  # text that needs quotes
_COMMON = {"header": "true", "escape": '"', "quote": '"', "sep": ","}


def _field(column: Column, kind: T.DataType) -> Column:
    """A value as a CSV field: text is quoted where it must be, and null is an empty field."""
    text = column.cast("string")
    if isinstance(kind, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when((text == "") | text.rlike(_QUOTED), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as headed CSV files in the folder ``path``.

    Numbers, booleans, dates and text can be written.  Fields may span lines, so a file is read by
    one task; ``rows_per_file`` keeps files small enough for that.
    """
    marked = [F.col(f.name) == F.lit(EMPTY_TEXT_MARKER) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if marked and not df.where(reduce(or_, marked)).isEmpty():
        raise ValueError("a text value equals the reserved empty-text marker")
    line = F.concat_ws(",", *[_field(F.col(f.name), f.dataType) for f in df.schema.fields])
    names = df.sparkSession.range(1).select(F.concat_ws(",", *[_field(F.lit(c), T.StringType()) for c in df.columns])).first()[0]
    # Each file starts with the header: the writer begins a new one after so many rows of a task.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = df.select(F.when(row % rows_per_file == 0, F.concat(F.lit(names + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode(mode).option("maxRecordsPerFile", rows_per_file).text(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files from ``path`` with an explicit schema."""
    raw = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", EMPTY_TEXT_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == F.lit(EMPTY_TEXT_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)
