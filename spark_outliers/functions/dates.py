"""Date and timestamp parsing that returns null, never an error, on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_outliers.functions.text import _col

# Access-log instants: day/month-abbreviation/year:time, an optional space, then a numeric offset.
LOG_TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss[ ]Z"


def strict_timestamp_ntz(text: Column | str, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` into a zone-less timestamp; null when it does not match.

    ``try_to_timestamp`` checks the text against the pattern; only rows that pass are parsed
    again as ``TIMESTAMP_NTZ``, so the wall-clock value never depends on the session zone.
    """
    text = _col(text)
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern))


# Exact shapes of the two page-view formats; values out of range are then rejected by the cast.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """Join ``yyyy-MM-dd`` and ``HH:mm:ss`` strings with one space into a naive timestamp.

    ``concat`` propagates null, so a missing date or time gives null; so does text of any
    other shape or an impossible value (month 13, hour 25).  A shape check plus a ``try_cast``
    is much cheaper than a pattern parser and just as strict for this fixed format.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time))
    return F.when(text.rlike(_DATE_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Read a ``yyyy-MM-dd`` string as a date; null when empty, missing or malformed."""
    text = _col(text)
    return F.when(text.rlike(_DATE_SHAPE), text.try_cast("date"))


def parse_log_timestamp(text: Column | str, fmt: str = LOG_TIMESTAMP_FORMAT) -> Column:
    """Read a bracketed access-log time such as ``[03/Feb/2024:01:02:03 +0100]`` as a UTC instant.

    Brackets are dropped first; the space before the offset is optional.  Returns a
    ``TIMESTAMP`` (an instant) or null when the text does not match.
    """
    stripped = F.regexp_replace(_col(text), r"[\[\]]", "")
    return F.try_to_timestamp(stripped, F.lit(fmt))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a timestamp: year, month, day of month and hour (null with ``ts``)."""
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts)}


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(_col(ts), "EEEE")
