"""Column expressions used by the jobs: parsing, text clean-up and derived features.

Every function returns a ``pyspark.sql.Column`` built from built-in Spark expressions, so it
stays inside whole-stage code generation.
"""

from spark_outliers.functions.dates import (
    combine_date_time,
    date_parts,
    parse_date,
    parse_log_timestamp,
    strict_timestamp_ntz,
    weekday_name,
)
from spark_outliers.functions.features import (
    age_from_year,
    bytes_to_mb,
    indicator,
    map_codes,
    ratio_features,
    safe_divide,
)
from spark_outliers.functions.text import (
    base10_integer,
    contains_any,
    strip_page_param,
    strip_quotes,
)

__all__ = [
    "combine_date_time",
    "date_parts",
    "parse_date",
    "parse_log_timestamp",
    "strict_timestamp_ntz",
    "weekday_name",
    "age_from_year",
    "bytes_to_mb",
    "indicator",
    "map_codes",
    "ratio_features",
    "safe_divide",
    "base10_integer",
    "contains_any",
    "strip_page_param",
    "strip_quotes",
]
