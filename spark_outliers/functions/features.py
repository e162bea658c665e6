"""Numeric feature expressions for property records and request sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_outliers.functions.text import _col

# FIPS county codes of the property records: 6037 and 6059 are named, every other code
# (null included) falls to the last county.
FIPS_COUNTY_NAMES = {6037: "Los_Angeles", 6059: "Orange"}
FIPS_OTHER_COUNTY = "Ventura"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null instead of an error or infinity for a zero denominator."""
    return F.try_divide(_col(numerator), _col(denominator))


def bytes_to_mb(size: Column | str) -> Column:
    """Bytes to mebibytes: ``size / 1024 / 1024`` as a double, null with ``size``."""
    return _col(size).cast("double") / F.lit(1024.0) / F.lit(1024.0)


def map_codes(code: Column | str, names: Mapping[int, str] = FIPS_COUNTY_NAMES, otherwise: str = FIPS_OTHER_COUNTY) -> Column:
    """Name a code through ``names``; anything else, null included, becomes ``otherwise``."""
    code = _col(code)
    expr = None
    for value, name in names.items():
        expr = F.when(code == F.lit(value), F.lit(name)) if expr is None else expr.when(code == F.lit(value), F.lit(name))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def age_from_year(year: Column | str, as_of_year: int = 2017) -> Column:
    """Age in years at ``as_of_year``."""
    return F.lit(as_of_year) - _col(year)


def indicator(value: Column | str, target) -> Column:
    """1 when ``value`` equals ``target``, otherwise 0 (null included)."""
    return F.when(_col(value) == F.lit(target), F.lit(1)).otherwise(F.lit(0))


def ratio_features(
    taxamount: str = "taxamount",
    tax_value: str = "tax_value",
    lot: str = "lotsizesquarefeet",
    structure_value: str = "structure_tax_value",
    square_feet: str = "square_feet",
    land_value: str = "land_tax_value",
    bathrooms: str = "bathrooms",
    bedrooms: str = "bedrooms",
) -> dict[str, Column]:
    """Derived property ratios; a zero denominator gives null rather than infinity."""
    return {
        "tax_rate": safe_divide(F.col(taxamount), F.col(tax_value)) * F.lit(100.0),
        "acres": F.col(lot) / F.lit(43560.0),
        "structure_dollar_per_sqft": safe_divide(F.col(structure_value), F.col(square_feet)),
        "land_dollar_per_sqft": safe_divide(F.col(land_value), F.col(lot)),
        "bath_bed_ratio": safe_divide(F.col(bathrooms), F.col(bedrooms)),
    }
