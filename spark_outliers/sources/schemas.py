"""Explicit schemas of the raw tables the jobs read.

Reading with a declared schema keeps column types stable between runs and lets the Parquet
reader prune columns and push filters without inferring anything from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_VIEWS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cohort_id", T.LongType()),
        T.StructField("ip", T.StringType()),
    ]
)

TEXT_LINES = T.StructType([T.StructField("line", T.StringType())])

COHORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("slack", T.StringType()),
        T.StructField("program_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

# Property record columns in stored order, with their types.
_PARCEL_COLUMNS = [
    ("id", T.LongType()),
    ("parcelid", T.LongType()),
    ("airconditioningtypeid", T.LongType()),
    ("architecturalstyletypeid", T.LongType()),
    ("basementsqft", T.DoubleType()),
    ("bathroomcnt", T.DoubleType()),
    ("bedroomcnt", T.DoubleType()),
    ("buildingclasstypeid", T.LongType()),
    ("buildingqualitytypeid", T.LongType()),
    ("calculatedbathnbr", T.DoubleType()),
    ("calculatedfinishedsquarefeet", T.DoubleType()),
    ("finishedsquarefeet12", T.DoubleType()),
    ("fips", T.LongType()),
    ("fireplacecnt", T.DoubleType()),
    ("fullbathcnt", T.DoubleType()),
    ("garagecarcnt", T.DoubleType()),
    ("heatingorsystemtypeid", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("lotsizesquarefeet", T.DoubleType()),
    ("poolcnt", T.DoubleType()),
    ("propertycountylandusecode", T.StringType()),
    ("propertylandusetypeid", T.LongType()),
    ("propertyzoningdesc", T.StringType()),
    ("rawcensustractandblock", T.DoubleType()),
    ("regionidcity", T.LongType()),
    ("regionidcounty", T.LongType()),
    ("regionidzip", T.LongType()),
    ("roomcnt", T.DoubleType()),
    ("storytypeid", T.LongType()),
    ("typeconstructiontypeid", T.LongType()),
    ("unitcnt", T.DoubleType()),
    ("yearbuilt", T.LongType()),
    ("numberofstories", T.DoubleType()),
    ("structuretaxvaluedollarcnt", T.DoubleType()),
    ("taxvaluedollarcnt", T.DoubleType()),
    ("assessmentyear", T.LongType()),
    ("landtaxvaluedollarcnt", T.DoubleType()),
    ("taxamount", T.DoubleType()),
    ("censustractandblock", T.DoubleType()),
]
PARCELS = T.StructType([T.StructField(n, t) for n, t in _PARCEL_COLUMNS])

PREDICTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
    ]
)

TYPE_CODES = T.StructType(
    [
        T.StructField("code_table", T.StringType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("type_desc", T.StringType()),
    ]
)

GROCERY_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("Channel", T.IntegerType()),
        T.StructField("Region", T.IntegerType()),
        T.StructField("Fresh", T.LongType()),
        T.StructField("Milk", T.LongType()),
        T.StructField("Grocery", T.LongType()),
        T.StructField("Frozen", T.LongType()),
        T.StructField("Detergents_Paper", T.LongType()),
        T.StructField("Delicassen", T.LongType()),
    ]
)

LEMONADE = T.StructType(
    [
        T.StructField("stand_id", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Day", T.StringType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Rainfall", T.DoubleType()),
        T.StructField("Flyers", T.LongType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Sales", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "curriculum_lines": TEXT_LINES,
    "access_log": TEXT_LINES,
    "cohorts": COHORTS,
    "parcels": PARCELS,
    "predictions": PREDICTIONS,
    "type_codes": TYPE_CODES,
    "grocery_customers": GROCERY_CUSTOMERS,
    "lemonade": LEMONADE,
}
