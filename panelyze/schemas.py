"""Declared schemas and column names of the panel's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested objects of a feed record; each is {id, iso2code, value}.
RECORD_OBJECTS = ["region", "adminregion", "incomeLevel", "lendingType"]
OBJECT_FIELDS = ["id", "iso2code", "value"]
RECORD_SCALARS_HEAD = ["id", "iso2Code", "name"]
RECORD_SCALARS_TAIL = ["capitalCity", "longitude", "latitude"]

# The 18 flat record columns, dots removed from the nested names.
RECORD_COLUMNS = (
    RECORD_SCALARS_HEAD
    + RECORD_SCALARS_TAIL
    + [f"{obj}{field}" for obj in RECORD_OBJECTS for field in OBJECT_FIELDS]
)

_OBJECT_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in OBJECT_FIELDS])

# One element of a feed page's record list, as the feed sends it.
RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_SCALARS_HEAD]
    + [T.StructField(obj, _OBJECT_TYPE) for obj in RECORD_OBJECTS]
    + [T.StructField(f, T.StringType()) for f in RECORD_SCALARS_TAIL]
)

ENTITY_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Measures are exact decimals; four places hold every published value.
VALUE_TYPE = T.DecimalType(38, 4)

# Key columns of a wide sheet line and their header labels.
SHEET_KEYS = ["country_name", "country_code", "indicator_name", "indicator_code"]
SHEET_LABELS = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"]

# Long observation columns, as the observation table stores them.
OBSERVATION_COLUMNS = ["CountryName", "CountryCode", "IndicatorName", "IndicatorCode",
                       "Year", "Value", "load_date", "source_file", "line_no"]

# Indicator code of economic output in current units: the panel's headline measure.
OUTPUT_INDICATOR = "EC.OUT.TOTL.CD"

# Income tiers from lowest to highest; any other label sorts after them.
TIER_ORDER = ["Low income", "Lower middle income", "Upper middle income", "High income"]


def schema_of(**columns: T.DataType) -> T.StructType:
    """The schema of a table with these columns, all nullable."""
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
