"""Headed CSV snapshots that read back exactly.

Spark's CSV defaults lose information: values are trimmed, quotes are escaped
with a backslash and an empty quoted field reads as null. These options keep
every value: quotes are doubled, white space is kept, a null is an empty
unquoted field and an empty string is a quoted empty field. Files are packed with gzip,
as the same names stand in every row, at the fastest level. Reading uses a
null marker that never occurs in data, so only truly empty unquoted fields
become null; multi-line reading keeps line breaks inside quoted values.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks

# Written for nulls: nothing at all between two separators.
_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED",
}

# A file with line breaks inside values is read by one task, so files are kept small.
ROWS_PER_FILE = 200_000

# A null marker that cannot occur in data, so that the reader leaves quoted empty
# fields as empty strings and only unquoted empty fields become null.
_NEVER = "\u0000\u0001null\u0001\u0000"

_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NEVER,
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
}


def dated_folder(root: str, load_date: dt.date) -> str:
    """``root/YYYY/MM/DD`` for one run date."""
    return f"{root.rstrip('/')}/{load_date:%Y/%m/%d}"


TYPES_FILE = "_TYPES"
_INFERRED = ("int", "double", "date")


def _text_type(kind: T.DataType) -> str | None:
    """As which type the text of every value of a column reads back, as far as the column's
    own type says so."""
    if isinstance(kind, T.ByteType | T.ShortType | T.IntegerType):
        return "int"
    if isinstance(kind, T.DecimalType) and kind.scale > 0:  # always written with a point
        return "double"
    return "date" if isinstance(kind, T.DateType) else None


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files under ``path``.

    While the rows are written, it is noted as which types the text of every column that
    isn't text itself can be read back. The first that fits all values is kept beside the
    files, so that no reader has to look through them first. Values are looked at only where
    the column's type leaves it open.
    """
    others = {field.name: _text_type(field.dataType) for field in df.schema.fields if not isinstance(field.dataType, T.StringType)}
    if others:
        text = lambda name: F.col(f"`{name}`").cast("string")
        observed = Observation()
        df = df.observe(observed, *[F.count(F.col(f"`{name}`")).alias(f"string {name}") for name in others],
                        *[F.count(text(name).try_cast(kind)).alias(f"{kind} {name}") for name, known in others.items() if not known for kind in _INFERRED])
    df.write.mode("errorifexists").options(maxRecordsPerFile=ROWS_PER_FILE, **_WRITE_OPTIONS).csv(path)
    if others:
        found = observed.get
        fits = {name: [known] if known else [kind for kind in _INFERRED if found[f"{kind} {name}"] == found[f"string {name}"]]
                for name, known in others.items() if found[f"string {name}"]}
        sinks.write_file(df.sparkSession, f"{path}/{TYPES_FILE}", json.dumps({name: kinds[0] for name, kinds in fits.items() if kinds}))


def read_types(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The types noted when an export was written; columns without one are text."""
    at = f"{path}/{TYPES_FILE}"
    return json.loads(sinks.read_text(spark, at)) if sinks.exists(spark, at) else None


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read a headed CSV export back. Without a schema every column is a string
    unless ``infer`` asks Spark to infer types from the values."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
