"""Feed pages: validation, record extraction and flattening.

A feed page body is a JSON array ``[paging, records]``. Its shape is checked on
the text, and the record list of a valid page is read against the declared
record schema. Everything stays inside the JVM and whole-stage code
generation; pages are independent, so this is a narrow, shuffle-free step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.operators.columns import clean_column_names, flatten_structs
from panelyze.schemas import RECORD_COLUMNS, RECORD_OBJECTS, RECORD_SCHEMA

def _is_page(body: Column) -> Column:
    """Whether a text is one JSON array of exactly two elements, an object and then an
    array or null. A repeated key within an object does not matter."""
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    ends = body.rlike(r'\A\s*\[\s*\{\s*["}]') & body.rlike(r"(\]|[,\s]null)\s*\]\s*\z")
    return F.coalesce(whole & (F.json_array_length(body) == 2) & ends, F.lit(False))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``status`` ('valid' or 'bad'), ``records`` and ``_records`` to feed pages.

    A page is valid when its body is a JSON array of exactly two elements, an
    object and then an array or null. ``records`` counts the list (0 for a null
    list, null for a bad page). ``_records`` holds the parsed list.
    The paging object is advisory and never compared with the rows.
    """
    valid, records = _is_page(F.col("body")), F.get_json_object("body", "$[1]")
    return (pages
            .withColumn("status", F.when(valid, F.lit("valid")).otherwise(F.lit("bad")))
            .withColumn("records", F.when(valid, F.coalesce(F.json_array_length(records), F.lit(0))))
            .withColumn("_records", F.when(valid, F.from_json(records, T.ArrayType(RECORD_SCHEMA)))))


def page_validation(pages: DataFrame) -> DataFrame:
    """One row per fetched page with its status and record count."""
    return classify_pages(pages).select("page_id", "run_id", "page", "fetched_at", "status", "records")


def bad_pages(pages: DataFrame) -> DataFrame:
    """The quarantine rows: every bad page with its raw body."""
    return classify_pages(pages).where(F.col("status") == "bad").select("page_id", "run_id", "page",
                                                                        "fetched_at", "body")


def feed_records(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "run_id", "fetched_at")) -> DataFrame:
    """Every record of every valid page, flattened, with its 0-based ``position``.

    Nested objects become ``parent.child`` columns and the dots are then removed
    (``region.value`` becomes ``regionvalue``). Repeated fetches and records
    listed twice each give their own row; values are kept exactly as sent.
    """
    classified = classify_pages(pages).where(F.col("status") == "valid")
    exploded = classified.select(*keep, F.posexplode("_records").alias("position", "_rec"))
    records = exploded.select(*keep, F.col("position").cast("int").alias("position"), "_rec.*")
    flat = clean_column_names(flatten_structs(records, RECORD_OBJECTS))
    return flat.select(*keep, "position", *RECORD_COLUMNS)

