"""Zipped downloads: expanding members and reading their CSV files.

A ZIP cannot be split, so parallelism comes from having many archives: each one
is opened by one Python task, row by row, so large archives are never batched
together in memory. Unreadable downloads (truncated or corrupt) are kept apart
with their error. The CSV members are read in Python only to split records
and fields; unpivoting, number parsing and
everything after happen in Spark.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from panelyze.functions.cells import cell_value
from panelyze.schemas import VALUE_TYPE

# The Python helpers below run on executors; shipping this module by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tag and extension of a landed member name.
LANDING_TAG = "_gdp_mktp_cd_"
DATA_PREFIX = "API_"
COUNTRY_NOTES_PREFIX = "Metadata_Country_"
INDICATOR_NOTES_PREFIX = "Metadata_Indicator_"
DATA_HEADER_FIRST = "Country Name"


@udtf(returnType="archive_id bigint, fetched_at timestamp_ntz, member_name string, bytes bigint, "
                 "content binary, error string")
class ExpandArchive:
    """One row per member of a readable ZIP; one row with ``error`` for an unreadable one."""

    def eval(self, row):
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(row["content"]))) as archive:
                members = [(info.filename, archive.read(info)) for info in archive.infolist()
                           if not info.is_dir()]
        except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError,
                RuntimeError, struct.error) as exc:  # damaged, encrypted or packed in a way unknown here
            yield row["archive_id"], row["fetched_at"], None, None, None, f"{type(exc).__name__}: {exc}"
            return
        for name, data in members:
            yield row["archive_id"], row["fetched_at"], name, len(data), data, None


def _is_blank(record: list[str | None]) -> bool:
    return all(f is None for f in record)


@udtf(returnType="archive_id bigint, load_date date, record_no int, header array<string>, "
                 "fields array<string>, error string")
class CsvRecords:
    """Data records of a headed CSV member. An unquoted empty field is null, a quoted
    one the empty string.

    Records before the header line (the first whose first field is ``first_label``)
    are preamble and skipped, as are blank records. The empty last field after a
    trailing comma is ignored. A record with more fields than the header, and a
    member that is no UTF-8 CSV text, give a row with ``error``.
    """

    def eval(self, row, first_label: str):
        archive, load_date = row["archive_id"], row["load_date"]
        csv.field_size_limit(2**31 - 1)
        header = None
        try:
            text = io.StringIO(bytes(row["content"]).decode("utf-8-sig"), newline="")
            for number, record in enumerate(csv.reader(text, quoting=csv.QUOTE_NOTNULL), start=1):
                if record and record[-1] is None:
                    record = record[:-1]
                if header is None:
                    header = record if record and record[0] == first_label else None
                elif not _is_blank(record):
                    width = len(header)
                    while len(record) > width and record[-1] is None:
                        record = record[:-1]
                    if len(record) > width:
                        yield archive, load_date, number, header, record, f"{len(record)} fields under {width} labels"
                    else:
                        yield archive, load_date, number, header, record + [None] * (width - len(record)), None
        except (UnicodeDecodeError, csv.Error) as exc:
            yield archive, load_date, None, None, None, f"{type(exc).__name__}: {exc}"


def expand_archives(archives: DataFrame) -> DataFrame:
    """Members of every archive with their landing name; unreadable archives give
    one row with ``error`` set and no member."""
    expanded = ExpandArchive(archives.select("archive_id", "fetched_at", "content").asTable())
    load_date = F.to_date("fetched_at")
    landing = F.lower(F.concat(F.substring_index("member_name", ".", 1), F.lit(LANDING_TAG),
                               F.date_format(load_date, "yyyyMMdd"), F.lit(".csv")))
    return expanded.select("archive_id", "member_name", load_date.alias("load_date"),
                           F.when(F.col("member_name").isNotNull(), landing).alias("landing_name"),
                           "bytes", "content", "error")


def member_records(members: DataFrame, prefix: str, first_label: str) -> DataFrame:
    """CSV records of the members whose name starts with ``prefix``."""
    chosen = members.where(F.col("error").isNull() & F.col("member_name").startswith(prefix)).select(
        "archive_id", "load_date", "content")
    return CsvRecords(chosen.asTable(), F.lit(first_label))


def data_records(members: DataFrame) -> DataFrame:
    """CSV records of the data members."""
    return member_records(members, DATA_PREFIX, DATA_HEADER_FIRST)


def notes_records(members: DataFrame) -> DataFrame:
    """CSV records of the country metadata members."""
    return member_records(members, COUNTRY_NOTES_PREFIX, "Country Code")


def indicator_records(members: DataFrame) -> DataFrame:
    """CSV records of the indicator metadata members."""
    return member_records(members, INDICATOR_NOTES_PREFIX, "INDICATOR_CODE")


def archive_observations(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long observations of data records: one row per record and year column whose
    field holds a number. ``keep`` names further columns of the records to pass on."""
    from_fifth = lambda column: F.slice(column, 5, F.greatest(F.size(column) - 4, F.lit(0)))
    labelled_fields = F.arrays_zip(from_fifth("header").alias("label"), from_fifth("fields").alias("raw"))
    names = ["CountryName", "CountryCode", "IndicatorName", "IndicatorCode"]
    cells = records.where(F.col("error").isNull()).select(
        "archive_id", "load_date", *(keep or []), *[F.col("fields")[i].alias(name) for i, name in enumerate(names)],
        F.inline(labelled_fields).alias("label", "raw"))
    labelled = cells.withColumn("Year", F.col("label").try_cast("int"))
    valued = labelled.withColumn("Value", cell_value("raw").cast(VALUE_TYPE))
    return valued.where(F.col("Value").isNotNull() & F.col("Year").isNotNull()).select(
        "archive_id", "CountryName", "CountryCode", "IndicatorName", "IndicatorCode", "Year", "Value",
        "load_date", *(keep or []))


NOTE_FIELDS = ["CountryCode", "Region", "IncomeGroup", "SpecialNotes", "TableName"]


def archive_area_notes(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Area notes of country metadata records, with the columns in ``keep`` passed on."""
    notes = [F.col("fields")[i].alias(name) for i, name in enumerate(NOTE_FIELDS)]
    return records.where(F.col("error").isNull()).select("archive_id", *notes, "load_date", *(keep or []))


INDICATOR_FIELDS = ["INDICATOR_CODE", "INDICATOR_NAME", "SOURCE_NOTE", "SOURCE_ORGANIZATION"]


def archive_indicators(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Indicators of metadata records, with the columns in ``keep`` passed on. Fields are
    found by the labels of the header."""
    labelled = lambda name: F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias(name)
    return records.where(F.col("error").isNull()).select("archive_id", *map(labelled, INDICATOR_FIELDS), *(keep or []))
