"""Keep the entity dimension and the current-value table up to date from streams.

Source rows arrive through Structured Streaming in any order and batch size.
Each micro-batch is merged into a versioned table as its next version. The merge
is a per-key maximum, so it does not depend on arrival order, a late row from an
older page or release never replaces a newer one, and a batch that is merged
again after a stop changes nothing. A stream with a new checkpoint can therefore
continue a table that another one began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelyze import sinks
from panelyze.operators.current import current_observations
from panelyze.plans.loads import (DIMENSION_COLUMNS, CURRENT_VALUE_COLUMNS, _current_value_schema,
                                  _dimension_schema, _store, current_value_table, merge_pages_into_dimension,
                                  merge_values_into, page_table, read_dimension)
from panelyze.schemas import ENTITY_PAGES_SCHEMA
from panelyze.sources import feed
from panelyze.sources.tables import read_table


def stream_table(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet table ``<table>.parquet`` inside ``folder``.

    The table may be a folder that new part files keep arriving in, or a single
    file; a single file is watched through its folder with a name filter.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if sinks.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def entity_feed_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                       checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all feed pages available as a stream and return the entity dimension.

    Bad pages change nothing and are added to a quarantine table.
    """
    store = _store(spark, source_dir, store_dir)
    dim_path = f"{store}/stream_entity_dimension"
    quarantine = page_table(spark, store, "stream_page_quarantine")
    checkpoint = checkpoint_dir or f"{store}/_checkpoints/entity_feed_stream"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.add(batch, feed.bad_pages)
        merge_pages_into_dimension(batch.sparkSession, batch, dim_path)

    pages = stream_table(spark, source_dir, "entity_pages", ENTITY_PAGES_SCHEMA, max_files_per_trigger)
    _run(pages.writeStream.foreachBatch(merge_batch), checkpoint)
    result = read_dimension(spark, dim_path)
    if result is None:
        return spark.createDataFrame([], _dimension_schema()).select(*DIMENSION_COLUMNS)
    return result


def sheet_observation_stream(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all sheet lines available as a stream and return the current values.

    Preamble and header lines and cells without a value change nothing; a late
    line from an older release never replaces a newer value.
    """
    store = _store(spark, source_dir, store_dir)
    path = f"{store}/stream_current_values"
    table = current_value_table(spark, path)
    checkpoint = checkpoint_dir or f"{store}/_checkpoints/sheet_observation_stream"
    schema = read_table(spark, source_dir, "indicator_sheets").schema

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_values_into(batch.sparkSession, current_observations(batch, table=table), path)

    lines = stream_table(spark, source_dir, "indicator_sheets", schema, max_files_per_trigger)
    _run(lines.writeStream.foreachBatch(merge_batch), checkpoint)
    result = table.read(schema=_current_value_schema())
    return result.select(*CURRENT_VALUE_COLUMNS)
