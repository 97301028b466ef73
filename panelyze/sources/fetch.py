"""Network readers: paged feeds and downloads fetched by executors.

``FetchDataSource`` is a Spark Python data source that fetches a list of URLs,
spread over input partitions, so pages or archives download in parallel
instead of one after another on one machine. Each row carries the URL, its
position in the list, the fetch time (UTC wall clock) and the raw bytes; a
failed fetch gives a row with ``error`` and no bytes, so a crawl never loses
track of what it asked for.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "position int, url string, fetched_at timestamp_ntz, content binary, error string"


def fetch(url: str, timeout: float) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


class _Slice(InputPartition):
    def __init__(self, items):
        super().__init__(items)
        self.items = items


class _FetchReader(DataSourceReader):
    def __init__(self, urls: list[str], per_partition: int, timeout: float, retries: int):
        self.urls, self.per_partition, self.timeout, self.retries = urls, per_partition, timeout, retries

    def partitions(self):
        indexed = list(enumerate(self.urls))
        return [_Slice(indexed[i:i + self.per_partition]) for i in range(0, len(indexed), self.per_partition)]

    def read(self, partition):
        for position, url in partition.items:
            error, content = None, None
            for _ in range(self.retries + 1):
                try:
                    content, error = fetch(url, self.timeout), None
                    break
                except (OSError, http.client.HTTPException) as exc:
                    error = f"{type(exc).__name__}: {exc}"
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield position, url, now, (bytearray(content) if content is not None else None), error


class FetchDataSource(DataSource):
    """Options: ``urls`` (a JSON list), ``per_partition`` (default 1),
    ``timeout`` seconds (default 60) and ``retries`` (default 2)."""

    @classmethod
    def name(cls):
        return "panelyze_fetch"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return _FetchReader(json.loads(self.options["urls"]), int(self.options.get("per_partition", 1)),
                            float(self.options.get("timeout", 60)), int(self.options.get("retries", 2)))


def fetch_urls(spark: SparkSession, urls: list[str], per_partition: int = 1, timeout: float = 60,
               retries: int = 2) -> DataFrame:
    """Fetch every URL on the executors; one row per URL."""
    spark.dataSource.register(FetchDataSource)
    return (spark.read.format(FetchDataSource.name()).option("urls", json.dumps(urls))
            .option("per_partition", per_partition).option("timeout", timeout).option("retries", retries).load())


def crawl_feed(spark: SparkSession, page_url: str, run_id: int, pages: int | None = None,
               per_partition: int = 1) -> DataFrame:
    """Fetch pages 1..N of a paged JSON feed (``page_url`` holds ``{page}``) as
    rows of the page table: page_id, run_id, page, fetched_at, body.

    N is taken from the ``pages`` field of page 1 unless given, so no page past
    a fixed range is lost. Failed fetches keep a null body.
    """
    if pages is None:
        first = json.loads(fetch(page_url.format(page=1), 60).decode("utf-8"))
        pages = int(first[0]["pages"])
    urls = [page_url.format(page=n) for n in range(1, pages + 1)]
    fetched = fetch_urls(spark, urls, per_partition)
    return fetched.select(
        (F.lit(run_id).cast("bigint") * F.lit(1_000_000) + F.col("position") + 1).alias("page_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), (F.col("position") + 1).alias("page"),
        "fetched_at", F.col("content").cast("string").alias("body"))


def download_archives(spark: SparkSession, urls: list[str], first_id: int = 1) -> DataFrame:
    """Download zipped archives as rows of the archive table: archive_id, url,
    fetched_at, content. A failed download is kept with empty content so it is
    quarantined later like any unreadable archive."""
    fetched = fetch_urls(spark, urls)
    return fetched.select((F.col("position") + first_id).cast("bigint").alias("archive_id"), "url",
                          "fetched_at", F.coalesce("content", F.lit(b"").cast("binary")).alias("content"))
