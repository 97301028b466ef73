"""URLs are fetched by tasks; one that fails gives a row with its error."""

from __future__ import annotations

import http.client
import os

from panelyze.sources import fetch
from tables import page_body, record


def test_crawl_reads_every_page_the_feed_names(spark, scratch_dir):
    for page in (1, 2, 3):
        with open(os.path.join(scratch_dir, f"{page}.json"), "w") as out:
            out.write(page_body(page, [record("A", "a")], pages=3))
    crawled = fetch.crawl_feed(spark, "file://" + scratch_dir + "/{page}.json", run_id=7).collect()
    assert [(r.run_id, r.page) for r in crawled] == [(7, 1), (7, 2), (7, 3)]


def test_missing_and_broken_off_downloads_are_rows_with_an_error(spark, scratch_dir, monkeypatch):
    rows = fetch.fetch_urls(spark, [f"file://{scratch_dir}/none"]).collect()
    assert rows[0].content is None and rows[0].error

    def broken_off(url, timeout):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(fetch, "fetch", broken_off)
    reader = fetch._FetchReader(["u"], 1, 1, 0)
    assert [row[4][:14] for row in reader.read(reader.partitions()[0])] == ["IncompleteRead"]
