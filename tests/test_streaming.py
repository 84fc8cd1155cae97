"""Streaming tests for late data, redelivery and failure recovery, using synthetic rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfloom import schema
from shelfloom.jobs.load import LOADED_TABLES, load_catalog
from shelfloom.sources.dump import stream_dump
from shelfloom.sources.store import TableStore
from shelfloom.streaming import dump, products
from shelfloom.streaming.job import stream_feed
from tests.samples import (
    make_edge_case_dump,
    feed_review,
    product,
    make_product_version,
    to_arrow,
)
from tests.support import assert_same_rows


class FeedDirectory:
    """A streaming source directory that tests write feed rows to as Parquet files."""

    def __init__(self, spark, parent_dir: Path, feed):
        self.folder = parent_dir / feed.name
        self.feed = feed
        self.folder.mkdir()
        self.stream = stream_feed(spark, str(self.folder), feed)

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            to_arrow(self.feed, rows), self.folder / f"{uuid4().hex}.parquet"
        )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


def interrupt_and_resume(job, store) -> None:
    """Fail the next micro-batch after it writes but before it publishes, then restart the job."""

    def fail_before_publish(draft, batch):
        job.apply(draft, batch)
        draft.flush()
        raise ConnectionError

    snapshot_before = store.published()
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        replace(job, apply=fail_before_publish).catch_up(store)
    assert store.published() == snapshot_before
    job.catch_up(store)


DAY = date(2021, 12, 1)
SUNDAY_NIGHT = datetime(2022, 1, 9, 23, 59, 59, 999_999)
MONDAY = datetime(2022, 1, 10)
INITIAL_TABLES = {
    schema.PRODUCTS: [product("A")],
    schema.REVIEWS: [(1, "A", "C", 5, DAY, 4, 4), (2, "A", "old", 1, DAY, 0, 0)],
    schema.PRODUCT_CATEGORY: [("A", 2), ("A", 3)],
    schema.CATEGORY_HIERARCHY: [(0, 1), (1, 2), (2, 3)],
}


def test_late_arriving_product_releases_orphaned_review(
    spark, small_catalog, store, tmp_path
):
    review_source = FeedDirectory(spark, tmp_path, schema.REVIEW_FEED)
    product_source = FeedDirectory(spark, tmp_path, schema.PRODUCT_FEED)
    job = products.reviews_await_product(
        review_source.stream, product_source.stream, small_catalog.products
    )

    def run_and_collect_outcomes() -> list[tuple]:
        interrupt_and_resume(job, store)
        held_reviews_df = store.published().read(products.HELD_REVIEWS)
        return held_reviews_df.select("outcome", "wait_seconds").collect()

    review_time = datetime(2022, 1, 1)
    review_source.deliver(feed_review(1, "NEW", at=review_time), feed_review(2, "A001"))
    product_source.deliver(
        make_product_version(1, "NEW", at=review_time + timedelta(7, microseconds=1))
    )
    assert run_and_collect_outcomes() == [("orphaned", None)]
    product_source.deliver(
        make_product_version(2, "NEW", at=review_time + timedelta(7))
    )
    assert run_and_collect_outcomes() == [("released", 604800)]


def test_incremental_load_matches_batch_load(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = dump.load_dump(stream_dump(spark, str(input_dir)))
    for file_index, lines in enumerate(make_edge_case_dump(Random(3)).values()):
        (input_dir / f"crawl-{file_index}.txt").write_bytes("\n".join(lines).encode())
        if file_index == 2:
            interrupt_and_resume(job, store)
        elif file_index != 1:
            job.catch_up(store)

    load_catalog(spark, str(input_dir), str(tmp_path / "at_once"))
    batch_snapshot = TableStore(spark, tmp_path / "at_once").published()
    for table in LOADED_TABLES:
        assert_same_rows(store.published().read(table), batch_snapshot.read(table))

    (input_dir / "crawl-0-late.txt").write_text("Id: 1\n")
    with pytest.raises(
        StreamingQueryException, match="crawl-0-late.txt follows crawl-3.txt"
    ):
        job.catch_up(store)
