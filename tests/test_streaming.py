"""Test that streaming output is independent of batching, input order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.queries.sql import load_statements
from tallyhouse.schemas import ORDER_FEED
from tallyhouse.sources.dataset import read_tables
from tallyhouse.storage.scratch import CHECKPOINT_SETTING
from tallyhouse.storage.tables import TableStore
from tallyhouse.streaming import loads, reports
from tallyhouse.streaming.replay import split_by_range, replay
from tests.awkward_data import generate_edge_case_tables, write_data_set
from tests.brute_force import parse_line
from tests.support import (
    assert_same_rows,
    collect_rows,
    connect_duckdb,
    read_stored_rows,
    create_df,
    write_files,
)

# Jobs that accept files in any order: output table -> (job, whether it needs the customers table).
UNORDERED_JOBS = {
    "distinct_lines": (loads.distinct_lines, False),
    "daily_orders": (reports.daily_orders, False),
    "monthly_trends": (reports.monthly_trends, False),
    "regional_revenue": (reports.regional_revenue, True),
    "top_spenders": (reports.top_spenders, True),
}


class CrashingStore(TableStore):
    """Table store that fails the second micro-batch twice: just before and just after commit."""

    attempts = 0

    @contextmanager
    def transaction(self):
        self.attempts += 1
        with super().transaction() as txn:
            yield txn
            if self.attempts == 2:
                raise InterruptedError
        if self.attempts == 3:
            raise InterruptedError


def with_restarts(start_query):
    def run_until_complete(*streams):
        while True:
            query = start_query(*streams)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "InterruptedError" in str(exc)

    return run_until_complete


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_set(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="module")
def backwards(spark, data_dir, tmp_path_factory):
    """Run each job on reversed batches with injected failures, yielding a future per store."""
    feed_df, customers_df = read_tables(
        spark, data_dir, "order_feed", "stored_customers"
    )
    batches = split_by_range(feed_df, "file_id", 3)[::-1]
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_job(name):
        job, needs_customers = UNORDERED_JOBS[name]
        store = CrashingStore(spark, str(stores_dir / name))
        job_args = (customers_df, store) if needs_customers else (store,)
        replay(with_restarts(lambda stream_df: job(stream_df, *job_args)), batches)
        return store

    with ThreadPoolExecutor(len(UNORDERED_JOBS)) as pool:
        yield {name: pool.submit(run_job, name) for name in UNORDERED_JOBS}


def expected_rows(data_dir, name):
    return (
        connect_duckdb(data_dir).execute(load_statements()[f"stream_{name}"]).fetchall()
    )


def test_late_arriving_lines_are_written_to_late_lines_table(backwards, data_dir):
    expected = []
    for seq, _, received_at, *raw_fields in read_stored_rows(data_dir, "order_feed"):
        line, error = parse_line(raw_fields)
        if not error and line[2] and received_at > line[2] + timedelta(days=3):
            expected.append((seq, received_at, *line))
    assert expected
    assert_same_rows(backwards["daily_orders"].result().read("late_lines"), expected)


def test_new_order_batches_skip_state_reads_and_clean_up_staging_dirs(
    spark, store, tmp_path
):
    def list_staging_dirs():
        return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*-stage-*"))

    def start_query(stream_df):
        # Corrupt the existing state files so that any batch that reads them fails.
        for path in (tmp_path / "a store" / "order_states").rglob("*.parquet"):
            path.write_bytes(b"unreadable")
        return reports.monthly_trends(stream_df, store)

    order_time = datetime(2025, 1, 1)
    lines = [
        (n, n, order_time, f"R{n}", "1", order_time.isoformat(), "P", "1", "1")
        for n in range(3)
    ]
    dirs_before = list_staging_dirs()
    replay(start_query, [create_df(spark, ORDER_FEED, [line]) for line in lines])
    assert collect_rows(store.read("monthly_trends")) == [("2025-01", 3)]
    assert list_staging_dirs() <= dirs_before


def test_running_stream_handles_new_duplicate_and_empty_files(store, tmp_path):
    content = "<o><order><order_id>A</order_id><sku_count>2</sku_count></order></o>"
    landing_dir = write_files(
        tmp_path / "landing", {"a.xml": content, "ignored.csv": "x"}
    )
    query = loads.ingest_order_files(landing_dir, store, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(tmp_path / "next", {"copy.xml": content, "empty.xml": ""})
        (tmp_path / "next").rename(tmp_path / "landing" / "next")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read("ingestion_log").select("source_file", "rows_int", "status"),
        [
            ("a.xml", 1, "loaded"),
            ("next/copy.xml", 0, "skipped"),
            ("next/empty.xml", 0, "loaded"),
        ],
    )
    assert collect_rows(store.read("order_lines").select("order_id", "sku_count")) == [
        ("A", 2)
    ]


def test_split_by_range_includes_every_row_exactly_once(spark):
    for row_count in (0, 1, 10):
        batches = split_by_range(spark.range(row_count), "id", 3)
        assert len(batches) == 3
        assert [
            key for batch_df in batches for (key,) in sorted(collect_rows(batch_df))
        ] == list(range(row_count))
