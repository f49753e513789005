"""Tests for the table store and scratch space."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from tallyhouse.storage.tables import TableStore
from tests.support import assert_same_rows, count_spark_jobs, create_df

PAIRS_SCHEMA = "key string, value int"


@pytest.fixture
def spark(spark):
    """Disable auto-broadcast so no table counts as small and updates rewrite individual files."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def populate_store(store, *batches):
    with store.initialize({"pairs": PAIRS_SCHEMA}).transaction() as tables:
        for rows in batches:
            tables.append(
                "pairs", create_df(store.spark, PAIRS_SCHEMA, rows).coalesce(1)
            )


def test_reading_uninitialized_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("pairs")


def test_initialize_preserves_rows_unless_reset(store):
    populate_store(store, [("a", 1)])
    assert (
        store.initialize({"pairs": PAIRS_SCHEMA, "more": PAIRS_SCHEMA})
        .read("pairs")
        .count()
        == 1
    )
    reset_df = store.initialize({"pairs": PAIRS_SCHEMA}, reset=True).read("pairs")
    assert (reset_df.count(), reset_df.dtypes) == (
        0,
        [("key", "string"), ("value", "int")],
    )


def test_failed_transaction_is_rolled_back(spark, store):
    populate_store(store, [("a", 1)])
    with pytest.raises(InterruptedError), store.transaction() as tables:
        tables.replace("pairs", create_df(spark, PAIRS_SCHEMA, [("b", 2)]))
        assert_same_rows(tables.read("pairs"), [("b", 2)])
        raise InterruptedError
    assert_same_rows(store.read("pairs"), [("a", 1)])


def test_commit_fails_after_concurrent_write(store):
    populate_store(store)
    with pytest.raises(FileExistsError), store.transaction():
        populate_store(store, [("a", 1)])
    assert_same_rows(store.read("pairs"), [("a", 1)])


def test_merge_rewrites_only_files_with_matching_keys(spark, store):
    populate_store(store, [("a", 1), ("b", 2)])
    untouched_files = set(store.read("pairs").inputFiles())
    populate_store(store, [("c", 3), (None, 4)])
    with store.transaction() as tables:
        tables.merge(
            "pairs", create_df(spark, PAIRS_SCHEMA, [(None, 5), ("d", 6)]), ["key"]
        )
    assert_same_rows(
        store.read("pairs"), [("a", 1), ("b", 2), ("c", 3), (None, 5), ("d", 6)]
    )
    assert untouched_files < set(store.read("pairs").inputFiles())


def test_rewrite_does_not_modify_external_files(spark, store, tmp_path):
    source_path = str(tmp_path / "source")
    create_df(spark, PAIRS_SCHEMA, [("a", 1)]).write.parquet(source_path)
    with store.initialize({"pairs": PAIRS_SCHEMA}).transaction() as tables:
        tables.adopt("pairs", source_path)
        tables.rewrite(
            "pairs", lambda df: df, lambda df: df.withColumn("value", F.lit(2))
        )
    assert_same_rows(store.read("pairs"), [("a", 2)])
    assert_same_rows(spark.read.parquet(source_path), [("a", 1)])


def test_store_is_readable_after_move(spark, store, tmp_path):
    populate_store(store, [("a", 1)])
    new_path = (tmp_path / "a store").rename(tmp_path / "elsewhere")
    assert_same_rows(TableStore(spark, str(new_path)).read("pairs"), [("a", 1)])


def test_compaction_preserves_rows_and_reduces_file_count(store):
    populate_store(store, [("a", 1)], [("b", 2)], [("c", 3)])
    with store.transaction() as tables:
        tables.compact("pairs")
    assert (store.read("pairs").count(), len(store.read("pairs").inputFiles())) == (
        3,
        1,
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in paths)


@pytest.mark.parametrize(
    "condition, size", [("id < 7", 7), ("id < 0", 0), ("false", 0)]
)
def test_materialize_with_count_needs_no_extra_job(spark, condition, size):
    df, result = spark.range(10).filter(condition), []
    assert (
        count_spark_jobs(spark, lambda: result.extend(materialize_with_count(df))) <= 1
    )
    materialized_df, count = result
    assert count == materialized_df.count() == size


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        steps = (lambda: materialize(outer_df), lambda: checkpoint(outer_df))
        paths = [df.inputFiles()[0] for df in run_concurrently(spark, *steps)]
    assert not any(Path(path.removeprefix("file:")).exists() for path in paths)
    assert outer_df.count() == 3


def test_store_cleans_up_own_files_and_lists_orphans_from_other_runs(
    spark, store, tmp_path
):
    def list_data_files():
        return set(tmp_path.rglob("*.parquet"))

    create_df(spark, PAIRS_SCHEMA, [("a", 1)]).coalesce(1).write.parquet(
        str(tmp_path / "source")
    )
    populate_store(TableStore(spark, store.folder.path), [("b", 2)])
    preexisting_files = list_data_files()
    populate_store(store, [("c", 3)])
    with pytest.raises(InterruptedError), store.transaction() as tables:
        tables.append("pairs", create_df(spark, PAIRS_SCHEMA, [("d", 4)]))
        raise InterruptedError
    with store.transaction() as tables:
        tables.adopt("pairs", str(tmp_path / "source"))
        tables.compact("pairs")

    all_files = list_data_files()
    store.clean_up(keep_versions=1)
    assert list_data_files() == all_files
    store.clean_up()
    assert (
        len(list_data_files() - preexisting_files),
        store.read("pairs").count(),
    ) == (1, 3)
    assert store.unlisted_files().count() == 1
    store.initialize({"pairs": PAIRS_SCHEMA}, reset=True).clean_up()
    assert list_data_files() == preexisting_files
    with pytest.raises(PermissionError):
        store.folder.discard(str(tmp_path / "source"))
