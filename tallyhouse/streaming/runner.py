"""Write a stream to a table store, applying every micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import empty_table, union_by_name
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Snapshot, TableStore

# Replaced files are retained for this many more batches, so in-flight readers can finish.
RETAINED_BATCHES = 10


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Snapshot, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch and records its batch id in one transaction.

    A committed batch that Spark retries after a failure is detected by its id and not reapplied.
    The query triggers every `interval`; without one it stops once it has caught up. Its checkpoint
    is kept inside the store, so a restart resumes it, and resetting the store starts it over.
    """

    def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().manifest.batches.get(name, -1):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        # A union runs in its left side's session, which has AQE enabled, unlike the stream's.
        adaptive_batch = empty_table(store.spark, batch.schema.toDDL()).union(batch)
        with scratch_scope(), store.transaction() as snapshot:
            apply_batch(snapshot, adaptive_batch)
            snapshot.manifest.batches[name] = batch_id
        store.clean_up(RETAINED_BATCHES)

    checkpoint_path = store.folder / f"streams/{store.snapshot().manifest.epoch}/{name}"
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(apply_idempotently)
        .start()
    )


def aggregate_with_state(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return running `aggregates` from the state store for the keys in each micro-batch.

    `first_batch` is the timestamp of the key's first batch, and `is_new` is true in that batch.
    Batch timestamps are stored in the checkpoint, so a retried batch gives the same result.
    """
    first_seen, last_seen = (
        F.unix_micros(agg_fn("batch_time")) for agg_fn in (F.min, F.max)
    )
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            first_seen.alias("first_batch"),
            (first_seen == last_seen).alias("is_new"),
            *aggregates,
        )
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with `aggregates` over its rows.

    `dropDuplicates` would shuffle every duplicate of a key to the one task that holds its state.
    Partial aggregation combines the duplicates before the shuffle.
    """
    return (
        aggregate_with_state(stream, keys, *aggregates)
        .filter("is_new")
        .drop("first_batch", "is_new")
    )


def add_to_totals(
    snapshot: Snapshot,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    predicate: Column | None = None,
) -> None:
    """Merge signed deltas into a table of totals by `keys`, keeping rows that match `predicate`."""

    def apply_deltas(target: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in target.columns if name not in keys)
        totals = union_by_name([target, deltas]).groupBy(*keys).agg(*sums)
        return totals if predicate is None else totals.filter(predicate)

    snapshot.merge(table, deltas, keys, apply_deltas)
