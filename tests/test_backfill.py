"""Test backfilling customer IDs in the same pass as the order upsert. Phone numbers are fake."""

from tallyhouse.operators.orders import backfill_customer_ids
from tests.support import assert_same_rows, create_df


def test_backfill_evaluates_orders_only_once(cluster_like):
    customers_df = create_df(
        cluster_like, "customer_id string, mobile_number string", [("A", "1")]
    )
    schema = "order_id string, mobile_number string, customer_id string"
    rows = [("R1", "1", "B"), ("R2", "1", None), ("R3", "2", None), ("R4", None, None)]
    rows_evaluated = cluster_like.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    orders_df = create_df(cluster_like, schema, rows).mapInArrow(count_rows, schema)
    expected = [
        (*rows[0], False),
        ("R2", "1", "A", True),
        (*rows[2], False),
        (*rows[3], False),
    ]
    assert_same_rows(backfill_customer_ids(orders_df, customers_df), expected)
    assert rows_evaluated.value == len(rows)
