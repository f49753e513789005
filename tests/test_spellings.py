"""Tests for id matching that ignores case, accents and trailing spaces. All ids are synthetic."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.text import loosely
from tallyhouse.operators import spellings
from tallyhouse.plans import load
from tallyhouse.storage.tables import TableStore
from tallyhouse.streaming import loads
from tallyhouse.streaming.replay import replay
from tests.support import assert_same_rows, create_df

RUN_TIMESTAMP = datetime(2025, 11, 2)


def feed(spark, *lines):
    """Build a raw order feed DataFrame from (file_id, order_id, time, total) tuples."""
    rows = [
        (seq, file_id, RUN_TIMESTAMP, order_id, None, time, "P1", "1", total)
        for seq, (file_id, order_id, time, total) in enumerate(lines)
    ]
    return create_df(spark, schemas.ORDER_FEED, rows)


@pytest.fixture
def lone_ids_are_not_collated(monkeypatch):
    """Fail any job that collates an id starting with `lone`."""

    def collate_or_fail(name):
        guard = F.when(
            F.col(name).startswith("lone"), F.raise_error("A lone id was collated.")
        )
        return loosely(guard.otherwise(F.col(name)))

    monkeypatch.setattr(spellings, "loosely", collate_or_fail)


def test_unambiguous_ascii_ids_skip_collation(spark, lone_ids_are_not_collated):
    stored_df = create_df(spark, "id string", [("lone-1",), ("r1",), ("R1 ",)])
    incoming_df = create_df(
        spark, "id string, seq int", [("lone-1", 1), ("lone-2", 2), ("R1", 3)]
    )
    expected = [("lone-1", 1, "lone-1"), ("lone-2", 2, "lone-2"), ("R1 ", 3, "R1")]
    assert_same_rows(
        spellings.canonicalize_keys(incoming_df, stored_df, "id", "seq"), expected
    )


def test_canonicalize_keys_matches_collation(cluster_like):
    printable = ["", *map(chr, range(32, 127))]
    special_ids = [
        "ß",
        "é",
        "é ",
        "Ａ1",
        "a١",
        "ﬁ",
        "a\x01",
        "a\t",
        "\u200b",
        "я",
        "Я",
    ]
    ids = [*special_ids, *sorted({a + b for a, b in product(printable, repeat=2)})]
    df = create_df(cluster_like, "seq int, id string", enumerate(ids))
    groups = df.groupBy(loosely("id")).agg(F.collect_list("seq")).collect()
    expected = [
        (seq, ids[min(members)], ids[seq]) for _, members in groups for seq in members
    ]
    assert_same_rows(
        spellings.canonicalize_keys(df, df.limit(0), "id", "seq"), expected
    )


@pytest.mark.parametrize("case", [str.upper, str.lower])
def test_rare_id_variants_are_matched_among_many_ascii_ids(spark, case):
    stored_df = create_df(spark, "id string", [(case(f"ss{n}"),) for n in range(3000)])
    variants = ["Ss0", "ß1", "ss٢", case("ss3 "), case("s\x01s4"), case("ss5")]
    incoming_df = create_df(spark, "seq int, id string", enumerate(variants))
    expected = [
        (seq, case(f"ss{seq}"), variant) for seq, variant in enumerate(variants)
    ]
    assert_same_rows(
        spellings.canonicalize_keys(incoming_df, stored_df, "id", "seq"), expected
    )


def test_undated_line_matches_order_by_any_id_variant(spark, tmp_path):
    tables = TableStore(spark, str(tmp_path)).initialize(schemas.WAREHOUSE).snapshot()
    tables.append(
        "orders",
        create_df(
            spark, schemas.ORDERS, [("Á1", None, None, None, None, RUN_TIMESTAMP)]
        ),
    )
    incoming = [
        (1, "a1", ""),
        (1, "b1", ""),
        (2, "B1", "2025-10-12"),
        (3, "b1", ""),
        (3, "c1", ""),
    ]
    lines = load.stage_lines(feed(spark, *((*line, "1") for line in incoming)))
    headers = load.stage_orders(lines, require_time=True)
    staged_items = load.stage_items(tables, lines, headers, loose_ids=True)
    expected_errors = [None, "no_order", None, None, "no_order"]
    assert_same_rows(staged_items.select("seq", "error"), enumerate(expected_errors))


def test_order_stream_collates_only_ambiguous_ids(
    spark, store, lone_ids_are_not_collated
):
    batches = [
        feed(spark, (1, "lone-1", "", "1"), (1, "r1", "", "2")),
        feed(spark, (2, "lone-2", "", "3"), (2, "R1", "", "4")),
    ]
    replay(lambda df: loads.upsert_orders(df, store, loose_ids=True), batches)
    totals = store.read("orders").select("order_id", "order_total")
    assert_same_rows(totals, [("lone-1", 1), ("lone-2", 3), ("r1", 4)])
