"""End-to-end tests of warehouse loads, reports and maintenance on a small hand-checked dataset."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import cli, schemas
from tallyhouse.functions.times import format_year_month
from tallyhouse.plans import load, maintenance
from tallyhouse.plans.warehouse import LoadCounts, run_warehouse
from tallyhouse.queries.workspace import create_seeded_warehouse
from tallyhouse.reports import warehouse
from tallyhouse.reports.monthly import monthly_totals
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.landing import read_landing
from tallyhouse.storage.tables import Snapshot, TableStore
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    create_df,
    write_files,
)

RUN_TIMESTAMP = datetime(2025, 11, 2)
CUSTOMER_CSV_HEADER = ",".join(schemas.CUSTOMER_FIELDS)


def build_order_xml(*lines):
    def fields_to_xml(line):
        return "".join(
            f"<{name}>{text}</{name}>" for name, text in zip(schemas.LINE_FIELDS, line)
        )

    return f"<orders>{''.join(f'<order>{fields_to_xml(line)}</order>' for line in lines)}</orders>"


FIRST_DELIVERY = {
    "1.csv": (
        f"{CUSTOMER_CSV_HEADER}\nA,Ann,5550000001,West\nB,Bo,555-000-0002,North\n,Nobody,,\nB,Bo,5550000001,x\n"
    ),
    "1.xml": build_order_xml(
        *[("R1", "5550000001", "2025-10-12T09:15:32", "P1", 2, 7450)] * 3,
        *[("R2", "5550000001", "2025-11-01T14:22:10", "P2", 1, 5299)] * 3,
        *[("R3", "5550000002", "2025-09-30T18:45:55", "P3", 4, 8930)] * 4,
        ("R3", "5550000002", "", "P3", "2.0", 99999),
        ("R4", "5550000009", "garbage", "P4", "", ""),
    ),
}
SECOND_DELIVERY = {
    "2.csv": f"{CUSTOMER_CSV_HEADER}\nE,Eve,+1 555 000 0009,\n",
    "2.xml": build_order_xml(("R1", "5550000002", "", "P1", 1, 10)),
    "3.xml": "<orders>",
    "again.xml": FIRST_DELIVERY["1.xml"],
}


def run(store, landing_dir):
    return run_warehouse(
        store, read_landing(store.spark, landing_dir), run_at=RUN_TIMESTAMP
    )


def read_tables(store, table_names=schemas.WAREHOUSE):
    return {name: sorted(collect_rows(store.read(name))) for name in table_names}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("shop"))).initialize(
        schemas.WAREHOUSE
    )
    return store, run(
        store, write_files(tmp_path_factory.mktemp("landing"), FIRST_DELIVERY)
    )


@pytest.fixture
def shop(first_run, store):
    """Return an isolated store initialized from the snapshot of the first load."""
    store.publish(first_run[0].snapshot().manifest)
    return store


def test_every_row_is_stored_or_dead_lettered(first_run):
    store, counts = first_run
    assert counts == LoadCounts(2, 2, 11, 1, orders=4)
    assert store.read("order_items").select("id").distinct().count() == 11
    dead_letters = {
        row.error_message: row for row in store.read("dead_letter").collect()
    }
    assert {error: row.source for error, row in dead_letters.items()} == {
        "blank_id": "customers",
        "phone_taken": "customers",
        "bad_count": "orders",
    }
    assert len({row.id for row in dead_letters.values()}) == 3
    payload = json.loads(dead_letters["blank_id"].raw_data)
    assert payload == dict(zip(schemas.CUSTOMER_FIELDS, [None, "Nobody", None, None]))


def test_reports_count_each_order_once_and_are_sorted(shop):
    reports = warehouse.all_reports(shop.read("customers"), shop.read("orders"))
    assert collect_rows(reports["repeat_customers"]) == [("A", "Ann", 2)]
    assert collect_rows(reports["regional_revenue"]) == [
        ("West", 12749),
        ("North", 8930),
    ]
    months = [None, "2025-09", "2025-10", "2025-11"]
    assert collect_rows(reports["monthly_trends"]) == [(month, 1) for month in months]


@pytest.mark.parametrize(
    "as_of, expected",
    [
        (datetime(2025, 10, 30, 18, 45, 55), [("Ann", 12749), ("Bo", 8930)]),
        (datetime(2025, 10, 30, 18, 45, 56), [("Ann", 12749)]),
        (datetime(2025, 11, 20), [("Ann", 5299)]),
        (datetime(2025, 12, 2), []),
    ],
)
def test_top_spenders_includes_orders_at_cutoff_and_future_dated_orders(
    shop, as_of, expected
):
    spenders_df = warehouse.top_spenders(
        shop.read("customers"), shop.read("orders"), as_of
    )
    assert collect_rows(spenders_df) == expected


@pytest.mark.parametrize("failing_table", ["customers", "order_items", "ingestion_log"])
def test_interrupted_load_rolls_back_and_retry_applies_exactly_once(
    shop, tmp_path, monkeypatch, failing_table
):
    landing_dir = write_files(tmp_path / "landing", FIRST_DELIVERY | SECOND_DELIVERY)
    before = read_tables(shop)
    original_write = Snapshot._write

    def write_then_fail(snapshot, name, df):
        result = original_write(snapshot, name, df)
        if name == failing_table:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "_write", write_then_fail)
        run(shop, landing_dir)
    assert read_tables(shop) == before

    assert run(shop, landing_dir) == LoadCounts(
        customer_rows=1, order_lines=1, orders=1
    )
    after = read_tables(shop)
    corrected = after["orders"][0]
    backfilled = after["orders"][3]
    assert corrected == ("R1", "5550000002", "A", None, 10, RUN_TIMESTAMP)
    assert backfilled == ("R4", "5550000009", "E", None, 0, RUN_TIMESTAMP)
    assert (len(after["order_items"]), len(after["dead_letter"])) == (12, 4)
    statuses = [entry[4] for entry in after["ingestion_log"][2:]]
    assert statuses == ["skipped", "skipped", "loaded", "loaded", "failed", "skipped"]


def test_load_is_idempotent_except_for_ingestion_log(shop, tmp_path):
    landing_dir = write_files(tmp_path / "landing", SECOND_DELIVERY)
    table_names = ["customers", "orders", "order_items", "dead_letter"]
    run(shop, landing_dir)
    before = read_tables(shop, table_names)
    assert run(shop, landing_dir) == LoadCounts()
    assert read_tables(shop, table_names) == before


def test_require_time_rejects_undated_order_and_its_items(spark, store, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"2.xml": SECOND_DELIVERY["2.xml"]})
    run_warehouse(
        store, read_landing(spark, landing_dir), initialize=True, require_time=True
    )
    assert store.read("orders").count() == store.read("order_items").count() == 0
    assert_same_rows(
        store.read("dead_letter").select("source", "error_message"),
        [("orders_upsert", "no_time"), ("order_items", "no_order")],
    )


def test_require_time_rejects_items_received_before_order_has_timestamp(
    spark, store, tmp_path
):
    timestamps = ["", "2025-01-01", ""]
    lines = {
        n: ("R1", "1", timestamp, f"P{n}", 1, n)
        for n, timestamp in enumerate(timestamps, 8)
    }
    files = {f"{n}.xml": build_order_xml(line) for n, line in lines.items()}
    landing_data = read_landing(spark, write_files(tmp_path / "landing", files))
    run_warehouse(store, landing_data, initialize=True, require_time=True)
    assert collect_rows(store.read("orders").select("order_total")) == [(9,)]
    assert_same_rows(store.read("order_items").select("sku_id"), [("P9",), ("P10",)])
    error_counts_df = store.read("dead_letter").groupBy("error_message").count()
    assert_same_rows(error_counts_df, [("no_time", 2), ("no_order", 1)])


def test_loose_ids_upsert_ignores_case_and_accents(spark, shop, tmp_path):
    files = {
        "2.csv": f"{CUSTOMER_CSV_HEADER}\ná,Anne,5550000001,x\nzed,Z,5550000002,y\nZed,Z,7,z\nZÉD,Zed,7,z\n",
        "2.xml": build_order_xml(
            *(
                (order_id, "7", "", "P", 1, n)
                for n, order_id in enumerate(["r1", "s", "S"])
            )
        ),
    }
    landing_data = read_landing(spark, write_files(tmp_path / "landing", files))
    run_warehouse(shop, landing_data, loose_ids=True, run_at=RUN_TIMESTAMP)
    assert_same_rows(
        shop.read("customers"),
        [
            ("A", "Anne", "5550000001", "x"),
            ("B", "Z", "5550000002", "y"),
            ("Zed", "Zed", "7", "z"),
        ],
    )
    upserted_df = shop.read("orders").filter("mobile_number = '7'")
    totals_df = upserted_df.select("order_id", "customer_id", "order_total")
    assert_same_rows(totals_df, [("R1", "A", 0), ("S", "Zed", 1)])
    items_df = shop.read("order_items").filter("sku_id = 'P'")
    assert_same_rows(items_df.select("order_id"), [("r1",), ("s",), ("S",)])


def test_refresh_monthly_totals_persists_updated_aggregates(spark, shop):
    headers_df = create_df(
        spark,
        "file_id int, order_id string, mobile_number string, order_date_time timestamp_ntz, "
        "order_total int",
        [(1, "R1", None, datetime(2025, 11, 5), 1)],
    ).withColumn("order_total", F.col("order_total").cast(schemas.MONEY))
    with shop.initialize(
        {"monthly_totals": schemas.MONTHLY_TOTALS}
    ).transaction() as txn:
        txn.replace("monthly_totals", monthly_totals(txn.read("orders")))
        maintenance.refresh_monthly_totals(txn, headers_df)
    expected = [(None, 1, 0), ("2025-09", 1, 8930), ("2025-11", 2, 5300)]
    assert_same_rows(shop.read("monthly_totals"), expected)


@pytest.mark.parametrize("change", ["backfill", "customer_deletes", "customer_rekeys"])
def test_order_updates_keep_each_month_in_a_single_file(cluster_like, change):
    data_dir = sample_dir("sf0.001")
    with create_seeded_warehouse(
        cluster_like, data_dir, "customers", "orders"
    ).transaction() as txn:
        if change == "backfill":
            load.backfill(txn)
        elif change == "customer_deletes":
            maintenance.delete_customers(
                txn, read_table(cluster_like, data_dir, change)
            )
        else:
            maintenance.rekey_customers(
                txn, read_table(cluster_like, data_dir, change), RUN_TIMESTAMP
            )
    month_files_df = txn.read("orders").select(
        format_year_month("order_date_time"), "_metadata.file_path"
    )
    months, files = zip(*collect_rows(month_files_df.distinct()))
    assert len(set(months)) == len(months) and len(set(files)) > 1


def test_customer_rekeys_and_deletes_propagate_to_orders(spark, shop):
    rekeys_df = create_df(
        spark,
        schemas.REKEY_REQUESTS,
        [("A", "Z", RUN_TIMESTAMP), ("B", "A", RUN_TIMESTAMP)],
    )
    with shop.transaction() as txn:
        maintenance.rekey_customers(txn, rekeys_df, RUN_TIMESTAMP)
        maintenance.delete_customers(
            txn, create_df(spark, schemas.DELETE_REQUESTS, [("B", RUN_TIMESTAMP)])
        )
    assert collect_rows(shop.read("customers")) == [("Z", "Ann", "5550000001", "West")]
    assert [order[2] for order in read_tables(shop, ["orders"])["orders"]] == [
        "Z",
        "Z",
        None,
        None,
    ]
    rejected_rows = (
        shop.read("dead_letter").filter("source = 'customer_rekeys'").collect()
    )
    assert [
        (row.error_message, json.loads(row.raw_data)["old_id"]) for row in rejected_rows
    ] == [("id_taken", "B")]


def test_dead_letter_replay_inserts_item_exactly_once(spark, shop):
    dead_letters = [
        (
            record_id,
            "order_items",
            json.dumps({"order_id": order_id, "sku_count": "2"}),
            "early",
            RUN_TIMESTAMP,
        )
        for record_id, order_id in [(-1, "R9"), (-2, "R1")]
    ]
    with shop.transaction() as txn:
        txn.append(
            "orders",
            create_df(spark, schemas.ORDERS, [("R9", *[None] * 4, RUN_TIMESTAMP)]),
        )
        txn.replace("dead_letter", create_df(spark, schemas.DEAD_LETTER, dead_letters))
        maintenance.replay_dead_letters(txn, RUN_TIMESTAMP)
        maintenance.replay_dead_letters(txn, RUN_TIMESTAMP)
    items_df = shop.read("order_items")
    assert items_df.count() == items_df.select("id").distinct().count() == 12
    assert collect_rows(shop.read("dead_letter")) == dead_letters[1:]


@pytest.mark.parametrize(
    "command, west, north",
    [
        ("warehouse {0}/shop --init --run {0}/landing", 12749, 8930),
        ("direct {0}/landing/1.csv {0}/landing/1.xml", 38247, 35720),
    ],
)
def test_cli_writes_reports(spark, tmp_path, command, west, north):
    write_files(tmp_path / "landing", FIRST_DELIVERY)
    cli.main(
        f"{command.format(tmp_path)} --as-of 2025-11-20 --output {tmp_path}/out".split(),
        spark,
    )
    revenue_df = spark.read.parquet(f"{tmp_path}/out/regional_revenue").filter(
        "region <> 'x'"
    )
    assert_same_rows(revenue_df, [("West", west), ("North", north)])
    assert len(list((tmp_path / "out").iterdir())) == 4


def test_cli_runs_warehouse_maintenance(spark, shop, tmp_path):
    requests_path = str(tmp_path / "requests")
    create_df(spark, schemas.DELETE_REQUESTS, [("A", RUN_TIMESTAMP)]).write.parquet(
        requests_path
    )
    maintenance_args = [
        "--delete",
        requests_path,
        "--replay-dead-letters",
        "--remove-reloads",
        "--compact",
    ]
    cli.main(["maintain", shop.folder.path, *maintenance_args], spark)
    assert [row.customer_id for row in shop.read("customers").collect()] == ["B"]
    assert shop.read("order_items").count() == 11


def test_cli_prints_predefined_query_results(spark, capsys):
    cli.main(["query", "reports.regional_revenue", sample_dir("sf0.001")], spark)
    assert "total_revenue" in capsys.readouterr().out
