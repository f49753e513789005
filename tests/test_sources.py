"""Tests for landing folders, file readers and the database. Malformed files are synthetic."""

import hashlib
from datetime import datetime

import pytest

from tallyhouse.schemas import CUSTOMERS, FILE_ARCHIVE, ORDERS
from tallyhouse.sources import customer_csv, order_xml
from tallyhouse.sources.customer_csv import read_customer_csv
from tallyhouse.sources.inferred import read_inferred
from tallyhouse.sources.landing import read_archive, read_landing, unpack_archive
from tallyhouse.sources.order_xml import read_order_xml
from tests.support import assert_same_rows, collect_rows, create_df, write_files

NOON = datetime(2025, 1, 1, 12)


def read_archived_files(spark, feed, *contents):
    rows = [
        (file_id, "name", NOON, feed, content)
        for file_id, content in enumerate(contents)
    ]
    return read_archive(create_df(spark, FILE_ARCHIVE, rows))


def test_landing_lists_empty_files_and_special_character_names_in_path_order(
    spark, tmp_path
):
    contents = {"b/100% é+x.XML": "<a/>", "a b/c.csv": "", "notes.txt": "hi"}
    files = read_landing(spark, write_files(tmp_path / "in box", contents))
    assert_same_rows(
        files.select("file_id", "source_file", "feed", "size_bytes", "file_checksum"),
        [
            (0, "a b/c.csv", "customers", 0, hashlib.sha256(b"").hexdigest()),
            (1, "b/100% é+x.XML", "orders", 4, hashlib.sha256(b"<a/>").hexdigest()),
            (2, "notes.txt", None, 2, hashlib.sha256(b"hi").hexdigest()),
        ],
    )


def test_files_are_sorted_by_arrival_time_then_natural_name_order(spark, tmp_path):
    write_files(tmp_path, {"z.xml": "first"})
    names = ["_under.xml", "orders_9.xml", "orders_10.xml"]
    folder = write_files(tmp_path, dict.fromkeys([*names, ".uploading.xml"], "later"))
    files = read_landing(spark, folder).select("file_id", "source_file")
    assert_same_rows(files, enumerate(["z.xml", *names]))


def test_reads_files_larger_than_binary_file_max_length(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "5")
    folder = write_files(
        tmp_path, {"a.csv": "customer_id\nA", "b.xml": "<o><order/></o>"}
    )
    files = read_landing(session, folder)
    assert read_customer_csv(files).count() == read_order_xml(files).count() == 1


def test_missing_or_empty_folder_returns_no_records(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        files = read_landing(spark, str(folder))
        assert read_customer_csv(files).count() == read_order_xml(files).count() == 0


def test_archive_round_trips_through_landing_folder(spark, tmp_path):
    feeds = ["orders", "customers", "orders", "orders"]
    contents = ["\ufeffé\r\n", "no line end", "", None]
    rows = [(-n, "../x", NOON, *file) for n, file in enumerate(zip(feeds, contents))]
    archive = create_df(spark, FILE_ARCHIVE, rows)
    folder = str(tmp_path / "in box")
    restored = read_landing(spark, folder, unpack_archive(archive, folder))
    columns = [
        "file_id",
        "source_file",
        "received_at",
        "feed",
        "size_bytes",
        "file_checksum",
    ]
    assert_same_rows(
        restored.select(*columns), collect_rows(read_archive(archive).select(*columns))
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_csv_columns_are_mapped_by_per_file_header(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(customer_csv, "CHUNK_BYTES", chunk_bytes)
    files = read_archived_files(
        spark,
        "customers",
        '\ufeff"region",tier,customer_id\r\n\r\nWest,gold, A \r\n"NA",,"m, ""n""\r\nx"\r\nEast',
        'customer_id,customer_name\nB,O"Neil\nC,x,surplus\n,\nD,lone\rreturn\n',
    )
    assert_same_rows(
        read_customer_csv(files),
        [
            (0, 1, " A ", None, None, "West", None, None),
            (0, 2, 'm, "n"\r\nx', None, None, None, None, None),
            (0, 3, None, None, None, "East", None, None),
            (1, 1, "B", 'O"Neil', None, None, None, None),
            (1, 2, None, None, None, None, "too_many_fields", "C,x,surplus"),
            (1, 3, None, None, None, None, None, None),
            (1, 4, "D", "lone\rreturn", None, None, None, None),
        ],
    )


def test_large_csv_field_is_not_truncated(spark):
    files = read_archived_files(
        spark, "customers", 'customer_name\n"' + 'a""\n' * 200_000 + '"\n'
    )
    assert read_customer_csv(files).first().customer_name == 'a"\n' * 200_000


def test_xml_reader_parses_only_order_elements_directly_under_root(spark):
    content = """<?xml version="1.0"?>
        <export xmlns="urn:shop"><!-- <order><order_id>gone</order_id></order> -->
          <order kind="x"><sku_id>old</sku_id><order_id a="b"> A&#45;1\xa0</order_id>
            <sku_id><![CDATA[<P>]]> &amp; <!-- c -->Q</sku_id><sku_count/><note>n</note></order>
          <batch><order><order_id>nested</order_id></order></batch>
          <order/>
        </export>"""
    lines = read_order_xml(read_archived_files(spark, "orders", content))
    assert_same_rows(
        lines.select("row_no", "order_id", "sku_id", "sku_count"),
        [(1, "A-1", "<P> & Q", None), (2, None, None, None)],
    )


def test_malformed_xml_rejects_entire_file(spark):
    line = "<order><order_id>A</order_id></order>"
    malformed = [
        f"<o>{line}",
        f"<o>{line}&</o>",
        f"<o>{line}</x>",
        f"<o>{line}</o><o/>",
        "text",
    ]
    records = read_order_xml(
        read_archived_files(spark, "orders", *malformed, " \n", f"<o>{line}</o>")
    )
    assert_same_rows(
        records.select("row_no", "order_id", "raw_text"),
        [(1, "A", None), *((0, None, content) for content in malformed)],
    )


def test_xml_reader_matches_tags_literally_and_keeps_text_around_child_elements(spark):
    line = "<order_id>A<b>inner</b>B</order_id></order>"
    contents = [
        f'<x:export xmlns:x="urn:a"><order>{line}<x:order/></x:export>',
        f'<orders><order xmlns="urn:a">{line}</orders>',
        f'<orders xsi:type="t"><order>{line}</orders>',
    ]
    lines = read_order_xml(read_archived_files(spark, "orders", *contents))
    assert_same_rows(lines.select("file_id", "order_id"), enumerate(["AB"] * 3))


def test_xml_file_exceeding_buffer_is_accepted_or_rejected_atomically(
    spark, monkeypatch
):
    monkeypatch.setattr(order_xml, "HELD_LINES", 100)
    truncated = "<o>" + "<order><sku_id>é</sku_id></order>" * 40_000
    records = read_order_xml(
        read_archived_files(spark, "orders", f"{truncated}</o>", truncated)
    )
    assert records.filter("file_id = 0 AND sku_id = 'é'").count() == 40_000
    chunks = sorted(
        collect_rows(records.filter("file_id = 1").select("row_no", "raw_text")),
        reverse=True,
    )
    assert [row_no for row_no, _ in chunks] == [0, -1]
    assert "".join(text for _, text in chunks) == truncated


def test_large_xml_file_preserves_all_lines_in_order(spark):
    lines = "".join(
        f"<order><order_id>é{row_no}</order_id></order>" for row_no in range(1, 25_001)
    )
    records = read_order_xml(
        read_archived_files(spark, "orders", f"<orders>{lines}</orders>")
    )
    expected = [(row_no, f"é{row_no}") for row_no in range(1, 25_001)]
    assert_same_rows(records.select("row_no", "order_id"), expected)


def test_schema_is_inferred_across_files(spark, tmp_path):
    contents = {
        "a.csv": "phone,Feed,unused\n007,x,\n",
        "b.csv": "score,phone\n1,8\n2.5,9\n",
        "c.xml": "<o><order><placed.at>2024-03-10T02:30:00</placed.at></order></o>",
    }
    inferred = read_inferred(read_landing(spark, write_files(tmp_path, contents)))
    assert inferred.dtypes[3:] == [
        ("Feed_", "string"),
        ("phone", "bigint"),
        ("placed.at", "timestamp_ntz"),
        ("score", "double"),
    ]
    assert_same_rows(
        inferred,
        [
            ("customers", 0, 1, "x", 7, None, None),
            ("customers", 1, 1, None, 8, None, 1.0),
            ("customers", 1, 2, None, 9, None, 2.5),
            ("orders", 2, 1, None, None, datetime(2024, 3, 10, 2, 30), None),
        ],
    )


def test_types_are_inferred_per_feed_and_extra_fields_are_preserved(spark, tmp_path):
    contents = {
        "a.csv": "phone,rare\n7,\n8,x\n",
        "b.xml": "<o><order><phone>9</phone></order><order><phone>n/a</phone></order></o>",
    }
    inferred = read_inferred(
        read_landing(spark, write_files(tmp_path, contents)), max_columns=2
    )
    assert_same_rows(
        inferred.select("customers_phone", "orders_phone", "other_fields.rare"),
        [(7, None, None), (8, None, "x"), (None, "9", None), (None, "n/a", None)],
    )
