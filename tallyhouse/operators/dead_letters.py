"""Dead letters: rejected rows, stored with their stage, error and raw data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import row_as_json, too_long
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.cleaning import filter_rejected, type_lines
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ids import with_new_ids
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import LINE_FIELDS, string_columns_ddl
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Transform


def validate_with_raw_data(
    rows: DataFrame, validator: Transform, fields: tuple[str, ...]
) -> DataFrame:
    """Apply a validator that sets `error`, keeping rejected rows' original fields as `raw_data`.

    Rows already rejected by a file reader keep the reader's error and raw text.
    """
    if "read_error" not in rows.columns:
        rows = rows.withColumns(
            dict.fromkeys(["read_error", "raw_text"], F.lit(None).cast("string"))
        )
    raw_data = F.when(F.isnotnull("read_error"), row_as_json("raw_text")).when(
        F.isnotnull("error"), row_as_json(*(f"raw.{name}" for name in fields))
    )
    return (
        validator(rows.withColumn("raw", F.struct(*fields)))
        .withColumns({"raw_data": raw_data, "error": F.coalesce("read_error", "error")})
        .drop("raw", "read_error", "raw_text")
    )


def extract_dead_letters(
    validated_rows: DataFrame, raw_data: Column | None = None
) -> DataFrame:
    """Return the `seq`, `error` and `raw_data` of the rejected rows."""
    payload = F.col("raw_data") if raw_data is None else raw_data
    return filter_rejected(validated_rows).select(
        "seq", "error", payload.alias("raw_data")
    )


def build_dead_letters(
    rejects_by_stage: Mapping[str, DataFrame],
    existing_dead_letters: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Build dead-letter table rows from each stage's `extract_dead_letters` output.

    `seq` and any extra columns pass through.
    """
    # A row may be rejected at several stages, so combine `seq` and the stage index into a unique key.
    base_position = F.col("seq").cast("decimal(20,0)") * len(rejects_by_stage)
    dead_letters = union_by_name(
        rows.withColumns({"source": F.lit(stage), "slot": base_position + index})
        for index, (stage, rows) in enumerate(rejects_by_stage.items())
    )
    # Rejected rows are few but come from every task, so rebalance to avoid small files.
    rebalanced = materialize(dead_letters.hint("rebalance", "slot"))
    return with_new_ids(rebalanced, existing_dead_letters, "slot").select(
        "id",
        "source",
        "seq",
        F.col("error").alias("error_message"),
        "raw_data",
        timestamp_literal(run_at).alias("created_at"),
        *rebalanced.drop("source", "seq", "error", "raw_data", "slot").columns,
    )


def triage_item_dead_letters(
    dead_letters: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Re-parse the `order_items` dead letters as typed lines and assign each an `outcome`.

    A line is `recovered` if its order has since arrived and still has no items. Otherwise the
    outcome is `unreadable`, `invalid`, `no_order` or `has_items`.
    """
    # `from_json` alone would accept truncated JSON and trailing text after the object.
    is_json_object = F.col("raw_data").rlike(r"^[ \t\r\n]*\{") & F.json_array_length(
        F.concat(F.lit("["), "raw_data", F.lit(",0]"))
    ).eqNullSafe(2)
    json_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    record = F.from_json(
        "raw_data",
        f"{string_columns_ddl(LINE_FIELDS)}, _corrupt_record string",
        json_options,
    )
    lines = type_lines(
        dead_letters.filter(F.col("source") == "order_items").select(
            "id", is_json_object.alias("is_object"), F.inline(F.array(record))
        )
    )
    orders_with_items = (
        items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    )
    existing_orders = (
        orders.select("order_id")
        .join(orders_with_items, "order_id", "left")
        .fillna({"has_items": False})
    )
    is_parseable = F.col("is_object").eqNullSafe(True) & F.isnull("_corrupt_record")
    outcome = (
        F.when(~is_parseable, "unreadable")
        .when(F.isnotnull("error") | too_long("order_id", "sku_id"), "invalid")
        .when(F.isnull("has_items"), "no_order")
        .when(F.col("has_items"), "has_items")
        .otherwise("recovered")
    )
    return lookup(lines, existing_orders, "order_id").select(
        "id", outcome.alias("outcome"), *LINE_FIELDS
    )
