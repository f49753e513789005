"""Read files without a declared schema, inferring columns and types from the data."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import NUMBER_PATTERN, parse_double, parse_integer
from tallyhouse.functions.text import strip, strip_to_null
from tallyhouse.functions.times import coerce_time
from tallyhouse.operators.frames import union_by_name, with_columns_evaluated_once
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.sources.customer_csv import discover_customer_csv, read_customer_csv
from tallyhouse.sources.order_xml import discover_order_xml, read_order_xml
from tallyhouse.storage.scratch import materialize

# Query planning is slow beyond this many columns, so less frequent fields go into one map column.
MAX_COLUMNS = 2000

_PARSERS = {
    "integer": lambda value: parse_integer(strip(value), "bigint"),
    "double": lambda value: parse_double(strip(value)),
    "timestamp": lambda value: coerce_time(strip(value)),
    "string": lambda value: value,
}


def discover_records(files: DataFrame) -> DataFrame:
    """Return all records from both feeds, with `feed`, `file_id`, `row_no` and a `fields` map."""
    feeds = {
        "customers": discover_customer_csv(files),
        "orders": discover_order_xml(files),
    }
    return union_by_name(
        records.select(F.lit(feed).alias("feed"), "*")
        for feed, records in feeds.items()
    )


def infer_types(values: DataFrame, *group_cols: str) -> DataFrame:
    """Infer the type of `value` for each group.

    Picks the first of integer, double, timestamp and string that fits every non-blank value.
    `leading_zero_count` is the number of values that would lose leading zeros in a numeric cast.
    """
    value = F.col("value")
    is_number = value.rlike(NUMBER_PATTERN)
    inferred_type = (
        F.when(F.every(parse_integer(value, "bigint").isNotNull()), "integer")
        .when(F.every(is_number), "double")
        .when(F.every(coerce_time(value).isNotNull()), "timestamp")
        .otherwise("string")
    )
    leading_zero_count = F.when(
        F.every(is_number), F.count_if(value.rlike(r"^[+-]?0\d"))
    ).otherwise(0)
    return (
        with_columns_evaluated_once(values, {"value": strip_to_null("value")})
        .filter(F.isnotnull("value"))
        .groupBy(*group_cols)
        .agg(
            inferred_type.alias("inferred_type"),
            F.count("*").alias("value_count"),
            leading_zero_count.alias("leading_zero_count"),
        )
    )


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Infer the type of each known field per file, to expose schema drift between deliveries."""
    feeds = [
        (read_customer_csv(files), CUSTOMER_FIELDS),
        (read_order_xml(files), LINE_FIELDS),
    ]
    values = union_by_name(
        records.unpivot("file_id", list(fields), "field_name", "value")
        for records, fields in feeds
    )
    return infer_types(values, "file_id", "field_name")


def read_inferred(files: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Read all records into one typed DataFrame, with a column for each field that has a value.

    Types are inferred per feed. If a field's type differs between feeds, each feed gets a prefixed
    column, such as `orders_phone`. Fields beyond the `max_columns` most frequent are kept as
    strings in the `other_fields` map.
    """
    records = materialize(discover_records(files))
    values = records.select("feed", F.explode("fields").alias("field_name", "value"))
    field_types = infer_types(values, "field_name", "feed")
    fields = field_types.orderBy(F.desc("value_count"), "field_name", "feed").take(
        max_columns + 1
    )
    feeds_by_type: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for field in sorted(fields[:max_columns]):
        feeds_by_type[field.field_name][field.inferred_type].append(field.feed)

    columns = {name: F.col(name) for name in ("feed", "file_id", "row_no")}

    def add_column(name: str, value: Column) -> None:
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = value.alias(name)

    for name, types in feeds_by_type.items():
        for inferred_type, feeds in types.items():
            raw_value = F.when(F.col("feed").isin(feeds), F.col("fields")[name])
            column_name = name if len(types) == 1 else f"{feeds[0]}_{name}"
            add_column(column_name or "unnamed", _PARSERS[inferred_type](raw_value))
    if len(fields) > max_columns:
        selected_keys = [
            f"{field.feed}/{field.field_name}" for field in fields[:max_columns]
        ]
        other_fields = F.map_filter(
            "fields", lambda key, _: ~F.concat_ws("/", "feed", key).isin(selected_keys)
        )
        add_column("other_fields", other_fields)
    return records.select(*columns.values())
