"""The four reports at order-line grain, computed directly from the feeds.

Each line is attributed to every customer row with the same phone number, and an order's total is
counted once per line, so sums exceed those in the warehouse. Placeholder phone numbers can be hot
keys in both feeds. To avoid many-to-many join fan-out, each side is pre-aggregated by phone number
and the aggregates are multiplied.

With `keep_unmatched`, lines with no matching customer are attributed to an all-null customer.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, null_to_zero, parse_money
from tallyhouse.functions.phones import phone_full, phone_or_null
from tallyhouse.functions.text import strip_to_null
from tallyhouse.functions.times import coerce_time, format_year_month, month_start
from tallyhouse.operators.cleaning import get_accepted_lines
from tallyhouse.operators.frames import union_by_name, with_columns_evaluated_once
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.orders import RECENT_DAYS, is_recent
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize

# Replaces a line's null phone. Never matches a customer, as normalization removes all spaces.
_NULL_PHONE_SENTINEL = " "
# Number of top phones per customer ID, by order count, checked individually for overlap.
# Affects performance only.
_SHARED_PHONES_THRESHOLD = 16


def normalize_customers(raw_customers: DataFrame) -> DataFrame:
    """Fill nulls with empty strings and normalize phone numbers, keeping the country code."""
    filled = raw_customers.select(*CUSTOMER_FIELDS).fillna("")
    return filled.withColumn("mobile_number", phone_full("mobile_number"))


def normalize_lines(raw_lines: DataFrame) -> DataFrame:
    """Return accepted lines with normalized phone numbers, keeping the country code."""
    return get_accepted_lines(
        raw_lines.withColumn("raw_phone", F.col("mobile_number"))
    ).select(
        "order_id",
        phone_or_null("raw_phone").alias("mobile_number"),
        "order_date_time",
        "total_amount",
    )


def normalize_customers_lenient(raw_customers: DataFrame) -> DataFrame:
    """Normalize customer phone numbers, preserving nulls."""
    return raw_customers.withColumn("mobile_number", phone_or_null("mobile_number"))


def parse_lines_lenient(raw_lines: DataFrame) -> DataFrame:
    """Parse all lines without normalizing phones. Invalid timestamps and amounts become null."""
    return raw_lines.withColumns(
        {name: strip_to_null(name) for name in LINE_FIELDS}
    ).select(
        "order_id",
        F.coalesce("mobile_number", F.lit(_NULL_PHONE_SENTINEL)).alias("mobile_number"),
        coerce_time(F.col("order_date_time")).alias("order_date_time"),
        parse_money(F.col("total_amount")).alias("total_amount"),
    )


def repeat_customers(
    customers: DataFrame,
    lines: DataFrame,
    min_orders: int = 2,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return customer IDs whose phone numbers appear on at least `min_orders` distinct orders.

    Summing per-phone order counts only overcounts orders that match several of a customer's
    phones, so only that overcount is computed at order level and then subtracted.
    """
    order_phones = materialize(
        lines.select("order_id", "mobile_number").dropna().distinct()
    )
    phone_counts = order_phones.groupBy("mobile_number").agg(
        F.count("*").alias("phone_orders")
    )
    if keep_unmatched:
        customers = _with_null_customer(customers, order_phones)
    # Wrap the ID in a struct to make the join key null-safe.
    customer_phones = customers.select(
        F.struct("customer_id").alias("holder"), "mobile_number"
    ).distinct()
    customer_phone_counts = materialize(
        lookup(customer_phones, phone_counts, "mobile_number", "inner")
    )
    gross_counts = customer_phone_counts.groupBy("holder").agg(
        F.sum("phone_orders").alias("counted")
    )
    orders_count = F.col("counted") - null_to_zero("surplus")
    return (
        gross_counts.join(
            _count_overcounted_orders(customer_phone_counts, order_phones),
            "holder",
            "left",
        )
        .select("holder.customer_id", orders_count.alias("orders_count"))
        .filter(F.col("orders_count") >= min_orders)
    )


def orders_by_month_start(lines: DataFrame) -> DataFrame:
    """Count distinct orders by month-start timestamp, grouping undated lines under null."""
    return (
        lines.groupBy(
            month_start("order_date_time").cast("timestamp_ntz").alias("month")
        )
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy("month")
    )


def monthly_trends(lines: DataFrame) -> DataFrame:
    """Count distinct orders per `yyyy-MM` on dated lines. An order may count in several months."""
    dated_lines = _with_times_parsed(lines).filter(F.isnotnull("order_date_time"))
    return orders_by_month_start(dated_lines).withColumn(
        "month", format_year_month("month")
    )


def regional_revenue(
    customers: DataFrame, lines: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Sum line amounts per region, sorted by revenue descending."""
    return (
        _sum_amounts_by(customers, lines, ["region"], keep_unmatched)
        .withColumnRenamed("amount", "total_revenue")
        .orderBy(F.desc("total_revenue"), "region")
    )


def top_spenders(
    customers: DataFrame,
    lines: DataFrame,
    as_of: datetime | None = None,
    days: int = RECENT_DAYS,
    places: int = 10,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return the top (customer ID, name) pairs by the sum of their recent line amounts."""
    recent_lines = _with_times_parsed(lines).filter(is_recent(as_of, days))
    return (
        _sum_amounts_by(
            customers, recent_lines, ["customer_id", "customer_name"], keep_unmatched
        )
        .withColumnRenamed("amount", "total_spent")
        .orderBy(F.desc("total_spent"), "customer_id", "customer_name")
        .limit(places)
    )


def _with_null_customer(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a customer row with null attributes for each unmatched phone number in `lines`."""
    known_phones = customers.select("mobile_number").distinct()
    unmatched_phones = (
        lines.select("mobile_number")
        .distinct()
        .join(known_phones, "mobile_number", "left_anti")
    )
    return union_by_name([customers, unmatched_phones])


def _with_times_parsed(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        lines, {"order_date_time": F.col("order_date_time")}
    )


def _sum_amounts_by(
    customers: DataFrame, lines: DataFrame, group_cols: list[str], keep_unmatched: bool
) -> DataFrame:
    phone_totals = lines.groupBy("mobile_number").agg(
        F.sum("total_amount").alias("phone_amount")
    )
    if keep_unmatched:
        phone_totals = materialize(phone_totals)
        customers = _with_null_customer(customers, phone_totals)
    customer_counts = customers.groupBy("mobile_number", *group_cols).agg(
        F.count("*").cast("decimal(15,0)").alias("copies")
    )
    return (
        lookup(customer_counts, phone_totals, "mobile_number", "inner")
        .groupBy(*group_cols)
        .agg(money_sum(F.col("copies") * F.col("phone_amount")).alias("amount"))
    )


def _count_overcounted_orders(
    customer_phone_counts: DataFrame, order_phones: DataFrame
) -> DataFrame:
    """Compute each customer's overcount (`surplus`) from orders matching several of their phones.

    To limit fan-out, only multi-phone orders are expanded, and never via a customer's top phone.
    Each overlap key (`question`) is evaluated once, regardless of how many customers share it.
    """
    multi_phone_orders = (
        order_phones.groupBy("order_id").count().filter(F.col("count") > 1)
    )
    overlap_keys, candidate_pairs = run_concurrently(
        customer_phone_counts.sparkSession,
        lambda: materialize(_build_overlap_keys(customer_phone_counts)),
        lambda: materialize(
            lookup(order_phones, multi_phone_orders, "order_id", "left_semi")
        ),
    )
    probe_key = F.struct("order_id", "mobile_number").alias("probe")
    probes = (
        lookup(
            candidate_pairs,
            overlap_keys.drop("holder").distinct(),
            "mobile_number",
            "inner",
        )
        .groupBy("question", "order_id")
        .agg(F.count("*").alias("hits"))
        .withColumn("mobile_number", F.explode("question.busier"))
        .select("question", "order_id", "hits", probe_key)
    )
    overcounts = (
        lookup(
            probes,
            candidate_pairs.select(probe_key, F.lit(1).alias("on_busier")),
            "probe",
        )
        .groupBy("question", "order_id")
        .agg(F.max(F.col("hits") + null_to_zero("on_busier") - 1).alias("surplus"))
        .groupBy("question")
        .agg(F.sum("surplus").alias("surplus"))
    )
    return (
        lookup(
            overlap_keys.drop("mobile_number").distinct(),
            overcounts,
            "question",
            "inner",
        )
        .groupBy("holder")
        .agg(F.sum("surplus").alias("surplus"))
    )


def _build_overlap_keys(customer_phone_counts: DataFrame) -> DataFrame:
    """Build an overlap key (`question`) for each of a customer's phones except the top-ranked one.

    A key pairs a phone with those ranked above it by order count (`busier`). Keys depend only on
    phone numbers, so customers with the same placeholder phones share keys. Phones outside a
    customer's top N share a single key, identified by a hash of the full phone set, so a large
    set is never collected into an array.
    """
    order_by = [F.desc("phone_orders"), "mobile_number"]
    ranked_phones = F.sort_array(F.collect_list(F.struct("place", "mobile_number")))
    top_phones = (
        top_n_per_group(
            customer_phone_counts, ["holder"], order_by, _SHARED_PHONES_THRESHOLD
        )
        .groupBy("holder")
        .agg(ranked_phones["mobile_number"].alias("busiest"))
    )
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "mobile_number")).alias(seed) for seed in "ab"
    )
    digests = customer_phone_counts.groupBy("holder").agg(
        F.struct(*hash_parts).alias("digest")
    )
    rank = F.array_position("busiest", F.col("mobile_number"))
    higher_ranked = F.when(rank > 0, F.slice("busiest", 1, rank - 1)).otherwise(
        F.col("busiest")
    )
    overlap_key = F.struct(
        higher_ranked.alias("busier"),
        F.when(rank > 0, F.col("mobile_number")).alias("phone"),
        F.when(rank == 0, F.col("digest")).alias("rest_of"),
    )
    return (
        lookup(customer_phone_counts, top_phones.join(digests, "holder"), "holder")
        .filter(rank != 1)
        .select("holder", "mobile_number", overlap_key.alias("question"))
    )
