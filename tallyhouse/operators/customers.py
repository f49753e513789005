"""Maintain the customer table: upserts, version history, deletes and id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import too_long
from tallyhouse.operators.cleaning import filter_accepted, filter_rejected
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.graphs import follow_chains
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.phone_claims import TASK_ROWS, blocked_claims
from tallyhouse.operators.ranking import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from tallyhouse.operators.spellings import canonicalize_keys
from tallyhouse.schemas import CUSTOMER_FIELDS, CUSTOMER_VALUE_COLUMNS
from tallyhouse.storage.scratch import materialize


def get_phone_owners(customers: DataFrame, *columns: str) -> DataFrame:
    """Return the `customer_id` and `columns` of each phone's owner, the smallest id if shared."""
    return (
        customers.filter(F.isnotnull("mobile_number"))
        .groupBy("mobile_number")
        .agg(F.min(F.struct("customer_id", *columns)).alias("owner"))
        .select("mobile_number", "owner.*")
    )


def route_rows(
    customers: DataFrame, cleaned_rows: DataFrame, *, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Resolve the upsert key, `target_id`, of each cleaned row in `seq` order.

    A row whose phone is unassigned, null or already its own targets its own id. If another customer
    owns the phone, a row with an unknown id targets that owner, and one with a known id is rejected
    with `phone_taken`. Rejected rows have a null `target_id`.
    """
    phone_conflicts = materialize(
        blocked_claims(customers, filter_accepted(cleaned_rows), task_rows=task_rows)
    )
    return (
        cleaned_rows.join(phone_conflicts, "seq", "left")
        .withColumn(
            "error", F.coalesce("error", F.when(F.col("is_known"), "phone_taken"))
        )
        .withColumn(
            "target_id",
            F.when(F.isnull("error"), F.coalesce("owner_id", "customer_id")),
        )
        .drop("owner_id", "is_known")
    )


def route_rows_loosely(customers: DataFrame, cleaned_rows: DataFrame) -> DataFrame:
    """Like `route_rows`, but match ids ignoring case, accents and trailing spaces.

    A new customer's id is spelled as in the row that inserts it, which may not be its first row.
    """
    canonical_rows = materialize(
        canonicalize_keys(
            filter_accepted(cleaned_rows), customers, "customer_id", "seq"
        )
    )
    routed_rows = materialize(
        route_rows(
            customers, union_by_name([canonical_rows, filter_rejected(cleaned_rows)])
        )
    )
    inserted_ids = (
        routed_rows.filter(F.col("target_id") == F.col("customer_id"))
        .groupBy("customer_id")
        .agg(F.min_by("spelling", "seq"))
        .join(customers, "customer_id", "left_anti")
        .toDF("target_id", "inserted_as")
    )
    return (
        lookup(
            routed_rows,
            materialize(inserted_ids.filter("target_id <> inserted_as")),
            "target_id",
        )
        .withColumn("target_id", F.coalesce("inserted_as", "target_id"))
        .drop("inserted_as", "spelling")
    )


def upsert_customers(customers: DataFrame, routed_rows: DataFrame) -> DataFrame:
    """Upsert the routed rows into `customers`, counting the rows applied to each as `new_rows`.

    Other existing columns pass through.
    """
    values = F.struct(*CUSTOMER_VALUE_COLUMNS)
    latest_updates = (
        filter_accepted(routed_rows)
        .groupBy(F.col("target_id").alias("customer_id"))
        .agg(F.max_by(values, "seq").alias("sent"), F.count("*").alias("new_rows"))
    )
    return (
        customers.join(latest_updates, "customer_id", "full")
        .withColumns(
            {name: F.coalesce("sent", values)[name] for name in CUSTOMER_VALUE_COLUMNS}
        )
        .select(*customers.columns, null_to_zero("new_rows").alias("new_rows"))
    )


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a `change` column to `after`: `inserted`, `updated` or `unchanged` since `before`."""
    values = F.struct(*CUSTOMER_VALUE_COLUMNS)
    change_type = (
        F.when(F.isnull("former"), "inserted")
        .when(values != F.col("former"), "updated")
        .otherwise("unchanged")
    )
    previous_values = before.select("customer_id", values.alias("former"))
    return after.join(previous_values, "customer_id", "left").select(
        *after.columns, change_type.alias("change")
    )


def build_customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history, with the stored row as the first `version`.

    A valid row that changes a value opens a version at its `received_at` and closes the previous
    one. Phone conflicts between customers are ignored.
    """
    values = F.struct(*CUSTOMER_VALUE_COLUMNS)
    events = union_by_name(
        [
            updates.select("seq", "received_at", *CUSTOMER_FIELDS),
            customers.select(*CUSTOMER_FIELDS),
        ]
    )
    changes = (
        with_running_aggregates(
            events,
            ["customer_id"],
            ["seq"],
            previous=max_before(F.struct("seq", values.alias("values"))),
        )
        .filter(~values.eqNullSafe(F.col("previous.values")))
        .drop("previous")
    )
    versions = with_running_aggregates(
        changes,
        ["customer_id"],
        ["seq"],
        earlier=count_before(),
        following=min_after(F.struct("seq", "received_at")),
    )
    return versions.select(
        "customer_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *CUSTOMER_VALUE_COLUMNS,
        F.col("received_at").alias("valid_from"),
        F.col("following.received_at").alias("valid_to"),
    )


def get_deletions(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requested deletes of existing customers as changes from `old_id` to a null `new_id`."""
    requested_ids = requests.select("customer_id").distinct()
    return customers.join(requested_ids, "customer_id", "left_semi").select(
        F.col("customer_id").alias("old_id"), F.lit(None).cast("string").alias("new_id")
    )


def get_latest_rekeys(requests: DataFrame) -> DataFrame:
    """Return the latest request per `old_id`, ignoring no-ops. The smallest `new_id` breaks ties."""
    latest_first_key = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("requested_at")
    return (
        requests.filter(F.col("old_id") != F.col("new_id"))
        .groupBy("old_id")
        .agg(
            F.min(F.struct(latest_first_key, "new_id", "requested_at")).alias("latest")
        )
        .select("old_id", "latest.new_id", "latest.requested_at")
    )


def check_rekeys(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each existing customer's latest rekey, setting `error` on key constraint violations."""
    existing_ids = customers.select("customer_id")
    latest_requests = get_latest_rekeys(requests).join(
        existing_ids.toDF("old_id"), "old_id", "left_semi"
    )
    new_id_usage = (
        latest_requests.groupBy("new_id")
        .agg(F.count("*").alias("applicants"))
        .join(
            existing_ids.toDF("new_id").withColumn("taken", F.lit(True)),
            "new_id",
            "left",
        )
    )
    error = (
        F.when(F.col("new_id") == "", "blank_id")
        .when(too_long("customer_id"), "too_long")
        .when(F.col("taken"), "id_taken")
        .when(F.col("applicants") > 1, "id_contested")
    )
    return (
        lookup(latest_requests, new_id_usage, "new_id")
        .withColumn("customer_id", F.col("new_id"))
        .select(*latest_requests.columns, error.alias("error"))
    )


def replace_customer_ids(df: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Remap `customer_id` from `old_id` to `new_id` (one hop only) and add a `changed` flag."""
    id_mapping = id_changes.select(
        F.col("old_id").alias("customer_id"), "new_id", F.lit(True).alias("changed")
    )
    customer_id = F.when(F.col("changed"), F.col("new_id")).otherwise(
        F.col("customer_id")
    )
    return (
        lookup(df, id_mapping, "customer_id")
        .withColumns({"customer_id": customer_id, "changed": F.isnotnull("changed")})
        .select(*df.columns, "changed")
    )


def resolve_rekey_chains(requests: DataFrame) -> DataFrame:
    """Resolve each `old_id` transitively to its `final_id`, or null if the chain has a cycle."""
    edges = (
        get_latest_rekeys(requests).select("old_id", "new_id").toDF("node", "successor")
    )
    return follow_chains(edges).select(
        F.col("node").alias("old_id"),
        F.col("end").alias("final_id"),
        "hops",
        F.isnull("end").alias("is_cyclic"),
    )
