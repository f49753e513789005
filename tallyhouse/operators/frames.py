"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins to it are eliminated."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's data sources, from plan statistics."""
    return _plan_source_bytes(df._jdf.queryExecution().analyzed())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's sources fit within the session's broadcast threshold."""
    return source_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_plain_scan(df: DataFrame, *, small_joins: bool = False) -> bool:
    """Return whether the plan only filters, projects, explodes or unions, so is cheap to recompute.

    With `small_joins`, also allow joins to stored tables within the broadcast threshold.
    """

    def is_cheap_operator(node) -> bool:
        if small_joins and node.nodeName() == "Join":
            return _plan_source_bytes(node.right()) <= _get_broadcast_threshold(
                df.sparkSession
            )
        return node.nodeName() in ("Project", "Filter", "Generate", "Union")

    def is_cheap_subtree(node) -> bool:
        children = node.children()
        if not is_cheap_operator(node):
            return children.isEmpty()
        return all(
            is_cheap_subtree(children.apply(index)) for index in range(children.size())
        )

    return is_cheap_subtree(df._jdf.queryExecution().analyzed())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(**tables: DataFrame) -> DataFrame:
    """Like `union_by_name`, with each row's source table in a leading `table_name` column."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but avoid re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines a projected expression into every filter above it. Filters cannot be
    pushed below a generator they depend on, so the values pass through a single-element `explode`.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded = df.withColumn("computed", F.explode(F.array(values)))
    return exploded.withColumns(
        {name: F.col("computed")[name] for name in columns}
    ).drop("computed")


def _plan_source_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
