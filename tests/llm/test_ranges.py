"""Test that range partitioning scales with corpus size without changing results."""

from tallyhouse.llm import ranges
from tallyhouse.llm.queries import packed_pieces, stored_token_ids
from tallyhouse.session import get_shuffle_partitions
from tests.support import assert_same_rows, collect_rows, sample_dir


def test_partition_count_scales_with_input_size_without_changing_rows(
    spark, monkeypatch
):
    data_dir = sample_dir("sf0.001")
    queries = (packed_pieces, stored_token_ids)
    expected = [collect_rows(query(spark, data_dir)) for query in queries]
    monkeypatch.setattr(ranges, "RANGE_BYTES", 20_000)
    for query, expected_rows in zip(queries, expected):
        actual_rows = collect_rows(
            query(spark, data_dir).selectExpr("*", "spark_partition_id()")
        )
        assert len({row[-1] for row in actual_rows}) > 2 * get_shuffle_partitions(spark)
        assert_same_rows([row[:-1] for row in actual_rows], expected_rows)


def test_range_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    df = spark.sparkContext.parallelize([(1,)]).toDF("doc_id bigint")
    assert ranges.estimate_range_count(df) == get_shuffle_partitions(spark)
