"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves the schema of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_in_hilbert_order
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import PACKING_TOKENIZER, read_corpus, with_checksum
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.llm.toxicity import drop_toxic, train_toxicity
from tallyhouse.storage.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's `labels` and drop documents scored as toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or not natural-language prose."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks that fill training sequences, keeping similar ones adjacent."""
    return with_checksum(pack_in_hilbert_order(docs, tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read."""
    df = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, df, sf_dir).write.mode("append").parquet(path)
        df = spark.read.parquet(path)
    return df
