"""Predefined jobs over a directory containing the `documents`, `labels` and `pages` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import in_fold
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.language import identify_languages, learn_prototypes
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.packing import pack_in_hilbert_order
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.segmentation import sample_segmentations
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.sources.dataset import table_path
from tallyhouse.storage.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, language reference distances and `kept` flag."""
    return evaluate_quality(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, learn_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations of each document, with their scores."""
    return sample_segmentations(
        read_corpus(spark, data_dir), tokenizer_file(SENTENCEPIECE_MODEL)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of them are `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. A seventh of them are `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum."""
    pieces = pack_in_hilbert_order(
        read_corpus(spark, data_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    return with_checksum(pieces).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_corpus(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back, replacing `ids` with a checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), output_dir, tokenizer_file(STORAGE_TOKENIZER)
    )
    return with_checksum(read_token_files(spark, output_dir)).drop("ids")


def with_checksum(spans: DataFrame) -> DataFrame:
    """Insert `ids_crc32` after the first three columns, which identify the row's token span."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return spans.select(*spans.columns[:3], checksum, *spans.columns[3:])
