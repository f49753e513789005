"""Toxicity scoring with class-conditional Kneser-Ney language models.

One model is trained on toxic documents and one on ordinary ones (see `kneser_ney`). Logistic
calibration converts the difference between a text's per-piece log likelihoods to a probability.
"""

import gzip
import io
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import (
    offsets_to_segment_ids,
    cache_per_worker,
    splitmix64,
    slice_batches,
)
from tallyhouse.llm.calibration import Calibration, fit_calibration
from tallyhouse.llm.columns import select_texts, sanitize_text
from tallyhouse.llm.kneser_ney import (
    NO_PIECE,
    SHARED_SLOTS,
    ClassModels,
    NgramStats,
    hash_word_pieces,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize, materialize_with_count

THRESHOLD = 0.7

_CLASSES = ("ordinary", "toxic")
_SUPPORT_COLUMNS = tuple(f"{name}_support" for name in _CLASSES)
# One text's support for a piece saturates below this value; a single occurrence contributes 1.
_MAX_SUPPORT = 3
# Steepness of the confidence curve around `half_trust_lift`.
_LIFT_POWER = 8
# Approximate number of n-gram rows (40 bytes each) collected to the driver at a time.
_FETCHED_ROWS = 1 << 17


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training sample size and thresholds for treating an n-gram as discriminative."""

    # Maximum number of labelled documents per class, sampled by a hash of the id.
    max_examples_per_class: int = 8000
    # G statistic at which an n-gram's confidence is halved; 15 corresponds to p of about 0.0001.
    half_trust_significance: float = 15.0
    # Lift (the ratio of an n-gram's rates in the two classes) at which its confidence is halved.
    half_trust_lift: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the calibration from their log likelihood margin to a score."""

    classes: ClassModels
    calibration: Calibration


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Exact duplicates and
    most near-duplicates count once, so a heavily duplicated document cannot make its words look
    discriminative. If either class has no examples, every text scores the smoothed toxic rate.
    """
    labelled = materialize(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = materialize(
        _sample_training_examples(docs, labelled, config.max_examples_per_class)
    )
    sample_sizes = _class_sizes(examples)
    classes = _fit_class_models(examples, config)

    log_likelihoods = _class_log_likelihoods(docs.sparkSession, classes)
    margins = examples.select(
        log_likelihoods["toxic"] - log_likelihoods["ordinary"], "toxic"
    ).toArrow()
    margin, toxic = (column.to_numpy() for column in margins.columns)
    # Reweight because the sample's class balance may differ from that of the full label set.
    class_weights = _class_sizes(labelled) / np.maximum(sample_sizes, 1)
    calibration = fit_calibration(
        margin, toxic, class_weights[toxic], classes.neutral_margin
    )
    return ToxicityModel(classes, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row of `docs` from its text alone, without a shuffle.

    `score` is the probability of being toxic, and `predicted` is 1 if `score >= threshold`.
    `toxic_log_likelihood` and `ordinary_log_likelihood` are natural logs per piece. A null or empty
    text is scored as just the end-of-text marker. Duplicate rows and null ids are preserved, and
    an empty input returns no rows.
    """
    log_likelihoods = F.col("verdicts")
    log_likelihoods_expr = _class_log_likelihoods(docs.sparkSession, model.classes)
    return docs.select(
        F.col("doc_id").cast("bigint"), log_likelihoods_expr.alias("verdicts")
    ).select(
        "doc_id",
        _toxicity_probability(log_likelihoods, model).alias("score"),
        (_toxicity_probability(log_likelihoods, model) >= threshold)
        .cast("int")
        .alias("predicted"),
        *(
            log_likelihoods[name].alias(f"{name}_log_likelihood")
            for name in reversed(_CLASSES)
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return docs.where(
        _toxicity_probability(
            _class_log_likelihoods(docs.sparkSession, model.classes), model
        )
        < threshold
    )


def _class_log_likelihoods(spark: SparkSession, classes: ClassModels) -> Column:
    # Compress the models because every executor keeps a copy of the broadcast on disk.
    buffer = io.BytesIO()
    with gzip.open(buffer, "wb", compresslevel=1) as stream:
        pickle.dump(classes, stream, pickle.HIGHEST_PROTOCOL)
    compressed = buffer.getvalue()
    get_models = cache_per_worker(
        spark, lambda: pickle.load(gzip.open(io.BytesIO(compressed)))
    )

    @F.arrow_udf("ordinary double, toxic double")
    def mean_log_likelihoods(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        results = [
            get_models().mean_log_likelihoods(batch["text"]) for batch in batches
        ]
        return pa.StructArray.from_arrays(
            list(np.vstack([np.zeros((0, 2)), *results]).T), _CLASSES
        )

    return mean_log_likelihoods(sanitize_text())


def _toxicity_probability(log_likelihoods: Column, model: ToxicityModel) -> Column:
    return model.calibration.probability(
        log_likelihoods["toxic"] - log_likelihoods["ordinary"]
    )


def _sample_training_examples(
    docs: DataFrame, labelled: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample `text` and `toxic` examples, deduplicating each class by a MinHash of 4-grams."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pieces, offsets = hash_word_pieces(batch["text"])
            positions = np.arange(len(pieces)) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            shingle_hashes = np.zeros(len(pieces), np.uint64)
            for lag in range(4):
                lagged_pieces = np.where(
                    positions >= lag, np.roll(pieces, lag), NO_PIECE
                )
                shingle_hashes = splitmix64(
                    shingle_hashes + lagged_pieces.view(np.uint64)
                )
            minhashes = np.minimum.reduceat(shingle_hashes.view(np.int64), offsets[:-1])
            yield batch.append_column("phrase", pa.array(minhashes))

    sample = union_by_name(
        labelled.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInArrow(add_minhash, "text string, toxic int, phrase bigint")
        .groupBy("toxic", "phrase")
        .agg(F.min("text").alias("text"))
        .repartition(
            min(get_shuffle_partitions(docs.sparkSession), 1 + max_per_class // 500)
        )
    )


def _class_sizes(rows: DataFrame) -> np.ndarray:
    return np.array(
        rows.agg(*(F.count_if(F.col("toxic") == label) for label in (0, 1))).first()
    )


def _fit_class_models(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> ClassModels:
    """Compute n-gram counts and confidence on the cluster, then build the models on the driver."""
    fields = [f"{name} bigint" for name in ("context", "piece", *_CLASSES)]
    fields += [f"{name} double" for name in _SUPPORT_COLUMNS]
    counts, num_ngrams = materialize_with_count(
        examples.mapInArrow(_count_ngrams, ", ".join(fields))
        .groupBy("context", "piece")
        .agg(*(F.sum(name).alias(name) for name in (*_CLASSES, *_SUPPORT_COLUMNS)))
    )
    is_unigram = F.col("context") == NO_PIECE
    support_totals = counts.where(is_unigram).groupBy().sum(*_SUPPORT_COLUMNS).first()
    ngrams = counts.select(
        "context",
        "piece",
        *_CLASSES,
        _ngram_confidence(support_totals, config).alias("trust"),
    )
    unigrams, unigram_counts, unigram_confidence = _to_ngram_stats(
        ngrams.where(is_unigram).toArrow().sort_by("piece")
    )
    pieces = pd.Index(unigrams[:, 1])
    slot_counts = np.zeros((SHARED_SLOTS, 2))
    np.add.at(slot_counts, unigrams[:, 1] % SHARED_SLOTS, unigram_counts)

    def to_bigram_stats(batch: pa.RecordBatch) -> NgramStats:
        bigrams, bigram_counts, confidence = _to_ngram_stats(batch)
        # Downweight bigrams with a discriminative context: they only penalize unseen continuations.
        return (
            bigrams,
            bigram_counts,
            confidence * (1 - unigram_confidence[pieces.get_indexer(bigrams[:, 0])]),
        )

    batches = _collect_in_batches(ngrams.where(~is_unigram), num_ngrams - len(pieces))
    return ClassModels(
        unigrams,
        unigram_counts,
        unigram_confidence,
        slot_counts,
        map(to_bigram_stats, batches),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute per-class counts and support for the unigrams and bigrams in each batch slice.

    A text contributes a support of 1 to each of its n-grams, and more to a piece that occurs in
    several distinct contexts. A repeated line therefore adds no support.
    """
    for batch in slice_batches(batches, 1 << 21):
        pieces, offsets = hash_word_pieces(batch["text"])
        occurrences = pa.table(
            {
                "context": np.roll(pieces, 1),
                "piece": pieces,
                "row": offsets_to_segment_ids(offsets),
            }
        )
        by_text = occurrences.group_by(occurrences.column_names, use_threads=False)
        bigrams = by_text.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "times"}
        )
        by_piece = bigrams.group_by(["piece", "row"], use_threads=False)
        unigrams = by_piece.aggregate([("times", "sum"), ("context", "count")])

        row_indices = np.concatenate([unigrams["row"], bigrams["row"]])
        toxic = batch["toxic"].to_numpy().astype(np.int64).take(row_indices)
        counts = np.concatenate([unigrams["times_sum"], bigrams["times"]])
        context_counts = np.concatenate(
            [unigrams["context_count"], np.ones(len(bigrams))]
        )
        support = _MAX_SUPPORT * context_counts / (context_counts + _MAX_SUPPORT - 1)
        measures = {
            "ordinary": counts * (1 - toxic),
            "toxic": counts * toxic,
            "ordinary_support": support * (1 - toxic),
            "toxic_support": support * toxic,
        }
        keys = {
            "context": np.concatenate(
                [np.full(len(unigrams), NO_PIECE), bigrams["context"]]
            ),
            "piece": np.concatenate([unigrams["piece"], bigrams["piece"]]),
        }
        by_ngram = pa.table(keys | measures).group_by(list(keys), use_threads=False)
        totals = by_ngram.aggregate([(name, "sum") for name in measures])
        yield from totals.rename_columns([*keys, *measures]).to_batches()


def _ngram_confidence(
    support_totals: Sequence[float | None], config: ToxicityTrainingConfig
) -> Column:
    """Return the confidence that an n-gram is discriminative, given each class's total support.

    Half the G statistic is a log likelihood ratio, so its logistic is a posterior probability.
    A low lift reduces it further. Confidence is zero only if a class has no examples.
    """
    if not all(support_totals):
        return F.lit(0.0)
    present = [F.col(name) for name in _SUPPORT_COLUMNS]
    absent = [total - count for total, count in zip(support_totals, present)]
    g_statistic = 2 * sum(
        F.when(
            cell > 0, cell * F.log(cell / (sum(row) * (total / sum(support_totals))))
        ).otherwise(0.0)
        for row in (present, absent)
        for cell, total in zip(row, support_totals)
    )
    rates = [count / total for count, total in zip(present, support_totals)]
    lift_penalty = config.half_trust_lift * F.least(*rates) / F.greatest(*rates)
    odds_against = F.exp((config.half_trust_significance - g_statistic) / 2)
    return 1 / ((1 + odds_against) * (1 + lift_penalty**_LIFT_POWER))


def _collect_in_batches(counts: DataFrame, num_rows: int) -> Iterator[pa.RecordBatch]:
    """Stream all `num_rows` rows to the driver in bounded batches, in deterministic order."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"batch": [batch.serialize().to_pybytes()]})

    partitioned = counts.repartitionByRange(
        1 + num_rows // _FETCHED_ROWS, "context", "piece"
    )
    serialized = partitioned.sortWithinPartitions("context", "piece").mapInArrow(
        serialize_batches, "batch binary"
    )
    schema = to_arrow_schema(counts.schema)
    for row in serialized.toLocalIterator(prefetchPartitions=True):
        yield pa.ipc.read_record_batch(pa.py_buffer(row.batch), schema)


def _to_ngram_stats(rows: pa.Table | pa.RecordBatch) -> NgramStats:
    def stack_columns(*names: str) -> np.ndarray:
        return np.column_stack([rows[name].to_numpy() for name in names])

    return (
        stack_columns("context", "piece"),
        stack_columns(*_CLASSES),
        stack_columns("trust").ravel(),
    )
