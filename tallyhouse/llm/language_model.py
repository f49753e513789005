"""Score documents with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on whitespace and terminated with an end token. A log-bilinear
model predicts each token's *symbol*: the most frequent words have dedicated symbols, and the rest
are bucketed by suffix. Within a symbol, a word's probability is proportional to its add-one
smoothed training count, with one pseudocount reserved for out-of-vocabulary words. Probabilities
therefore sum to one over a vocabulary of any size, while the network stays small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_byte_buffer,
    hash_spans,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
    wrap_texts,
)
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.log_bilinear import (
    CONTEXT,
    ContrastiveTrainer,
    LogBilinear,
    NormalisedScorer,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

END = ""
_END_SYMBOL = 0
_ENDING_BYTES = 3
_BROADCAST_BYTES_PER_WORD = 64
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class ModelShape:
    """Network size and training hyperparameters."""

    own_symbols: int = 768
    ending_symbols: int = 512
    dimensions: int = 16
    # Documents are split into training phases of these relative sizes. In each phase, every task
    # trains a model replica and the weights are averaged. Small early phases limit divergence.
    phases: tuple[int, ...] = (1, 3, 12)
    # Maximum number of word counts to broadcast, in addition to words with a dedicated symbol.
    # Rarer words are looked up with a join, which gives the same result.
    broadcast_words: int = 300_000
    seed: int = 0


class Tokens:
    """Dictionary-encoded tokens of a batch: `indexes` into `words`, with per-text `offsets`."""

    def __init__(self, texts: pa.Array):
        # The trailing space produces an empty final token, which is `END`.
        padded = pc.ascii_ltrim_whitespace(wrap_texts(pc.ascii_lower(texts), after=" "))
        token_lists = pc.ascii_split_whitespace(padded)
        encoded = token_lists.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.indexes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())

    def endings(self, n_buckets: int) -> np.ndarray:
        """Return the suffix bucket of each distinct word by hashing its last bytes."""
        data, offsets = to_byte_buffer(self.words)
        starts = np.maximum(offsets[:-1], offsets[1:] - _ENDING_BYTES)
        return (hash_spans(data, starts, offsets[1:]) % n_buckets).astype(np.int32)

    def examples(self, word_symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's history and symbol, left-padding each text with end symbols."""
        symbols = word_symbols.take(self.indexes)
        histories = np.stack([np.roll(symbols, lag) for lag in range(1, CONTEXT + 1)])
        for newer, older in pairwise(histories):
            older[newer == _END_SYMBOL] = _END_SYMBOL
        return histories, symbols

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


class Lexicon:
    """Frequent word counts (`END` first, then descending) and each symbol's smoothed count."""

    def __init__(self, frequent: pa.Table, own_symbols: int, suffix_masses: np.ndarray):
        words = frequent["word"].to_numpy().tolist()
        self._ranks = dict(zip(words, range(len(words))))
        self._own_symbols = own_symbols
        self._ending_symbols = len(suffix_masses)
        # Words missing from the lexicon have rank -1, which indexes the appended zero.
        self.counts = np.append(frequent["count"].to_numpy(), 0)
        top_masses = self.counts[:own_symbols] + 1
        suffix_buckets = frequent["ending"].to_numpy()[1:own_symbols]
        top_masses_by_suffix = np.bincount(
            suffix_buckets, top_masses[1:], len(suffix_masses)
        )
        self.masses = np.concatenate(
            [top_masses, suffix_masses - top_masses_by_suffix + 1]
        )
        self.unigram = self.masses / self.masses.sum()

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and symbol of each distinct word."""
        words = tokens.words.to_numpy(zero_copy_only=False).tolist()
        ranks = np.fromiter(
            map(self._ranks.get, words, repeat(-1)), np.intp, len(words)
        )
        suffix_symbols = self._own_symbols + tokens.endings(self._ending_symbols)
        return ranks, np.where(
            (ranks >= 0) & (ranks < self._own_symbols), ranks, suffix_symbols
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare_counts` holds `word` and `count` for words outside the lexicon."""

    network: LogBilinear
    lexicon: Lexicon
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, config: ModelShape = ModelShape()
) -> LanguageModel:
    """Compute corpus word counts, then train the network for one epoch.

    Null or empty texts contain only the end token, duplicate rows are counted each time, and empty
    input yields a uniform model. Counts are exact; network weights also depend on the partitioning.
    """
    texts = select_texts(docs)
    counts = materialize(
        texts.select("text")
        .mapInArrow(
            lambda batches: _count_words(batches, config.ending_symbols),
            "word string, ending int, count bigint",
        )
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    lexicon, rare_counts = _split_vocabulary(counts, config)
    network = _train_network(texts, lexicon, config)
    train_tokens, distinct_tokens = counts.agg(F.sum("count"), F.count("*")).first()
    return LanguageModel(
        network, lexicon, rare_counts, train_tokens or 0, distinct_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability and perplexity of each row of `docs`.

    `score` is the model's log10 probability of all `n_tokens`, and `perplexity` is derived from it.
    `n_known` counts the tokens seen among the `train_tokens`. `base_score` is the log10 probability
    under an add-one smoothed unigram baseline. Null or empty texts contain only the end token.
    Duplicate rows are preserved, null ids pass through, and empty input returns no rows.
    """
    lexicon, network = model.lexicon, model.network
    get_model = cache_per_worker(
        docs.sparkSession, lambda: (lexicon, NormalisedScorer(network))
    )
    partial_scores = materialize(
        select_texts(docs)
        .mapInArrow(
            lambda batches: (
                _score_slice(batch, *get_model())
                for batch in slice_batches(batches, 1 << 21)
            ),
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, "
            "log_shares double, rare_words array<string>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
    rare_scores = (
        lookup(rare_words, model.rare_counts, "word", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    score = log_counts + F.col("log_shares")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated across batches in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["word", "ending"], use_threads=False
        )
        summed = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return summed.to_batches()

    buffer: list[pa.Table] = []
    for batch in slice_batches(batches, 1 << 22):
        tokens = Tokens(batch["text"])
        counts = {
            "ending": tokens.endings(n_buckets),
            "count": np.bincount(tokens.indexes),
        }
        buffer.append(pa.table({"word": tokens.words, **counts}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _split_vocabulary(
    counts: DataFrame, config: ModelShape
) -> tuple[Lexicon, DataFrame]:
    """Split counts into the lexicon and rare words, choosing the cutoff from a count histogram."""
    is_end = F.col("word") == END
    is_short = F.octet_length("word") <= _BROADCAST_BYTES_PER_WORD
    words = counts.filter(~is_end)
    top_words = (
        words.filter(is_short)
        .orderBy(F.desc("count"), "word")
        .take(config.own_symbols - 1)
    )

    count_bin = F.floor(8 * F.log2("count"))
    min_bin = math.inf
    capacity = config.broadcast_words
    for bin_id, size in sorted(
        words.filter(is_short).groupBy(count_bin).count().collect(), reverse=True
    ):
        if (capacity := capacity - size) >= 0:
            min_bin = bin_id
    is_frequent = is_short & (count_bin >= min_bin) | F.col("word").isin(
        [row.word for row in top_words]
    )
    frequent = words.filter(is_frequent).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])

    suffix_masses = np.zeros(config.ending_symbols)
    end_count = 0
    suffix_totals = counts.groupBy("ending", is_end).agg(F.sum(F.col("count") + 1))
    for bucket, is_end_token, mass in suffix_totals.collect():
        if is_end_token:
            end_count = mass - 1
        else:
            suffix_masses[bucket] = mass
    end_row = pa.Table.from_pylist(
        [{"word": END, "ending": 0, "count": end_count}], frequent.schema
    )
    lexicon = Lexicon(
        pa.concat_tables([end_row, frequent]), len(top_words) + 1, suffix_masses
    )
    return lexicon, words.filter(~is_frequent).select("word", "count")


def _train_network(
    texts: DataFrame, lexicon: Lexicon, config: ModelShape
) -> LogBilinear:
    get_lexicon = cache_per_worker(texts.sparkSession, lambda: lexicon)

    def train_phase(
        model: LogBilinear, phase_texts: DataFrame, phase: int
    ) -> LogBilinear:
        def train_replica(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(
                [config.seed, phase, TaskContext.get().partitionId()]
            )
            trainer = ContrastiveTrainer(model, get_lexicon().unigram, rng)
            n_tokens = 0
            for batch in slice_batches(batches, 1 << 22):
                tokens = Tokens(batch["text"])
                trainer.learn(*tokens.examples(get_lexicon().look_up(tokens)[1]))
                n_tokens += len(tokens.indexes)
            if n_tokens:
                yield pa.record_batch(
                    {"seen": [n_tokens], "weights": [trainer.model.weights]}
                )

        weighted_mean = F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum(
            "seen"
        )
        averaged = (
            phase_texts.mapInArrow(train_replica, "seen bigint, weights array<float>")
            .select("seen", F.posexplode("weights").alias("place", "weight"))
            .groupBy("place")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
            .sort_by("place")
        )
        return (
            model.with_weights(averaged["weight"].to_numpy())
            if len(averaged)
            else model
        )

    network = LogBilinear.from_unigram(lexicon.unigram, config.dimensions, config.seed)
    bucket = F.pmod(F.xxhash64("doc_id"), sum(config.phases))
    for phase, (low, high) in enumerate(
        pairwise(lengths_to_offsets(config.phases).tolist())
    ):
        network = train_phase(
            network, texts.filter(bucket.between(low, high - 1)), phase
        )
    return network


def _score_slice(batch: pa.RecordBatch, lexicon: Lexicon, scorer: NormalisedScorer):
    """Score each text without its rare-word counts, and list its rare words for a later join."""
    tokens = Tokens(batch["text"])
    ranks, word_symbols = lexicon.look_up(tokens)
    histories, symbols = tokens.examples(word_symbols)
    log_shares = scorer.log_probabilities(histories, symbols) - np.log(
        lexicon.masses
    ).take(symbols)
    counts = lexicon.counts[ranks]
    rare_positions = np.flatnonzero((ranks < 0).take(tokens.indexes))
    rare_offsets = np.searchsorted(rare_positions, tokens.offsets).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": tokens.sum_by_text(np.sign(counts).take(tokens.indexes)),
            "log_counts": tokens.sum_by_text(np.log10(counts + 1).take(tokens.indexes)),
            "log_shares": tokens.sum_by_text(log_shares) / math.log(10),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, tokens.words.take(tokens.indexes[rare_positions])
            ),
        }
    )
