"""Two class-conditional Kneser-Ney bigram models over word pieces, with one shared backoff.

For each class, an interpolated model backs off from bigrams to unigrams, and then to counts pooled
across both classes. Each n-gram retains a fraction of its discounted class counts that increases
with the *confidence* that it discriminates between the classes. As in Kneser-Ney pruning (Siivola,
Hirsimaki and Virpioja, 2007), the retained fraction counts once in the lower-order model, while the
pruned fraction contributes its full count. This preserves weak evidence while limiting noise from
the many uninformative n-grams.
"""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import (
    encode_letters,
    lengths_to_offsets,
    splitmix64,
    mask_to_spans,
    strided_positions,
)

# Words are split into pieces of this many letters, so that inflected forms share their stem.
PIECE_LETTERS = 5
# Sentinels for the empty context of a unigram and for the boundary between two texts.
NO_PIECE, BOUNDARY = 0, 1
# Number of hash buckets for out-of-vocabulary (OOV) pieces.
SHARED_SLOTS = 1 << 16
DISCOUNT = 0.75

# Rows of (context, piece), their per-class counts, and their confidence scores.
NgramStats = tuple[np.ndarray, np.ndarray, np.ndarray]


def hash_word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed lowercase word pieces and per-text offsets. Each text ends with `BOUNDARY`."""
    codes, offsets, alphabet = encode_letters(texts)
    starts, ends = mask_to_spans(codes != 0)
    positions, remaining, word_offsets = strided_positions(starts, ends, PIECE_LETTERS)
    letter_hashes = splitmix64(alphabet)
    hashes = np.zeros(len(positions), np.uint64)
    hashes[word_offsets[:-1]] = 1
    for i in range(PIECE_LETTERS):
        hashes *= np.uint64(0x100000001B3)
        hashes += letter_hashes.take(codes.take(positions + np.minimum(remaining, i)))
    text_offsets = np.searchsorted(positions, offsets)
    pieces = np.insert(splitmix64(hashes).view(np.int64), text_offsets[1:], BOUNDARY)
    return pieces, lengths_to_offsets(np.diff(text_offsets) + 1)


class ClassModels:
    """The two class-conditional models. Count and probability arrays have one column per class."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        confidence: np.ndarray,
        bucket_counts: np.ndarray,
        extra_bigrams: Iterable[NgramStats] = (),
    ):
        """Fit the models from (context, piece) rows, their counts, and the counts per hash bucket.

        Both pieces of a bigram must also have unigram rows. Each row's `confidence` is in [0, 1].
        `extra_bigrams` is streamed batch by batch, and only its probabilities are retained.
        """
        is_unigram = ngrams[:, 0] == NO_PIECE
        # A pandas Index builds its hash table once and reuses it for every batch lookup.
        self._pieces = pd.Index(ngrams[is_unigram, 1])
        vocab_size = self._size = len(self._pieces) + SHARED_SLOTS
        totals = np.zeros((vocab_size, 2))
        totals[: len(self._pieces)] = counts[is_unigram]
        totals[len(self._pieces) :] = bucket_counts
        np.subtract.at(totals, self._slots(ngrams[is_unigram, 1]), counts[is_unigram])

        first_batch = ngrams[~is_unigram], counts[~is_unigram], confidence[~is_unigram]
        bigram_keys, bigram_probs = [], []
        self._backoffs = np.ones((vocab_size, 2))
        self._is_context = np.zeros(vocab_size, bool)
        marginals = totals.sum(axis=1, keepdims=True) / max(totals.sum(), 1)
        continuations = totals.copy()
        for bigrams, bigram_counts, bigram_conf in chain([first_batch], extra_bigrams):
            contexts, targets = (self.symbols(column) for column in bigrams.T)
            discounted = np.maximum(bigram_counts - DISCOUNT, 0) / np.maximum(
                totals[contexts], 1
            )
            shrinkage = _bigram_shrinkage(
                discounted / marginals[targets], bigram_conf[:, None]
            )
            bigram_keys.append(contexts * vocab_size + targets)
            bigram_probs.append((shrinkage * discounted).astype(np.float32))
            self._is_context[contexts] = True
            np.subtract.at(
                self._backoffs, contexts, bigram_probs[-1].astype(np.float64)
            )
            np.subtract.at(
                continuations, targets, shrinkage * np.maximum(bigram_counts - 1, 0)
            )
        self._pairs = pd.Index(np.concatenate(bigram_keys), copy=False)
        bigram_keys.clear()
        self._pair_probs = np.concatenate(bigram_probs)
        bigram_probs.clear()

        unigram_conf = np.zeros((vocab_size, 1))
        unigram_conf[: len(self._pieces), 0] = confidence[is_unigram]
        class_probs = (
            unigram_conf
            * np.maximum(continuations - DISCOUNT, 0)
            / np.maximum(continuations.sum(axis=0), 1)
        )
        pooled_counts = (
            continuations - unigram_conf * np.maximum(continuations - 1, 0)
        ).sum(axis=1)
        pooled_probs = np.maximum(pooled_counts - DISCOUNT, 0) / max(
            pooled_counts.sum(), 1
        )
        pooled_probs += (1 - pooled_probs.sum()) / vocab_size
        backoff_mass = 1 - class_probs.sum(axis=0)
        self._unigram_probs = class_probs + backoff_mass * pooled_probs[:, None]
        # Log-likelihood ratio (second class over first) of an uninformative piece.
        self.neutral_margin = float(np.log(backoff_mass[1] / backoff_mass[0]))

    def symbols(self, pieces: np.ndarray) -> np.ndarray:
        """Map each piece to its symbol id, falling back to a hash bucket for OOV pieces."""
        vocab_ids = self._pieces.get_indexer(pieces)
        return np.where(vocab_ids >= 0, vocab_ids, self._slots(pieces))

    def probabilities(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given its context, for each class."""
        probs = self._backoffs.take(contexts, axis=0) * self._unigram_probs.take(
            symbols, axis=0
        )
        candidates = np.flatnonzero(self._is_context.take(contexts))
        bigram_ids = self._pairs.get_indexer(
            contexts[candidates] * self._size + symbols[candidates]
        )
        probs[candidates[bigram_ids >= 0]] += self._pair_probs[
            bigram_ids[bigram_ids >= 0]
        ]
        return probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per piece (natural log), for each class."""
        pieces, offsets = hash_word_pieces(texts)
        symbols = self.symbols(pieces)
        log_probs = np.log(self.probabilities(np.roll(symbols, 1), symbols))
        return np.add.reduceat(log_probs, offsets[:-1]) / np.diff(offsets)[:, None]

    def _slots(self, pieces: np.ndarray) -> np.ndarray:
        return len(self._pieces) + (pieces & SHARED_SLOTS - 1)


def _bigram_shrinkage(gains: np.ndarray, confidence: np.ndarray) -> np.ndarray:
    """Return the fraction of a bigram's count that scales its log-probability gain by `confidence`.

    Without shrinkage, a bigram makes its piece `1 + gains` times as likely. For rare pieces the
    gain is so large that linear scaling would make even low confidence look like strong evidence.
    """
    return np.expm1(confidence * np.log1p(gains)) / np.where(gains > 0, gains, 1)
