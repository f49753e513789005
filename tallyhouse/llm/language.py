"""Language identification with hyperdimensional profiles.

Each letter has a fixed random bipolar vector. An n-gram's vector binds its letter vectors by
element-wise multiplication, rotating each by its distance from the end. A text's profile bundles
(sums) its n-gram vectors and is compared with one prototype per language by cosine similarity
(Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    encode_letters,
    offsets_to_segment_ids,
    cache_per_worker,
    find_runs,
    splitmix64,
    slice_batches,
)
from tallyhouse.llm.columns import select_texts

UNDETERMINED = "und"
# Prototypes are collected to the driver and broadcast, at four bytes per language per dimension.
MAX_LANGUAGES = 2000

_TILE_GRAMS = 512
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class ProfileSpace:
    """The random indexing space. `dimensions` must be a multiple of 64, and `order` at most 3."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.order <= 3:
            raise ValueError(
                "Expected a multiple of 64 dimensions and an order from 1 to 3."
            )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bit-packed vector of each code point. A set bit represents -1."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        return splitmix64(
            splitmix64(code_points + (self.seed << 21))[:, None] + lanes
        ).view(np.uint8)

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one profile per text, or the summed profile per group if `group_ids` is given.

        Each n-gram is weighted by the square root of its relative frequency in the text. This gives
        all profiles a similar norm and prevents a heavily repeated word from dominating.
        """
        codes, offsets, alphabet = encode_letters(texts)
        ngrams, ngram_offsets, rows, counts = self._count_grams(
            codes, offsets, len(alphabet)
        )
        weights = np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        if group_ids is not None:
            rows = group_ids[rows]
        letter_vectors = self.letter_bits(alphabet)
        n_profiles = len(texts) if group_ids is None else group_ids.max() + 1
        profiles = np.zeros((n_profiles, self.dimensions), np.float32)
        for start in range(0, len(ngrams), _TILE_GRAMS):
            bounds = ngram_offsets[start : start + _TILE_GRAMS + 1]
            entries = slice(bounds[0], bounds[-1])
            is_used = np.bincount(rows[entries], minlength=n_profiles) > 0
            tile = np.zeros((is_used.sum(), len(bounds) - 1), np.float32)
            flat_indices = (np.cumsum(is_used) - 1)[rows[entries]] * tile.shape[
                1
            ] + offsets_to_segment_ids(bounds)
            np.add.at(tile.reshape(-1), flat_indices, weights[entries])
            profiles[is_used] += tile @ self._bind(
                ngrams[start : start + _TILE_GRAMS], letter_vectors
            )
        return profiles

    def _count_grams(self, codes: np.ndarray, offsets: np.ndarray, base: int) -> tuple:
        """Build an inverted index: distinct encoded n-grams, their offsets, row ids and counts."""
        rows = offsets_to_segment_ids(offsets)
        n_windows = max(len(codes) - self.order + 1, 0)
        ngrams = np.zeros(n_windows, np.int64)
        for i in range(self.order):
            ngrams *= base
            ngrams += codes[i : i + n_windows]
        # Pack the n-gram into the high bits and the row into the low bits, so one sort groups both.
        row_bits = len(offsets).bit_length()
        is_valid = (rows[:n_windows] == rows[self.order - 1 :]) & (ngrams > 0)
        keys, run_offsets = find_runs(
            np.sort((ngrams << row_bits | rows[:n_windows]).view(np.uint64)[is_valid])
        )
        distinct, ngram_offsets = find_runs(keys >> np.uint64(row_bits))
        return (
            distinct,
            ngram_offsets,
            keys.view(np.int64) & (1 << row_bits) - 1,
            np.diff(run_offsets),
        )

    def _bind(self, ngrams: np.ndarray, letter_vectors: np.ndarray) -> np.ndarray:
        """Build n-gram vectors, using XOR to multiply signs and rotating by whole bytes."""
        bits = np.zeros((len(ngrams), letter_vectors.shape[1]), np.uint8)
        for shift in range(self.order):
            ngrams, letter_ids = np.divmod(ngrams, len(letter_vectors))
            bits ^= np.roll(letter_vectors[letter_ids], shift, axis=1)
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


@dataclass(frozen=True)
class Prototypes:
    """Sorted language labels and a unit-length prototype vector for each."""

    space: ProfileSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> Prototypes:
    """Sum document profiles into one prototype per `lang`, shuffling only per-task partial sums.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches, _SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            profiles = space.bundle(batch["text"], languages.indices.to_numpy())
            for lang, profile in zip(languages.dictionary.to_pylist(), profiles):
                if profile.any():
                    sums[lang] = sums.get(lang, 0.0) + profile.astype(np.float64)
        for lang, profile in sums.items():
            yield pa.record_batch({"lang": [lang], "profile": [profile]})

    totals = (
        select_texts(docs.dropna(subset="lang"), F.col("lang").cast("string"))
        .mapInArrow(sum_by_language, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values, so it cannot be a language."
        )
    vectors = np.array([row.profile for row in totals], np.float32).reshape(
        -1, space.dimensions
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes(space, tuple(row.lang for row in totals), vectors)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict the language of each row of `docs` from its text alone, without a shuffle.

    `lang_pred` is the language of the nearest prototype, with ties broken by name. `score` is the
    cosine similarity, clipped at 0, and `margin` is its difference from the second-best score.
    Null texts and texts without letters get `und` with zero score and margin, as do all texts if
    there are no prototypes. Duplicate rows are preserved, null ids pass through, and empty input
    returns no rows.
    """
    get_prototypes = cache_per_worker(docs.sparkSession, lambda: prototypes)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = get_prototypes()
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in slice_batches(batches, _SLICE_BYTES):
            profiles = model.space.bundle(batch["text"])
            norms = np.linalg.norm(profiles, axis=1, keepdims=True)
            cosines = np.full((len(batch), len(labels) + 1), -2.0)
            np.divide(
                profiles @ model.vectors.T, norms, out=cosines[:, :-2], where=norms > 0
            )
            cosines[:, -2] = -1.5
            second_best, best = np.clip(np.sort(cosines)[:, -2:], 0, 1).T.copy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(cosines.argmax(axis=1)),
                    "score": best,
                    "margin": best - second_best,
                }
            )

    return select_texts(docs).mapInArrow(
        predict_partition,
        "doc_id bigint, lang_pred string, score double, margin double",
    )
