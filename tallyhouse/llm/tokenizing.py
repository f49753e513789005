"""Tokenize text with the `tokenizers` library, caching ids to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    cache_per_worker,
    splitmix64,
)

END_ID = 1
# Maximum number of words cached per worker (about 70 MB).
CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 2000
_PUNCTUATION = b'.,;:!?"()[]#$%&*+/=@'
_PROBE_TEXT = (
    "It's  a test,\tisn't it?!\n\nÉté: ΟΔΟΣ. x\u00a0 y \n 12,5 e\u0301. 漢字 end. "
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces exactly the ids of `Tokenizer.encode(text, add_special_tokens=False)` plus `end_id`.

    Texts are split at boundaries that a word-level pre-tokenizer uses regardless of context, and
    each word's ids are cached. Splitting is disabled if encoding a probe text word by word gives
    different ids than encoding it whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if self.largest_id < 1 << 16 else "<u4")
        self._cache = _WordCache(self.dtype)

        self._cuts = _build_safe_split_table()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = (
            _PROBE_TEXT
            + "b".join(_PUNCTUATION.decode())
            + " a ".join(added_tokens)
            + " z"
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0][:-1].tolist() != expected_ids:
            self._cuts[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their boundary offsets."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded_words = self._cache.ids_of(words.dictionary, self._ask)
        packed, word_offsets = to_byte_buffer(encoded_words.take(words.indices))
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize
        )
        ids = np.insert(packed.view(self.dtype), token_offsets[1:], self._end_id)
        return ids, token_offsets + np.arange(len(token_offsets))

    def _ask(self, words: pa.Array) -> pa.Array:
        id_lists = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self.dtype)
        return to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))


class _WordCache:
    """Fixed-size, set-associative cache mapping short words to their packed token ids.

    A full bucket evicts only its last entry, because frequent words tend to be inserted first.
    """

    WAYS = 4
    KEY_BYTES = 24
    VALUE_IDS = 12

    def __init__(self, dtype: np.dtype):
        self._filled = np.zeros(CACHED_WORDS // self.WAYS, np.uint8)
        self._keys = np.zeros((CACHED_WORDS, self.KEY_BYTES // 8), np.uint64)
        self._values = np.zeros(
            (CACHED_WORDS, self.VALUE_IDS * dtype.itemsize), np.uint8
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed ids for distinct, non-empty words. Only cache misses go to `encode`."""
        rows, key_fits = _to_padded_rows(words, self.KEY_BYTES)
        keys = rows.view(np.uint64)
        hashes = reduce(lambda acc, limb: splitmix64(acc) + limb, keys.T)
        buckets = (splitmix64(hashes) % len(self._filled)).astype(np.intp)
        slots = np.zeros(len(words), np.intp)
        misses = np.arange(len(words))
        for way in range(self.WAYS):
            slots[misses] = probed_slots = self.WAYS * buckets[misses] + way
            differences = self._keys.take(probed_slots, axis=0) ^ keys.take(
                misses, axis=0
            )
            misses = misses[reduce(np.bitwise_or, differences.T) != 0]
        cached = _from_padded_rows(self._values.take(slots, axis=0))
        encoded = encode(words.take(misses))

        values, value_fits = _to_padded_rows(encoded, self._values.shape[1])
        cacheable = np.flatnonzero(key_fits[misses] & value_fits)
        target_buckets, first_indices = np.unique(
            buckets[misses[cacheable]], return_index=True
        )
        to_insert = cacheable[first_indices]
        target_slots = self.WAYS * target_buckets + self._filled[target_buckets]
        self._keys[target_slots], self._values[target_slots] = (
            keys[misses[to_insert]],
            values[to_insert],
        )
        self._filled[target_buckets] = np.minimum(
            self._filled[target_buckets] + 1, self.WAYS - 1
        )

        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(result_indices)


def _to_padded_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return values padded to `width` (length in the last byte) and a mask of those that fit."""
    data, offsets = to_byte_buffer(values)
    lengths = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows, lengths < width


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    data_mask = np.tri(rows.shape[1], k=-1, dtype=bool).take(lengths, axis=0)
    return to_binary_array(
        rows[data_mask], lengths_to_offsets(lengths.astype(np.int64))
    )


def make_encoder_getter(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. Only the driver needs the tokenizer file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_encoder() -> Encoder:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Encoder(tokenizer_json, end_id)

    return cache_per_worker(spark, build_encoder)


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs between which a text can be split.

    A split is safe before a space or newline that follows a visible character, and before
    punctuation that follows an ASCII letter.
    """
    can_split = np.zeros((256, 256), bool)
    letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
    whitespace = filter(str.isspace, map(chr, range(0x3001)))
    whitespace_last_bytes = {char.encode()[-1] for char in whitespace}
    visible = [
        byte for byte in range(0x21, 0xC0) if byte not in {0x7F, *whitespace_last_bytes}
    ]
    can_split[np.ix_(visible, list(b" \n"))] = True
    can_split[np.ix_(letters, list(_PUNCTUATION))] = True
    return can_split.reshape(-1)
