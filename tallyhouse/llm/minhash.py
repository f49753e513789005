"""Word shingling, MinHash signatures and banding for locality-sensitive hashing (LSH)."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    to_byte_buffer,
    hash_spans,
    lengths_to_offsets,
    find_runs,
    splitmix64,
    mask_to_spans,
    wrap_texts,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over word shingles.

    Two sets with Jaccard similarity s share no bucket with probability (1 - s^rows)^bands. With
    the defaults, this false negative rate is 2 in a million at 0.75 and 5 in a billion at 0.8.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than a shingle yields one shingle of all its words, or none if it has no words.
        """
        data, offsets = to_byte_buffer(wrap_texts(pc.ascii_lower(texts), after=" "))
        starts, ends = mask_to_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        word_offsets = np.searchsorted(starts, offsets)
        # Pad each text with zeros so that shingles do not cross text boundaries.
        padding = self.shingle_words - 1
        word_hashes = np.insert(
            hash_spans(data, starts, ends), np.repeat(word_offsets[1:], padding), 0
        )
        shingles = np.zeros(len(word_hashes) - padding, np.uint64)
        for position in range(self.shingle_words):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[position : position + len(shingles)]
        shingles = splitmix64(shingles).view(np.int64)
        sets = []
        for row, (first, end) in enumerate(pairwise(word_offsets.tolist())):
            start = first + padding * row
            count = max(end - first - padding, min(end - first, 1))
            sets.append(find_runs(np.sort(shingles[start : start + count]))[0])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each universal hash a*x + b mod 2^32, or zeros if empty."""
        sizes = np.array(list(map(len, sets)))
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        hashed = np.empty_like(values)
        hash_params = splitmix64(
            np.arange(self.bands * self.rows) + (self.seed << 32)
        ).view(np.uint32)
        min_hashes = np.empty((self.bands * self.rows, len(starts)), np.uint32)
        for min_hash_row, (multiplier, increment) in zip(
            min_hashes, hash_params.reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=min_hash_row)
        signatures = np.zeros((len(sets), len(min_hashes)), np.uint32)
        signatures[sizes > 0] = min_hashes.T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band, hashed from the band's index and values."""
        keys = splitmix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = splitmix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set, used to detect identical sets."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
