"""Executor-side helpers for processing text as NumPy arrays in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the rows per slice when texts are very short.
_ROW_BYTES = 512

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily calls `factory` once per Python worker, not once per task."""
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `max_bytes` of text."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        split_points = np.flatnonzero(np.diff(ends // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)
        # Workers are reused, so free the memory Arrow's allocator retains for later tasks to use.
        pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a constant prefix and suffix to each text."""
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")


def encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts by lowercase code point, returning codes, offsets and the alphabet.

    Code 0 represents a run of non-letter characters. Each encoded text starts and ends with it,
    and a text without letters is encoded as a single 0.
    """
    padded = wrap_texts(texts, " ", " ")
    code_points = np.frombuffer(
        to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    unique_points = np.flatnonzero(np.bincount(code_points))
    lowercase = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_points)
    ]
    alphabet, ranks = np.unique(lowercase, return_inverse=True)
    lookup_table = np.zeros(unique_points[-1] + 1, np.int32)
    lookup_table[unique_points] = ranks
    codes = lookup_table.take(code_points)
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return (
        codes[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        alphabet,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def strided_positions(
    starts: np.ndarray, ends: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Return every `step`-th position per span, its distance to the end, and per-span offsets."""
    counts = (ends - starts + step - 1) // step
    offsets = lengths_to_offsets(counts)
    positions = np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )
    return positions, np.repeat(ends, counts) - positions, offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective 64-bit hash."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    positions, remaining, offsets = strided_positions(starts, ends, 8)
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        splitmix64(splitmix64(chunks) + remaining.view(np.uint64)), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])
