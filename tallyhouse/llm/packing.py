"""Pack documents into training sequences along a space-filling curve.

Each document's token counts are feature-hashed into a vector and projected onto a few random axes.
The Hilbert index of that point is the sort key, so adjacent documents, which share a sequence, tend
to be similar. The sorted token stream is then split into sequences of `length` tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    offsets_to_segment_ids,
    splitmix64,
    slice_batches,
)
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.ranges import RangePartitioner, estimate_range_count
from tallyhouse.llm.tokenizing import END_ID, make_encoder_getter
from tallyhouse.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


@dataclass(frozen=True)
class HilbertCurve:
    """Maps documents to Hilbert curve sort keys. `axes` times `bits` must not exceed 63."""

    features: int = 1024
    axes: int = 4
    bits: int = 12
    seed: int = 0

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each document in a batch."""
        num_docs = len(offsets) - 1
        token_to_feature = (
            splitmix64(np.arange(int(token_ids.max()) + 1)) % self.features
        ).astype(np.int32)
        flat_indices = offsets_to_segment_ids(
            offsets
        ) * self.features + token_to_feature.take(token_ids)
        counts = np.bincount(flat_indices, minlength=num_docs * self.features).reshape(
            num_docs, -1
        )
        vectors = np.sqrt(counts / np.diff(offsets)[:, None])
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.features, self.axes)
        )
        # Projections of a unit vector are roughly normal; the sigmoid spreads them evenly over (0, 1).
        coords = 1 / (
            1 + np.exp(-1.7 * vectors @ (projection - projection.mean(axis=0)))
        )
        grid_size = 1 << self.bits
        return hilbert_keys(
            np.minimum(coords * grid_size, grid_size - 1).astype(np.int64), self.bits
        )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coords` (Skilling, "Programming the Hilbert Curve")."""
    if coords.shape[1] * bits > 63:
        raise ValueError("The index would not fit into a 64-bit integer.")
    axes = coords.T.copy()
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = axis & level > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & level - 1)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in levels:
        axes ^= np.where(last_axis & level > 0, level - 1, 0)
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def pack_in_hilbert_order(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece.

    All sequences except the last are full. A piece holds `length` of its document's `doc_tokens`
    tokens, beginning at `start`. They are stored in `ids` as little-endian 32-bit integers and
    placed at `offset` in sequence `sequence_id`. Documents are sorted by `curve_key`, then `doc_id`
    (nulls first), so the result is independent of partitioning, and a large group of duplicates is
    spread across tasks instead of causing skew.

    A null or empty text is encoded as just `end_id`. A long text spans as many sequences as needed.
    Duplicate rows are packed separately, and empty input returns no rows.
    """
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 21):
            token_ids, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": curve.keys(token_ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    encoded = materialize(select_texts(docs).mapInArrow(encode_batches, schema))
    sort_cols = ["curve_key", "doc_id"]
    partitioner = RangePartitioner(encoded, sort_cols, estimate_range_count(encoded))
    with_range = encoded.withColumn("range", partitioner.number())
    tokens_per_range = dict(with_range.groupBy("range").sum("doc_tokens").collect())
    range_offsets = list(
        accumulate(
            (tokens_per_range.get(i, 0) for i in range(partitioner.count)), initial=0
        )
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_seen = 0
        for batch in slice_batches(batches, column="ids"):
            yield _split_at_sequence_boundaries(
                batch, range_offsets[batch["range"][0].as_py()] + tokens_seen, length
            )
            tokens_seen += int(batch["doc_tokens"].to_numpy().sum())

    sorted_docs = with_range.repartitionById(
        partitioner.count, "range"
    ).sortWithinPartitions(*sort_cols, "ids")
    return sorted_docs.mapInArrow(split_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence with `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Token ids are padded to `length`, unless the token count is a power of two.
    """
    parts = F.col("parts")
    num_tokens = F.col("n_tokens")
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_ids = F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            num_tokens,
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            F.when(F.bit_count(num_tokens) == 1, token_ids)
            .otherwise(padded_ids)
            .alias("ids"),
        )
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, global_offset: int, length: int
) -> pa.RecordBatch:
    """Split consecutive documents, starting at `global_offset` in the token stream, into pieces."""
    doc_tokens = batch["doc_tokens"].to_numpy()
    data, byte_offsets = to_byte_buffer(batch["ids"])
    bytes_per_token = len(data) // doc_tokens.sum()
    doc_offsets = byte_offsets // bytes_per_token
    boundaries = np.union1d(
        doc_offsets, np.arange(-global_offset % length, doc_offsets[-1], length)
    )
    doc_indices = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
    sequence_ids, sequence_offsets = np.divmod(global_offset + boundaries[:-1], length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": boundaries[:-1] - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": to_binary_array(
                data.view(f"<u{bytes_per_token}").astype("<u4"), boundaries
            ),
        }
    )
