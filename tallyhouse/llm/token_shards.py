"""Shard file format for token ids, bit-packed to the minimum width the vocabulary needs.

All numbers are little-endian. The file layout is:

1. Data blocks of `block_ids` ids each; the last may be shorter. Ids are packed contiguously, least
   significant bit first, and each block is padded to a byte boundary.
2. Block index: each block's byte offset, size and CRC-32.
3. Document index: each document's `doc_id`, a non-null flag, and its end offset in tokens.
4. Footer: bits per id, ids per block, block count, document count and magic bytes.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC_BYTES = b"BITIDS01"
IDS_PER_BLOCK = 1 << 16

_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids using `bits` bits each (at most 32). Groups of eight ids are always byte-aligned."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits.")
    groups = np.concatenate([ids, np.zeros(-len(ids) % 8, ids.dtype)]).reshape(-1, 8)
    words = np.zeros((len(groups), bits // 8 + 1), "<u8")
    for lane, values in enumerate(groups.T.astype(np.uint64)):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= values >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack `count` ids written by `pack_bits`. Every eighth id has the same bit alignment."""
    ids = np.empty(((count + 7) // 8, 8), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = words >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:count]


class ShardWriter:
    """Streams documents to a shard file, buffering less than one block of ids between appends."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.zeros(0, np.uint16)
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and boundary offsets."""
        entries = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["end"] = self.n_tokens + offsets[1:]
        self._documents.append(entries)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write both indexes and the footer."""
        if len(self._waiting):
            self._write_block()
        for index in (np.array(self._blocks, _BLOCK_DTYPE), *self._documents):
            self._stream.write(index.tobytes())
        counts = len(self._blocks), self.n_documents
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT, self._bits, self._block_ids, *counts, MAGIC_BYTES
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        packed = pack_bits(block, self._bits)
        self._blocks.append((self._stream.tell(), len(packed), zlib.crc32(packed)))
        self._stream.write(packed)


class ShardReader:
    """Random-access shard reader. Document `i` has id `doc_ids[i]` and starts at `offsets[i]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC_BYTES):
            raise ValueError("This is not a complete file of token ids.")
        self.bits, self._block_ids, n_blocks, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        indexes = file.read_at(index_size, footer_offset - index_size)
        self._blocks = np.frombuffer(indexes, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = np.concatenate([[0], documents["end"]])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_number: int) -> np.ndarray:
        offset, size, checksum = self._blocks[block_number].tolist()
        packed = self._file.read_at(size, offset)
        if zlib.crc32(packed) != checksum:
            raise ValueError(f"Block {block_number} of a file of token ids is damaged.")
        count = min(self._block_ids, self.offsets[-1] - block_number * self._block_ids)
        return unpack_bits(packed, self.bits, count)
