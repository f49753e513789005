"""A single lattice of all SentencePiece segmentations for a batch of texts.

Texts are split wherever no piece can span two adjacent bytes, usually at word boundaries. The
segments are independent, so the lattice deduplicates them. Nodes are byte positions and edges are
pieces. Each edge stores its probability conditional on its source node.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_runs,
    splitmix64,
    wrap_texts,
)

# Bit width of the random numbers compared with edge probabilities during sampling.
_RANDOM_BITS = 40


class Vocabulary:
    """The pieces of a byte-fallback model, stored as a UTF-8 trie with a log weight per piece.

    Unigram model scores are log probabilities. BPE model scores are merge ranks, which track
    frequency, so they are converted to probabilities with Zipf's law. Texts are not normalised,
    so decoding is lossless.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = np.arange(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "The model has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece: processor.id_to_piece(piece).replace("▁", " ").encode()
            for piece in ids.tolist()
            if not any(check(piece) for check in special_checks)
        }
        bytes_by_id = pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy().astype(np.int32)
        self.prefix = (
            " " if processor.encode("a", out_type=str)[0].startswith("▁") else ""
        )

        scores = np.array([processor.get_score(piece) for piece in pieces])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.full(len(ids), scores.min())
        self.scores[list(pieces)] = scores
        self._index(pieces)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to bytes, keeping the model's leading space."""
        data, piece_offsets = to_byte_buffer(self.spellings.take(ids))
        return to_binary_array(data, piece_offsets[offsets])

    def spelled(self, texts: pa.Array) -> pa.Array:
        """Return the bytes to segment, adding the model's prefix to each non-empty text."""
        prefixed = pc.if_else(pc.equal(texts, ""), "", wrap_texts(texts, self.prefix))
        return prefixed.cast(pa.binary())

    def _index(self, pieces: dict[int, bytes]) -> None:
        """Build the trie. State 0 is the dead state and state 1 is the root."""
        states = {None: 0, b"": 1}
        for piece_bytes in pieces.values():
            for length in range(1, len(piece_bytes) + 1):
                states.setdefault(piece_bytes[:length], len(states))
        self.next_state = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        self.spanned = np.zeros(1 << 16, bool)
        for prefix, state in list(states.items())[2:]:
            self.next_state[states[prefix[:-1]] << 8 | prefix[-1]] = state
            if len(prefix) > 1:
                self.spanned[prefix[-2] << 8 | prefix[-1]] = True
        self.piece_of_state = np.full(len(states), -1, np.int32)
        self.piece_of_state[
            [states[piece_bytes] for piece_bytes in pieces.values()]
        ] = list(pieces)


class Lattice:
    """A segmentation lattice for subword sampling.

    A path's probability is proportional to the product of its piece probabilities, raised to
    `alpha`. The outgoing edges of node `n` are `first_edge[n]:first_edge[n + 1]`. Each has a
    `piece`, a `source`, a `log_prob` and a `target`, which is `END` at the end of a word.
    """

    END = -1

    def __init__(self, vocabulary: Vocabulary, text_bytes: pa.Array, alpha: float):
        self.vocabulary = vocabulary
        data, self.text_offsets = to_byte_buffer(text_bytes)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[:-1] &= data & 0xC0 != 0x80
        is_boundary[self.text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_offsets = to_byte_buffer(words.dictionary)

        # Order node ids by distance from the end of the word, so edges always point to lower ids.
        remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(word_bytes)
        )
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.full(len(word_bytes) + 1, self.END, np.int32)
        node_at[positions] = np.arange(len(word_bytes))
        self._word_starts = boundaries[:-1]
        self._word_nodes = node_at[word_offsets[:-1]].take(words.indices.to_numpy())
        node_at[word_offsets] = self.END

        remaining = remaining[positions]
        self._find_edges(word_bytes, positions, remaining)
        ends = positions.take(self.source) + vocabulary.lengths.take(self.piece)
        self.target = node_at.take(ends)
        self._weigh_edges(find_runs(remaining)[1], alpha)

    def draw(self, seeds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sample one path per text, returning its edges and their byte positions in the batch.

        Each choice hashes the text's seed and the position within that text, so the result is
        independent of the other texts.
        """
        words_per_text = np.diff(np.searchsorted(self._word_starts, self.text_offsets))
        salts = np.repeat(
            seeds - self.text_offsets[:-1].view(np.uint64), words_per_text
        )
        sampled_edges = np.full(self.text_offsets[-1], -1, np.int32)
        nodes, positions = self._word_nodes, self._word_starts
        while len(nodes):
            rand = splitmix64(salts + positions.view(np.uint64)) >> np.uint64(
                64 - _RANDOM_BITS
            )
            edges = self.first_edge.take(nodes)
            pending = np.flatnonzero(rand >= self._upto.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    rand.take(pending) >= self._upto.take(next_edges)
                )
            sampled_edges[positions] = edges
            active = np.flatnonzero(self.target.take(edges) != self.END)
            edges, salts = edges.take(active), salts.take(active)
            nodes = self.target.take(edges)
            positions = positions.take(active) + self.lengths_of(edges)
        positions = np.flatnonzero(sampled_edges >= 0)
        edges = sampled_edges.take(positions)
        bounds = np.searchsorted(positions, self.text_offsets).tolist()
        return [
            (edges[low:high], positions[low:high]) for low, high in pairwise(bounds)
        ]

    def lengths_of(self, edges: np.ndarray) -> np.ndarray:
        """Return the length of each edge in bytes."""
        return self.vocabulary.lengths.take(self.piece.take(edges))

    def _find_edges(
        self, word_bytes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> None:
        """Build edges by traversing the trie from all nodes at once.

        Each node's longest, most likely piece is stored first.
        """
        vocabulary = self.vocabulary
        lead_bytes = word_bytes.take(positions)
        char_lengths = np.digitize(lead_bytes, [0, 0xC0, 0xE0, 0xF0])
        needs_fallback = np.ones(len(positions), bool)
        matches = []
        nodes, states, length = (
            np.arange(len(positions)),
            np.ones(len(positions), np.intp),
            0,
        )
        while len(nodes):
            states = vocabulary.next_state.take(
                states << 8 | word_bytes.take(positions + length)
            )
            length += 1
            pieces = vocabulary.piece_of_state.take(states)
            hits = np.flatnonzero(pieces >= 0)
            sources = nodes.take(hits)
            matches.append((sources, pieces.take(hits)))
            needs_fallback[sources.compress(char_lengths.take(sources) == length)] = (
                False
            )
            active = np.flatnonzero((states > 0) & (remaining > length))
            nodes, positions, remaining = (
                nodes.take(active),
                positions.take(active),
                remaining.take(active),
            )
            states = states.take(active).astype(np.intp)
        matches.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_ids[lead_bytes[needs_fallback]],
            ),
        )

        self.first_edge = lengths_to_offsets(
            np.bincount(np.concatenate([nodes for nodes, _ in matches]))
        )
        self.source = offsets_to_segment_ids(self.first_edge)
        self.piece = np.empty(len(self.source), np.int32)
        next_slot = self.first_edge[:-1].copy()
        for sources, pieces in reversed(matches):
            slots = next_slot.take(sources)
            self.piece[slots], next_slot[sources] = pieces, slots + 1

    def _weigh_edges(self, layer_offsets: np.ndarray, alpha: float) -> None:
        """Compute edge probabilities with a backward pass over all paths to each word's end."""
        self.log_prob = (alpha * self.vocabulary.scores).take(self.piece)
        log_beta = np.zeros(len(self.first_edge))
        for low, high in pairwise(layer_offsets.tolist()):
            offsets = self.first_edge[low : high + 1]
            edges = slice(offsets[0], offsets[-1])
            self.log_prob[edges] += log_beta.take(self.target[edges])
            log_beta[low:high] = np.logaddexp.reduceat(
                self.log_prob[edges], offsets[:-1] - offsets[0]
            )
        self.log_prob -= log_beta.take(self.source)

        # Fixed-point integers keep the cumulative sums exact, and so independent of other words.
        weights = (
            (np.exp(self.log_prob) * 2.0**_RANDOM_BITS).astype(np.int64).view(np.uint64)
        )
        cumulative = np.cumsum(weights)
        self._upto = cumulative - (cumulative - weights).take(
            self.first_edge[:-1]
        ).take(self.source)
        self._upto[self.first_edge[1:] - 1] = 1 << _RANDOM_BITS
