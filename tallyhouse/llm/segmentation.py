"""Sample distinct SentencePiece segmentations without replacement using Gumbel top-k.

Adding Gumbel noise to the log probability of every path through a text's lattice and taking the
top k is equivalent to sampling k paths without replacement. A perturbed A* search finds them
without enumerating all paths, because the maximum perturbed score over paths with a given prefix
is itself Gumbel distributed, located at their exact total log probability (Maddison, Tarlow and
Minka, "A* Sampling", 2014; Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them",
2019).
"""

import heapq
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    splitmix64,
    slice_batches,
)
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.lattice import Lattice, Vocabulary

# Upper bound on the range of Gumbel noise from 53 random bits. Noise cannot close a larger gap.
_NOISE_SPAN = 41.0

_SAMPLES_SCHEMA = (
    "doc_id bigint, sample int, n_pieces bigint, log_prob double, perturbed double, "
    "log_inclusion double, round_trip boolean, ids array<int>"
)


class _Branch(NamedTuple):
    """The paths that match sample `parent` up to `step`, then use an edge not in `taken`."""

    priority: float  # negated maximum perturbed score in the branch
    parent: int
    step: int
    taken: tuple[int, ...]


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each text, returning one row per sample.

    `sample` is the zero-based rank by descending `perturbed` score, and `log_prob` is the path's
    natural log probability; a smaller `alpha` flattens the distribution. `log_inclusion` is the log
    inclusion probability: weighting by `exp(log_prob - log_inclusion)` gives unbiased estimates of
    sums over all segmentations. `round_trip` is true if `ids` decodes back to the text.

    The noise depends only on `seed` and `doc_id`, so samples are deterministic across retries,
    partitionings and duplicate rows; null ids share one seed. A text with fewer segmentations
    returns all of them, with `log_inclusion` 0. A null or empty text returns one row with empty
    `ids`, and an empty input returns no rows. No shuffle is required.
    """
    model_bytes = Path(model_path).read_bytes()
    get_vocabulary = cache_per_worker(
        docs.sparkSession, lambda: Vocabulary(model_bytes)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _sample_slice(batch, get_vocabulary(), samples, alpha)

    row_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")).alias("seed")
    return select_texts(docs, row_seed).mapInArrow(sample_partition, _SAMPLES_SCHEMA)


def decode_segmentations(segmentations: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id`, `sample` and `text`.

    Null ids decode to an empty string. Control ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes become replacement characters.
    """
    model_bytes = Path(model_path).read_bytes()
    get_vocabulary = cache_per_worker(
        segmentations.sparkSession, lambda: Vocabulary(model_bytes)
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        vocabulary = get_vocabulary()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(vocabulary.lengths))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        decoded = vocabulary.decode(ids[in_vocab], offsets)
        without_prefix = pc.binary_replace_slice(decoded, 0, len(vocabulary.prefix), "")
        return pc.if_else(
            pc.starts_with(decoded, vocabulary.prefix), without_prefix, decoded
        )

    text = F.make_valid_utf8(decode_ids("ids").cast("string"))
    return segmentations.select("doc_id", "sample", text.alias("text"))


def _sample_slice(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    normalized = vocabulary.spelled(batch["text"])
    lattice = Lattice(vocabulary, normalized, alpha)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    draws = [lattice.draw(splitmix64(seeds + np.uint64(i))) for i in range(samples)]
    searches = [
        _AStarSearch(lattice, start, np.random.default_rng(seed), completions)
        for start, seed, *completions in zip(
            lattice.text_offsets, seeds.tolist(), *draws
        )
    ]
    paths = [path for search in searches for path in search.paths]
    sample_offsets = lengths_to_offsets([len(search.paths) for search in searches])
    row_indices = offsets_to_segment_ids(sample_offsets)
    offsets = lengths_to_offsets(list(map(len, paths)))
    ids = lattice.piece.take(np.concatenate(paths))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": (
                np.arange(len(row_indices)) - sample_offsets[row_indices]
            ).astype(np.int32),
            "n_pieces": np.diff(offsets),
            "log_prob": np.concatenate([search.log_probs for search in searches]),
            "perturbed": np.concatenate([search.perturbed for search in searches]),
            "log_inclusion": np.concatenate(
                [search.log_inclusions() for search in searches]
            ),
            "round_trip": pc.equal(
                vocabulary.decode(ids, offsets), normalized.take(row_indices)
            ),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        }
    )


class _AStarSearch:
    """Perturbed A* search over one text's lattice, drawing one sample per completion.

    The best path in a branch inherits the branch's score and is distributed like any path in it.
    A popped branch can therefore be extended to a full path immediately, using a presampled
    completion. The alternatives along that path are pushed onto the priority queue with scores
    below the path's own.
    """

    def __init__(
        self, lattice: Lattice, start: int, rng: np.random.Generator, completions: list
    ):
        self._lattice = lattice
        self._start = start
        self._random = rng
        self._agenda: list[_Branch] = []
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []
        self.perturbed: list[float] = []

        root = _Branch(-rng.gumbel(), 0, 0, ())
        self._expand(root, completions[0][0], len(completions))
        for i, completion in enumerate(completions[1:], 1):
            if not self._agenda:
                break
            branch = heapq.heappop(self._agenda)
            self._expand(
                branch, self._follow(branch, *completion), len(completions) - i
            )

    def log_inclusions(self) -> list[float]:
        """Return each sample's log probability of outscoring the best unsampled path."""
        threshold = -self._agenda[0].priority if self._agenda else -math.inf
        margins = (
            min(log_prob - threshold, _NOISE_SPAN) for log_prob in self.log_probs
        )
        return [
            x if x < -_NOISE_SPAN else math.log(-math.expm1(-math.exp(x)))
            for x in margins
        ]

    def _follow(
        self, branch: _Branch, edges: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Sample a path in the branch: diverge, finish the word, then append the completion."""
        lattice = self._lattice
        parent = self.paths[branch.parent]
        node = lattice.source[parent[branch.step]]
        excluded = branch.taken
        new_edges = []
        while node != lattice.END:
            candidates = self._options(node, excluded)
            scores = lattice.log_prob[candidates] + self._random.gumbel(
                size=len(candidates)
            )
            new_edges.append(candidates[scores.argmax()])
            node, excluded = lattice.target[new_edges[-1]], ()
        prefix = np.concatenate([parent[: branch.step], new_edges], dtype=edges.dtype)
        suffix_start = positions.searchsorted(
            self._start + lattice.lengths_of(prefix).sum()
        )
        return np.concatenate([prefix, edges[suffix_start:]])

    def _expand(self, branch: _Branch, path: np.ndarray, top_k: int) -> None:
        """Record the branch's best path and enqueue the `top_k` best branches diverging from it."""
        edge_log_probs = self._lattice.log_prob.take(path)
        self.paths.append(path)
        self.log_probs.append(float(edge_log_probs.sum()))
        self.perturbed.append(-branch.priority)
        if not len(path):
            return

        first = branch.step
        taken = (*branch.taken, int(path[first]))
        alt_log_probs = self._lattice.log_prob[
            self._options(self._lattice.source[path[first]], taken)
        ]
        prefix_log_probs = edge_log_probs.cumsum() - edge_log_probs
        forks = first + 1 + np.flatnonzero(edge_log_probs[first + 1 :] < 0)

        def branch_log_masses(steps: np.ndarray) -> np.ndarray:
            return prefix_log_probs[steps] + np.log(-np.expm1(edge_log_probs[steps]))

        if len(forks) > top_k:
            forks = forks[
                prefix_log_probs[forks]
                > branch_log_masses(forks[:top_k]).min() - _NOISE_SPAN
            ]
        log_masses = branch_log_masses(forks)
        if len(alt_log_probs):
            forks = np.concatenate([forks, [first]])
            log_masses = np.concatenate(
                [
                    log_masses,
                    [prefix_log_probs[first] + np.logaddexp.reduce(alt_log_probs)],
                ]
            )
        scores = log_masses + self._random.gumbel(size=len(log_masses))
        for fork_index in scores.argsort()[-top_k:]:
            step = int(forks[fork_index])
            # Truncate the Gumbel so the score stays below that of the path just sampled.
            priority = float(np.logaddexp(branch.priority, -scores[fork_index]))
            excluded = taken if step == first else (int(path[step]),)
            heapq.heappush(
                self._agenda, _Branch(priority, len(self.paths) - 1, step, excluded)
            )

    def _options(self, node: int, excluded: tuple[int, ...]) -> list[int]:
        edges = range(*self._lattice.first_edge[node : node + 2].tolist())
        return [edge for edge in edges if edge not in excluded]
