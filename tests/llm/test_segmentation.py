"""Test sampled segmentations against exhaustive enumeration and the SentencePiece library."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.queries import SENTENCEPIECE_MODEL, sampled_segmentations
from tallyhouse.llm.segmentation import decode_segmentations, sample_segmentations
from tallyhouse.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import assert_same_rows, collect_rows, sample_dir, create_df

MODEL = tokenizer_file(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def distribution(library):
    scores = Vocabulary(Path(MODEL).read_bytes()).scores

    def enumerate_paths(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := library.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *suffix) for suffix in enumerate_paths(text[end:])
                )

    def compute_distribution(text, alpha):
        paths = enumerate_paths(f" {text}".replace(" ", "▁"))
        weights = {path: math.exp(alpha * scores[list(path)].sum()) for path in paths}
        return {
            path: weight / sum(weights.values()) for path, weight in weights.items()
        }

    return compute_distribution


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, distribution
):
    expected = distribution("the cat, at", 0.5)
    samples_df = sample_segmentations(
        create_documents_df(spark, [(1, "the cat, at")]), MODEL, len(expected) + 5
    )
    rows = sorted(samples_df.collect())
    assert len(rows) == len(expected) > 100
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert [row.perturbed for row in rows] == sorted(
        (row.perturbed for row in rows), reverse=True
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, distribution
):
    expected_probs = distribution("an ox", 0.15)
    trials = 8000
    docs_df = create_documents_df(
        spark, [(doc_id, "an ox") for doc_id in range(trials)]
    )
    rows = sample_segmentations(docs_df, MODEL, samples=3, alpha=0.15).collect()

    def compute_rank_probs(rank, remaining):
        draw_probs = {
            path: prob / sum(remaining.values()) for path, prob in remaining.items()
        }
        if not rank:
            return draw_probs
        marginal_probs = Counter()
        for drawn, prob in draw_probs.items():
            conditional_probs = compute_rank_probs(
                rank - 1, {path: p for path, p in remaining.items() if path != drawn}
            )
            marginal_probs.update(
                {path: prob * p for path, p in conditional_probs.items()}
            )
        return marginal_probs

    for rank in range(3):
        counts = Counter(tuple(row.ids) for row in rows if row.sample == rank)
        frequencies = {path: counts[path] / trials for path in expected_probs}
        assert frequencies == pytest.approx(
            dict(compute_rank_probs(rank, expected_probs)), abs=0.02
        )
    estimated_probs = defaultdict(float)
    for row in rows:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / trials
        )
    assert dict(estimated_probs) == pytest.approx(expected_probs, abs=0.02)


def test_edge_case_documents_round_trip(spark, library):
    samples_df = sample_segmentations(
        create_documents_df(spark, edge_case_rows()), MODEL
    )
    rows = samples_df.collect()
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert all(
        row.round_trip and (row.doc_id, library.decode(row.ids)) in expected
        for row in rows
    )
    assert [row.ids for row in rows if row.doc_id in (-3, -2)] == [[], []]
    assert_same_rows(
        decode_segmentations(samples_df, MODEL).filter("sample = 0").drop("sample"),
        expected,
    )
    assert sample_segmentations(create_documents_df(spark, []), MODEL).count() == 0


def test_decoding_tolerates_null_and_invalid_token_ids(spark, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), None, -5, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    rows = [(doc_id, 0, ids) for doc_id, ids in enumerate(id_lists)]
    input_df = create_df(spark, "doc_id int, sample int, ids array<int>", rows)
    decoded_df = decode_segmentations(input_df, MODEL)
    assert_same_rows(decoded_df.drop("sample"), enumerate(["", "", "hi", "\ufffd"]))


def test_samples_depend_on_doc_id_not_partitioning_or_row_order(spark):
    rows = [(doc_id, generate_prose(doc_id % 10, 60)) for doc_id in range(20)]
    baseline = collect_rows(
        sample_segmentations(create_documents_df(spark, rows, 1), MODEL)
    )
    assert_same_rows(
        sample_segmentations(create_documents_df(spark, rows[::-1], 7), MODEL), baseline
    )
    assert len({tuple(row[-1]) for row in baseline}) == 60


def test_sample_corpus_segmentations_are_distinct_and_lossless(spark, library):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("sf0.001")}
    rows = sampled_segmentations(spark, sample_dir("sf0.001")).collect()
    assert all(library.decode(row.ids) == texts[row.doc_id] for row in rows)
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows) == 3 * len(texts)
