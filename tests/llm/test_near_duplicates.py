"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, selection
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import assert_same_rows, sample_dir, create_df


def get_shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left
        and None not in (a, b)
        and 175 * len(left & right) >= 75 * (len(left) + len(right))
    )
    roots = find_component_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def generate_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash()
    texts = [
        generate_numbered_words(f"t{pair}-", start, start + 74)
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01) and agreement.std() < 0.035
    buckets = minhash.buckets(signatures)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.75**5, abs=0.015)


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    star_edges = [(300, leaf) for leaf in range(100, 160)]
    edges = [*pairwise(chain), *star_edges, *pairwise([401, 402, 400, 401])]
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges * 2, (500, 500), (None, 501)]
    )
    roots = find_component_roots(np.unique(edges).tolist(), edges)
    assert_same_rows(
        connected_components(edges_df),
        [pair for pair in roots.items() if len(set(pair)) > 1],
    )


def test_edge_case_rows_chains_and_borderline_pairs_match_brute_force(spark):
    texts = [
        *("Two Words", "two\twords", "words two", "É", "é", "", " "),
        *(
            generate_numbered_words("exactly", 0, 34),
            generate_numbered_words("exactly", 0, 44),
        ),
        *(
            generate_numbered_words("under", 0, 300),
            generate_numbered_words("under", 0, 399),
        ),
        *(
            generate_numbered_words("chain", start, start + 100)
            for start in (30, 0, 50, 10, 40, 20)
        ),
        *[generate_prose(7, 70)] * 20,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (None, generate_prose(7, 70)),
        (200, "ONE"),
        (201, "two"),
    ]
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        reference_duplicate_groups(rows),
    )


def test_finds_duplicate_pairs_that_do_not_match_bucket_hub(cluster_like):
    rng = random.Random(3)
    passage = generate_numbered_words("shared", 0, 200)
    rows = [(0, generate_numbered_words("shared", 0, 150))]
    for group in range(1, 25):
        suffix_length = rng.randint(15, 90)
        rows += [
            (
                10 * group + member,
                f"{passage} {generate_numbered_words(f'f{group}-', 0, suffix_length + 20 * member)}",
            )
            for member in range(rng.randint(1, 3))
        ]
    # With one hash per band, nearly all documents collide in LSH buckets whose hub document
    # is not a near-duplicate of any of them.
    actual_df = group_near_duplicates(
        create_documents_df(cluster_like, rows), minhash=MinHash(bands=12, rows=1)
    )
    assert_same_rows(actual_df, reference_duplicate_groups(rows))


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    passage = generate_numbered_words("shared", 0, 100)
    size = 600
    pair_counts = []
    texts = [
        f"{generate_numbered_words('copied', 0, 100)} edit{i}" for i in range(size)
    ]
    texts += [
        f"{passage} {generate_numbered_words(f'own{i}-', 0, 22)}" for i in range(size)
    ]
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    actual_df = group_near_duplicates(
        create_documents_df(spark, list(enumerate(texts)))
    )
    expected = [(i, i if i >= size else 0) for i in range(2 * size)]
    assert_same_rows(actual_df.select("doc_id", "component_id"), expected)
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_keeps_one_document_per_group(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", broadcast_ids)
    rows = [
        (2, "a copy"),
        (1, "A copy"),
        (1, "A copy"),
        (3, None),
        (4, None),
        (None, "a copy"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_sample_dataset_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("sf0.001")]
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir("sf0.001")),
        reference_duplicate_groups(rows),
    )
