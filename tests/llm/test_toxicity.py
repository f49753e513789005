"""Test toxicity model probabilities and held-out accuracy. The insults are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.columns import in_fold
from tallyhouse.llm.kneser_ney import NO_PIECE, SHARED_SLOTS, ClassModels
from tallyhouse.llm.queries import document_toxicity, read_corpus
from tallyhouse.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import assert_same_rows, sample_dir, create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model to flag inflections of one word, and two other words only as a bigram."""
    suffixes = ["snorkers snorked", "go boil, go boil", "go on, boil it", ""]
    rows = [
        (doc_id, f"{generate_prose(doc_id, 80)} {suffixes[doc_id % 4]}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(200)]
    edge_case_labels = [(0, 0), (2, None), (None, 1), (999, 1), (-3, 0), (60, 0)]
    docs_df = create_documents_df(spark, [*rows, (-3, None), (None, "text")])
    return train_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def test_kneser_ney_probabilities_are_discounted_and_sum_to_one():
    ngrams = np.array([[NO_PIECE, 10], [NO_PIECE, 11], [NO_PIECE, 12], [11, 12]])
    counts = np.array([[0, 8], [10, 10], [20, 7], [1, 6]])
    shared_counts = np.zeros((SHARED_SLOTS, 2))
    shared_counts[10:14] = [*counts[:3], [70, 30]]
    models = ClassModels(
        ngrams, counts, np.array([True, False, False, True]), shared_counts
    )
    all_slots = np.arange(3 + SHARED_SLOTS)
    conditional_probs = [
        models.probabilities(np.full_like(all_slots, context), all_slots)
        for context in (0, 1, 16)
    ]
    assert np.sum(conditional_probs, axis=1) == pytest.approx(np.ones((3, 2)))

    # In the lower-order counts, the retained bigram contributes 1 instead of 6,
    # and the discriminative unigram 1 instead of 8.
    base_probs = (np.array([1, 20, 22, 100]) - 0.75) / 143 + 3 / 143 / len(all_slots)
    toxic_probs = np.array([7.25 / 50, 0, 0, 0]) + (1 - 7.25 / 50) * base_probs
    assert conditional_probs[0][[0, 1, 2, 16]] == pytest.approx(
        np.column_stack([base_probs, toxic_probs])
    )
    assert conditional_probs[1][2] == pytest.approx(
        [0.025 + 0.975 * base_probs[2], 0.525 + 0.475 * toxic_probs[2]]
    )


def test_detects_unseen_inflections_and_toxic_bigrams(spark, model):
    suffixes = ["SNORKING snorky!", "go boil; go boil", "go on, boil it", "zyxw"]
    rows = [
        (doc_id, f"{generate_prose(doc_id, 80)} {suffixes[doc_id % 4]}")
        for doc_id in range(400, 440)
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(400, 440) if doc_id % 4 >= 2],
    )


def test_edge_case_documents_score_below_threshold(spark, model):
    results = score_toxicity(
        create_documents_df(spark, edge_case_rows()), model
    ).collect()
    assert_same_rows(
        [row[:1] + row[2:3] for row in results],
        [(doc_id, 0) for doc_id, _ in edge_case_rows()],
    )
    assert all(0 <= row.score < 0.7 and row.toxic_log_likelihood < 0 for row in results)
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_score_equals_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = create_documents_df(spark, [(1, "one text"), (2, "another")])
    prior_only_model = train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert_same_rows(
        score_toxicity(docs_df, prior_only_model).select("score"), [(share,)] * 2
    )


def test_duplicated_toxic_document_does_not_make_benign_words_toxic(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 60) + " snork" * 2 * (doc_id < 30))
        for doc_id in range(90)
    ]
    rows += [(doc_id, "harmless orchard words, snork") for doc_id in range(100, 130)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int("snork" in text)) for doc_id, text in rows]
    )
    trained_model = train_toxicity(
        create_documents_df(spark, rows), labels_df, ToxicityTrainingConfig(50)
    )
    test_df = create_documents_df(
        spark, [(0, f"{generate_prose(200, 40)} harmless orchard"), (1, "you snork")]
    )
    assert_same_rows(
        score_toxicity(test_df, trained_model).select("doc_id", "predicted"),
        [(0, 0), (1, 1)],
    )


def test_bigram_counts_are_collected_in_batches_without_loss(spark, monkeypatch):
    words = [first + second for first in "abcdef" for second in "uvwxyz"]
    texts = np.random.default_rng(0).choice(words, (20, 100)).tolist()
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    )
    bigrams = {pair for text in texts for pair in zip(["", *text], [*text, ""])}
    batch_sizes, to_arrow = [], type(docs_df).toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        batch_sizes.append(len(table))
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    baseline_models = train_toxicity(docs_df, labels_df).classes
    assert max(batch_sizes) == len(words) + 1

    monkeypatch.setattr(toxicity, "_FETCHED_ROWS", 300)
    batched_models = train_toxicity(docs_df, labels_df).classes
    assert len(batched_models._pairs) == len(bigrams)
    pairs = np.indices([len(words) + 1] * 2).reshape(2, -1)
    assert np.array_equal(
        batched_models.probabilities(*pairs), baseline_models.probabilities(*pairs)
    )


def test_held_out_precision_and_recall(spark):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("sf0.1", "labels")}
    results = document_toxicity(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    assert all(row.predicted == (row.score >= 0.7) for row in results)
    eval_rows = [row for row in results if row.held_out and row.doc_id in labels]
    y_pred, y_true = np.array(
        [(row.predicted, labels[row.doc_id]) for row in eval_rows]
    ).T
    assert y_true[y_pred == 1].mean() > 0.97 and y_pred[y_true == 1].mean() > 0.9


def test_rare_ngram_weight_increases_with_document_frequency(spark):
    suffixes = ["blarg", *["frump"] * 2, *["quonk"] * 3, *[""] * 94]
    rows = [
        (doc_id, f"{generate_prose(doc_id, 60)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 20)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(create_documents_df(spark, rows), labels_df)
    test_df = create_documents_df(
        spark, list(enumerate(["zyxw", "blarg", "frump", "quonk"]))
    )
    results = sorted(score_toxicity(test_df, trained_model).collect())
    margins = [
        row.toxic_log_likelihood - row.ordinary_log_likelihood for row in results
    ]
    assert (np.diff(margins) > 1e-4).all()


def flagged_by_language(flagged_ids):
    """Return high-quality true positives by language and the false positive count for sf0.01."""
    langs = {row["doc_id"]: row["lang"] for row in sample_rows("sf0.01")}
    labels = [
        row for row in sample_rows("sf0.01", "labels") if row["doc_id"] in flagged_ids
    ]
    true_positives = Counter(
        langs[row["doc_id"]] for row in labels if row["toxic"] and row["quality"]
    )
    return true_positives, sum(not row["toxic"] for row in labels)


def test_drops_toxic_training_documents_in_every_language(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    retained_ids = {
        row.doc_id
        for row in drop_toxic(docs_df, train_toxicity(docs_df, labels_df)).collect()
    }
    dropped_ids = {row["doc_id"] for row in sample_rows("sf0.01")} - retained_ids
    assert flagged_by_language(dropped_ids) == (
        {"en": 31, "de": 5, "es": 4, "fr": 2},
        0,
    )


def test_held_out_recall_by_language_with_few_labels(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flagged_ids = set()
    for held_out in (in_fold(3, fold) for fold in range(3)):
        scored_df = score_toxicity(
            docs_df.filter(held_out),
            train_toxicity(docs_df, labels_df.filter(~held_out)),
        )
        flagged_ids |= {row.doc_id for row in scored_df.collect() if row.predicted}
    true_positives, false_positives = flagged_by_language(flagged_ids)
    # French has only two high-quality toxic documents, and neither is detected when held out.
    assert true_positives >= Counter(en=31, de=3, es=3) and false_positives <= 1
