"""Tests for language model scores and the log-bilinear network against reference calculations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_model import (
    ModelShape,
    Tokens,
    score_documents,
    train_language_model,
)
from tallyhouse.llm.log_bilinear import LogBilinear, NormalisedScorer
from tallyhouse.llm.queries import document_likelihoods
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import assert_same_rows, collect_rows, sample_dir

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
SMALL_MODEL_SHAPE = ModelShape(
    own_symbols=12, ending_symbols=5, phases=(1,), broadcast_words=40
)


def reference_base_scores(rows, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def random_network(num_symbols=7, dimensions=3):
    network = LogBilinear.from_unigram(
        np.full(num_symbols, 1 / num_symbols), dimensions, seed=0
    )
    return network.with_weights(
        np.random.default_rng(1).normal(0, 0.5, len(network.weights))
    )


def reference_network_scores(network, history):
    predicted = sum(
        network.contexts[s] @ matrix for s, matrix in zip(history, network.positions)
    )
    return network.targets @ predicted + network.biases


def test_probabilities_match_softmax_of_bilinear_scores():
    network = random_network()
    histories = np.array([[2] * 7, [5] * 7])
    weights = np.exp(reference_network_scores(network, (2, 5)))
    log_probs = NormalisedScorer(network).log_probabilities(histories, np.arange(7))
    assert np.exp(log_probs) == pytest.approx(weights / weights.sum(), rel=1e-4)


def test_noise_contrastive_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    histories, symbols, noise = (
        rng.integers(7, size=size) for size in [(2, 6), 6, (2, 4)]
    )
    log_noise = rng.normal(size=7)

    def objective(weights):
        perturbed_network = LogBilinear(weights, 7, 3)
        total = 0
        for i, (history, symbol) in enumerate(zip(histories.T, symbols)):
            logits = reference_network_scores(perturbed_network, history) - log_noise
            total -= (
                np.logaddexp(0, -logits[symbol])
                + np.logaddexp(0, logits[noise[i // 3]]).sum()
            )
        return total

    steps = 1e-5 * np.eye(len(network.weights))
    weights = network.weights
    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-5 for step in steps
    ]
    actual = network.contrast_gradient(histories, symbols, noise, log_noise)
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


@pytest.mark.parametrize("taught", [0, 12])
def test_counts_are_exact_for_edge_case_rows_and_rare_word_join(cluster_like, taught):
    rows = edge_case_rows()
    model = train_language_model(
        create_documents_df(cluster_like, rows[:taught]), SMALL_MODEL_SHAPE
    )
    assert model.rare_counts.isEmpty() == (not taught)
    actual_df = score_documents(create_documents_df(cluster_like, rows), model)
    expected = reference_base_scores(rows, [text for _, text in rows[:taught]])
    assert_same_rows(
        actual_df.where("score < 0 AND perplexity > 1").select(*BASE_COLUMNS), expected
    )
    assert score_documents(create_documents_df(cluster_like, []), model).count() == 0


def test_score_is_sum_of_normalised_word_log_probabilities(spark):
    texts = [generate_prose(seed, 100) for seed in range(10)]
    model = train_language_model(
        create_documents_df(spark, list(enumerate(texts))), SMALL_MODEL_SHAPE
    )
    counts = Counter(
        token for text in texts for token in [*split_lowercase_words(text), ""]
    )
    eval_text = f"{texts[0]} unheard"
    tokens = Tokens(pa.array([*texts, eval_text]))
    symbol_by_word = dict(
        zip(tokens.words.to_pylist(), model.lexicon.look_up(tokens)[1])
    )
    # Only the shared symbols reserve probability mass for out-of-vocabulary words.
    masses = np.repeat(
        [0, 1], [SMALL_MODEL_SHAPE.own_symbols, SMALL_MODEL_SHAPE.ending_symbols]
    )
    for word, count in counts.items():
        masses[symbol_by_word[word]] += count + 1

    history, expected = (0, 0), 0
    for word in [*split_lowercase_words(eval_text), ""]:
        weights = np.exp(reference_network_scores(model.network, history))
        symbol = symbol_by_word[word]
        conditional_prob = (counts[word] + 1) / masses[symbol]
        expected += math.log10(weights[symbol] / weights.sum() * conditional_prob)
        history = symbol, history[0]
    actual = score_documents(
        create_documents_df(spark, [(1, eval_text)]), model
    ).first()
    assert actual.score == pytest.approx(expected, rel=1e-5)


def test_network_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "one two three four five six".split()
    rows = [
        (doc_id, " ".join((cycle * 60)[rng.randrange(6) :])) for doc_id in range(900)
    ]
    model = train_language_model(create_documents_df(spark, rows))
    eval_df = create_documents_df(
        spark, [(0, " ".join(cycle * 9)), (1, " ".join(cycle[::-1] * 9))]
    )
    perplexity = dict(
        collect_rows(score_documents(eval_df, model).select("doc_id", "perplexity"))
    )
    assert perplexity[0] < 2 and perplexity[1] > 12


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("sf0.01")]
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    actual_pdf = (
        document_likelihoods(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    expected = sorted(
        reference_base_scores(
            rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
        )
    )
    assert actual_pdf[list(BASE_COLUMNS)].to_numpy() == pytest.approx(
        np.array(expected), rel=1e-10
    )
    held_out_pdf = actual_pdf[actual_pdf.held_out]
    assert (
        set(held_out_pdf.doc_id) == held_out_ids
        and (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
    )
