"""Test quality rules against a plain Python reference and the sample labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, selection
from tallyhouse.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from tallyhouse.llm.queries import document_quality
from tallyhouse.storage.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    get_query_plan,
    generate_prose,
    sample_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, sample_dir, create_df


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices("ab#\n", k=length)) for length in range(70)
    ]
    rows = [*edge_case_rows(), *enumerate(repetitive_texts, 100)]
    result_df = evaluate_quality(create_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(300_000)))
    assert (
        evaluate_quality(create_documents_df(spark, [(1, text)])).first().n_repeat_words
        == 0
    )


def test_jensen_shannon_distance_matches_definition(spark):
    reference = [0.5, 0.3, 0.2, 0.0]
    histograms = [[0.5, 0.3, 0.2, 0], [0, 0, 0, 1], [0.1, 0, 0.6, 0.3]]
    rows = [([(i, p) for i, p in enumerate(probs) if p],) for probs in histograms]
    input_df = create_df(
        spark, "histogram array<struct<bin: int, share: double>>", rows
    )

    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    def reference_distance(probs):
        mixture = [(p + q) / 2 for p, q in zip(probs, reference)]
        return math.sqrt(entropy(mixture) - (entropy(probs) + entropy(reference)) / 2)

    results = input_df.select(
        jensen_shannon_distance(F.col("histogram"), F.lit(reference))
    ).collect()
    assert [row[0] for row in results] == pytest.approx(
        list(map(reference_distance, histograms)), abs=1e-7
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_drops_only_low_quality_documents_regardless_of_language_label_or_id(
    cluster_like, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", broadcast_ids)
    clean_rows = [
        (n, generate_prose(n, 60 + 9 * n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    clean_rows += [
        (40, generate_prose(40, 400, "de"), "en"),
        (41, generate_prose(41, 400), None),
    ]
    clean_rows += [
        (42, f"{generate_prose(42, 900)} {generate_prose(43, 900, 'de')}", "en")
    ]
    clean_rows += [(None, generate_prose(52, 400), "en"), clean_rows[0]]
    words = split_words(generate_prose(50, 400))
    low_quality_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 4),
        " ".join(map(str, range(400))),
        generate_prose(51, 49),
    ]
    rows = [
        *clean_rows,
        *((doc_id, text, "en") for doc_id, text in enumerate(low_quality_texts, 100)),
    ]
    rows += [
        (None, low_quality_texts[0], "en"),
        (None, None, None),
        (1, low_quality_texts[1], "de"),
    ]
    docs_df = create_documents_df(cluster_like, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), clean_rows)
    reference_langs = dict(
        collect_rows(evaluate_quality(docs_df).select("doc_id", "reference_lang"))
    )
    assert (reference_langs[40], reference_langs[41], reference_langs[104]) == (
        "de",
        "en",
        None,
    )


def test_falls_back_to_base_rules_without_reference_distribution(spark):
    result_df = evaluate_quality(
        create_documents_df(
            spark, [(1, generate_prose(1, 60).upper(), "en"), (2, None, "en")]
        )
    )
    assert_same_rows(
        result_df.select("kept", "class_distance"), [(True, None), (False, None)]
    )
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0


def test_document_quality_matches_sample_labels(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("sf0.01", "labels")}
    results = document_quality(spark, sample_dir("sf0.01")).collect()
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in sample_rows("sf0.01")
    ]
    assert_same_rows([row[:7] for row in results], expected)
    eval_rows = [row for row in results if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept != labels[row.doc_id] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )


def test_query_plan_has_no_python_udfs_or_exchanges(spark, capsys, monkeypatch):
    monkeypatch.setattr(
        quality, "materialize", lambda df: df.explain() or materialize(df)
    )
    plan = get_query_plan(document_quality(spark, sample_dir("sf0.001")), capsys)
    assert "regexp_extract_all" in plan and not re.search(
        "Python|Arrow|Pandas|Exchange", plan
    )
