"""Tests for language identification: profile vectors and accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language import ProfileSpace, identify_languages, learn_prototypes
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import assert_same_rows, sample_dir


def reference_profile(space, text):
    letters = "".join(
        char.lower()[0] if char.isalpha() else "\0" for char in f" {text} "
    )
    code_points = list(map(ord, re.sub("\0+", "\0", letters)))
    trigram_counts = Counter(zip(code_points, code_points[1:], code_points[2:]))
    profile = np.zeros(space.dimensions)
    for trigram, count in trigram_counts.items():
        a, b, c = 1 - 2 * np.unpackbits(
            space.letter_bits(np.array(trigram)), axis=1
        ).astype(int)
        profile += (
            (count / trigram_counts.total()) ** 0.5 * np.roll(a, 16) * np.roll(b, 8) * c
        )
    return profile


def test_bundled_trigram_profiles_match_reference():
    space = ProfileSpace(dimensions=256)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(1, 3000),
        generate_prose(2, 900, "de"),
    ]
    expected = np.array([reference_profile(space, text) for text in texts])
    assert space.bundle(pa.array(texts)) == pytest.approx(expected, abs=1e-4)
    by_parity = space.bundle(pa.array(texts), np.arange(len(texts)) % 2)
    assert by_parity[1] == pytest.approx(expected[1::2].sum(axis=0), abs=1e-4)


def test_identifies_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("sf0.01")}
    predictions = document_languages(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.margin <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_edge_case_rows_and_ties_resolve_deterministically(spark):
    training_rows = [
        (1, "abc", "y"),
        (2, "abc", "x"),
        (3, "def", None),
        (4, None, "a"),
        (5, "123", "b"),
    ]
    prototypes = learn_prototypes(create_documents_df(spark, training_rows))
    assert prototypes.languages == ("x", "y")
    assert_same_rows(
        identify_languages(
            create_documents_df(spark, edge_case_rows()), prototypes
        ).select("doc_id", "lang_pred"),
        [
            (doc_id, "x" if any(map(str.isalpha, text or "")) else "und")
            for doc_id, text in edge_case_rows()
        ],
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_prototypes = learn_prototypes(create_documents_df(spark, []))
    actual_df = identify_languages(
        create_documents_df(spark, [(1, "abc")]), empty_prototypes
    )
    assert_same_rows(actual_df, [(1, "und", 0, 0)])
    assert (
        identify_languages(create_documents_df(spark, []), empty_prototypes).count()
        == 0
    )
