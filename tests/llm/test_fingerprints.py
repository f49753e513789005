"""Tests for multiset fingerprints: agreement with a reference implementation, and invariants."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.fingerprints import (
    LANES,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprints,
)
from tallyhouse.llm.queries import read_corpus
from tests.llm.corpus import create_documents_df, edge_case_rows, get_query_plan
from tests.support import assert_same_rows, collect_rows, sample_dir, create_df


def reference_fingerprint(text):
    lines = [line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")]
    digests = [hashlib.sha256(line.encode()).digest() for line in lines if line]

    def hash_for_lane(lane, digest):
        unsigned = xxh64_intdigest(
            digest, xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        )
        return (unsigned - (unsigned >> 63 << 64)) % 255 - 127

    lane_sums = (
        sum(hash_for_lane(lane, digest) for digest in digests) for lane in range(LANES)
    )
    return len(digests), "".join(f"{total % 2**32:08x}" for total in lane_sums)


def test_edge_case_rows_match_reference(spark):
    expected = [
        (doc_id, *reference_fingerprint(text)) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        fingerprint_documents(create_documents_df(spark, edge_case_rows())), expected
    )
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0


def test_fingerprint_depends_on_line_content_and_count_but_not_order(spark):
    texts = ["a\nb\nb", "b\r\n\n a\nb", "a\nb", "a\na\nb", "a b b", ""]
    texts += ["a\n" * 2**16, "b\n" * 2**16]
    actual = sorted(
        fingerprint_documents(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect()
    )
    assert actual[0].fingerprint == actual[1].fingerprint
    assert len({row.fingerprint for row in actual}) == len(texts) - 1


def test_incremental_update_matches_full_recompute(spark):
    before = [(1, "a\nb\nc"), (2, "x"), (3, None), (4, "untouched"), (None, "no id")]
    after = [(1, "a\nc\nd\ne\ne"), (2, ""), (3, "new"), *before[3:]]
    edits = [
        (1, "d", "b"),
        *[(1, "e", None)] * 2,
        (2, "", "x"),
        (3, "new", ""),
        (None, "y", ""),
    ]
    updated_df = update_fingerprints(
        fingerprint_documents(create_documents_df(spark, before)),
        create_df(
            spark,
            "doc_id bigint, inserted string, deleted string",
            [*edits, (9, "z", "")],
        ),
    )
    assert_same_rows(
        updated_df, [(doc_id, *reference_fingerprint(text)) for doc_id, text in after]
    )


def test_similarity_estimates_paragraph_overlap(spark):
    def build_text(trial, start):
        return "\n".join(f"{trial} {number}" for number in range(start, start + 20))

    rows = [
        (offset, build_text(n, 0), build_text(n, offset))
        for offset in (0, 5, 10, 20)
        for n in range(30)
    ]
    rows += [(-1, "", None), (-2, "", "text")]
    similarity = fingerprint_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    means_df = (
        create_df(spark, "moved int, a string, b string", rows)
        .groupBy("moved")
        .agg(F.avg(similarity))
    )
    expected = {0: 1, 5: 0.75, 10: 0.5, 20: 0.05, -1: 1, -2: 0}
    assert dict(collect_rows(means_df)) == pytest.approx(expected, abs=0.05)


def test_plan_has_no_shuffle_or_python_udf(spark, capsys):
    plan = get_query_plan(
        fingerprint_documents(read_corpus(spark, sample_dir("sf0.001"))), capsys
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
