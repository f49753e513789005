"""End-to-end pipeline test on a synthetic corpus with injected cases, including fake insults."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.sources.dataset import table_path
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, generate_prose
from tests.support import arrow_table, assert_same_rows

CLEAN_DOCS = [(doc_id, generate_prose(doc_id, 120)) for doc_id in range(40)] + [
    (40, generate_prose(40, 20_000))
]
DOC_WITHOUT_ID = (None, generate_prose(203, 120))
TOXIC_DOCS = [
    (doc_id, f"{generate_prose(doc_id, 120)} snork snork snork")
    for doc_id in range(100, 125)
]
INJECTED_DOCS = [
    *TOXIC_DOCS,
    (200, " | ".join(generate_prose(200, 120).split())),
    (201, CLEAN_DOCS[0][1]),
    (202, CLEAN_DOCS[1][1] + " and more"),
    CLEAN_DOCS[2],
    DOC_WITHOUT_ID,
    *enumerate(EDGE_CASE_TEXTS, 300),
]


@pytest.mark.parametrize(
    "rows, kept",
    [(CLEAN_DOCS + INJECTED_DOCS, [*CLEAN_DOCS, DOC_WITHOUT_ID]), ([], [])],
    ids=["mixed", "empty"],
)
def test_packs_only_clean_deduplicated_documents(spark, tmp_path, rows, kept):
    extra_columns_ddl = ", ".join(
        f"{name} string" for name in ["lang", *CLASHING_COLUMNS]
    )
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows[:61]]
    tables = {
        "documents": arrow_table(
            f"doc_id bigint, text string, {extra_columns_ddl}",
            [(*row, None, *CLASHING_COLUMNS) for row in rows],
        ),
        "labels": arrow_table("doc_id bigint, toxic int", labels),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(tmp_path), name))

    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    doc_totals = chunks_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in doc_totals
    )
    assert_same_rows([row[:1] for row in doc_totals], [row[:1] for row in kept])
