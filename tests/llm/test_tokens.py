"""Test encoding, sequence packing and token files against full-text tokenization."""

import itertools
import json
import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_in_hilbert_order,
)
from tallyhouse.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    packed_pieces,
    stored_token_ids,
)
from tallyhouse.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from tallyhouse.llm.token_shards import ShardReader, ShardWriter, pack_bits, unpack_bits
from tallyhouse.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    collect_rows,
    sample_dir,
)

PACKING, STORAGE = map(tokenizer_file, (PACKING_TOKENIZER, STORAGE_TOKENIZER))
FRAGMENTS = [
    *"aZé à\n\t\r.,!'1Σ\x85\xa0\u2003\u3000\u0301\x1c😀",
    "'s",
    "  ",
    "<|endoftext|>",
]


@cache
def library(path):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@cache
def encoder(path):
    return Encoder(library(path).to_str())


def ids_of(path, text):
    return (*library(path).encode(text or "", add_special_tokens=False).ids, 1)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("path", [PACKING, STORAGE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    ids, offsets = encoder(path).encode(pa.array(texts))
    actual = [tuple(ids[start:stop]) for start, stop in itertools.pairwise(offsets)]
    assert actual == [ids_of(path, text) for text in texts]


@pytest.mark.parametrize("size, most_asked", [(400, 3000), (40_000, 300)])
def test_word_cache_avoids_retokenizing_and_stays_correct_when_full(
    monkeypatch, size, most_asked
):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", size)
    caching_encoder = Encoder(library(STORAGE).to_str())
    cache_misses = []
    words = [*map(str, range(2900)), *(char * n for char in "a7" for n in range(8, 30))]
    text = " ".join(words)
    tokenize = caching_encoder._ask
    monkeypatch.setattr(
        caching_encoder,
        "_ask",
        lambda uncached: cache_misses.append(uncached) or tokenize(uncached),
    )
    for _ in range(3):
        assert tuple(caching_encoder.encode(pa.array([text]))[0]) == ids_of(
            STORAGE, text
        )
    assert 0 < len(cache_misses[-1]) < min(len(cache_misses[0]), most_asked)


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported():
    config = json.loads(library(PACKING).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two.\nThree"
    ids, _ = Encoder(config_json).encode(pa.array([text]))
    assert ids[:-1].tolist() == Tokenizer.from_str(config_json).encode(text).ids


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packs_edge_case_documents_losslessly_in_hilbert_order(spark, cluster_like):
    pieces_df = pack_in_hilbert_order(
        create_documents_df(spark, edge_case_rows()), PACKING, length=100
    )
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position, reassembled = 0, []
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, 100)
        assert 0 < row.length == len(row.ids) / 4 <= 100 - row.offset
        if not row.start:
            reassembled.append([row.doc_id, b"", row.doc_tokens])
        assert len(reassembled[-1][1]) == 4 * row.start
        reassembled[-1][1] += row.ids
        position += row.length
    expected = [(doc_id, ids_of(PACKING, text)) for doc_id, text in edge_case_rows()]
    assert_same_rows(
        reassembled, [(doc_id, as_bytes(ids), len(ids)) for doc_id, ids in expected]
    )
    assert [row.curve_key for row in rows] == sorted(row.curve_key for row in rows)

    sequences = sorted(assemble_sequences(pieces_df, 100, pad_id=7).collect())
    padding = 0 if (position % 100).bit_count() == 1 else -position % 100
    expected_bytes = b"".join(row.ids for row in rows) + as_bytes([7] * padding)
    assert b"".join(row.ids for row in sequences) == expected_bytes
    reordered_df = create_documents_df(cluster_like, edge_case_rows()[::-1], 5)
    assert_same_rows(pack_in_hilbert_order(reordered_df, PACKING, length=100), rows)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_in_hilbert_order(
        create_documents_df(spark, [(1, "one two three")]), PACKING
    )
    assert assemble_sequences(pieces_df).first().ids == as_bytes(
        ids_of(PACKING, "one two three")
    )
    assert (
        assemble_sequences(
            pack_in_hilbert_order(create_documents_df(spark, []), PACKING)
        ).count()
        == 0
    )


def test_hilbert_order_clusters_similar_documents(spark):
    topics = ["ba bo bi", "ker kul kas", "zy xo qu", "ment tion ness"]
    rows = [
        (doc_id, generate_prose(doc_id, 300, syllables=topics[doc_id % 4]))
        for doc_id in range(120)
    ]
    pieces_df = pack_in_hilbert_order(create_documents_df(spark, rows), PACKING).filter(
        "start = 0"
    )
    topic_order = [
        row.doc_id % 4 for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(topic_order) == 0) > 0.8


def test_duplicate_documents_do_not_skew_packing_partitions(cluster_like):
    docs_df = create_documents_df(
        cluster_like, [(doc_id, "the same text") for doc_id in range(2000)]
    )
    assert largest_partition_fraction(pack_in_hilbert_order(docs_df, PACKING)) < 0.4


def test_packed_pieces_cover_every_sample_token_once(spark):
    ids_by_doc = {
        row["doc_id"]: ids_of(PACKING, row["text"]) for row in sample_rows("sf0.001")
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_pieces(spark, sample_dir("sf0.001")).collect()):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            as_bytes(ids_by_doc[row.doc_id][row.start :][: row.length])
        )
        doc_offsets[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert {
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    } == {2048}


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_uses_exact_width_and_round_trips(bits, values):
    ids = [value % 2**bits for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bits)
    bitstream = sum(value << i * bits for i, value in enumerate(ids))
    assert packed == bitstream.to_bytes(-(-len(ids) * bits // 8), "little")
    assert unpack_bits(packed, bits, len(ids)).tolist() == ids


def test_shard_supports_range_reads_and_detects_corruption():
    ids = np.arange(100, dtype=np.uint16) * 77 % 2**13
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=13, block_ids=11)
    writer.append(pa.array([5, None]), ids, np.array([0, 30, 100]))
    writer.finish()
    content = stream.getvalue().to_pybytes()
    shard = ShardReader(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.offsets.tolist()) == (
        [5, None],
        [0, 30, 100],
    )
    for start, stop in itertools.combinations_with_replacement(
        [0, 1, 11, 23, 99, 100], 2
    ):
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()

    # The first block is corrupted on purpose.
    corrupt_shard = ShardReader(pa.BufferReader(b"\xff" + content[1:]))
    assert corrupt_shard.ids(11, 20).tolist() == ids[11:20].tolist()
    with pytest.raises(ValueError, match="damaged"):
        corrupt_shard.ids(10, 20)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack_bits(ids, 12)


@pytest.mark.parametrize("end_id, bits", [(1, 16), (70_000, 17)])
def test_token_files_round_trip_edge_case_documents_in_order(
    spark, tmp_path, end_id, bits
):
    output_dir = str(tmp_path / "token ids")
    write_token_files(
        create_documents_df(spark, edge_case_rows()),
        output_dir,
        STORAGE,
        end_id,
        block_ids=1000,
    )
    position, expected = 0, []
    for doc_id, text in sorted(
        edge_case_rows(), key=lambda row: (row[0] is not None, row)
    ):
        ids = (*ids_of(STORAGE, text)[:-1], end_id)
        expected.append((doc_id, position, len(ids), as_bytes(ids)))
        position += len(ids)
    assert_same_rows(read_token_files(spark, output_dir), expected)
    range_df = read_token_files(spark, output_dir, expected[4][1] + 1, expected[7][1])
    assert_same_rows(range_df, expected[4:7])

    shards = collect_rows(read_manifest(spark, output_dir).select("file", "bits"))
    assert len(shards) > 1 and {width for _, width in shards} == {bits}
    total_bytes = sum(Path(output_dir, name).stat().st_size for name, _ in shards)
    assert total_bytes < 1.02 * position * bits / 8
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), output_dir, STORAGE)


def test_token_files_round_trip_empty_corpus(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), STORAGE)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_stored_token_checksums_match_reference_tokenizer(spark):
    position, expected = 0, []
    for row in sorted(sample_rows("sf0.001"), key=lambda row: row["doc_id"]):
        ids = ids_of(STORAGE, row["text"])
        expected.append((row["doc_id"], position, len(ids), zlib.crc32(as_bytes(ids))))
        position += len(ids)
    assert_same_rows(stored_token_ids(spark, sample_dir("sf0.001")), expected)
