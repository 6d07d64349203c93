"""Tests that sequence packing matches a best-fit decreasing reference and preserves all tokens."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import packing, plans
from tillhouse.llm.vocabulary import TOKEN_LIST_TYPE, WordCache, resolve_tokenizer_path
from tillhouse.llm.words import split_words


def reference_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def reference_sequence_lengths(piece_lengths, capacity: int) -> list[int]:
    sequence_lengths = []
    for length in piece_lengths:
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length), asserting contiguity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(max_examples=200)
@given(st.sampled_from([1, 7, 8, 64]), st.data())
def test_segment_tree_selects_best_fit_sequence(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    sequences = packing.OpenSequences(capacity)
    placements = [(*sequences.place(length), length) for length in lengths]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, capacity
    )


def test_plan_matches_best_fit_decreasing(spark, medium_data):
    expected = reference_pieces(
        read_sample_rows(medium_data), plans.PACKING_TOKENIZER, 2048
    )
    packed_rows = plans.best_fit_packing(spark, medium_data).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lengths = sorted((piece[3] for piece in expected), reverse=True)
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(lengths, 2048)


@pytest.mark.parametrize("name", [plans.PACKING_TOKENIZER, plans.BYTE_TOKENIZER])
def test_sharded_packing_preserves_tokens_for_edge_case_rows(spark, name):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "piece", "length", "ids"
    )
    pieces_df = with_conflicting_columns(
        packing.tokenize_and_split(docs, resolve_tokenizer_path(name), 128), "offset"
    )
    packed_rows = packing.pack(pieces_df, 128, shards=3).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        reference_pieces(EDGE_CASE_ROWS, name, 128)
    )
    assert (
        max(
            get_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in packed_rows
            )
        )
        == 128
    )


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = resolve_tokenizer_path(plans.PACKING_TOKENIZER)
    assert (
        packing.pack_documents(make_documents_df(spark, []), tokenizer_path).collect()
        == []
    )


def test_cache_eviction_does_not_change_token_ids():
    cache = WordCache(
        lambda words: pa.array([[*w.encode()] for w in words], TOKEN_LIST_TYPE), 2000
    )
    for seed in range(5):
        texts = [random_text(200, seed), "", random_text(3, seed)]
        expected = [[*text.replace(" ", "").encode()] for text in texts]
        assert cache.encode(split_words(pa.array(texts))).to_pylist() == expected
