"""Tests that the trie-based BPE codec matches the tokenizers library and round-trips text."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, plans
from tillhouse.llm.vocabulary import TOKEN_LIST_TYPE, resolve_tokenizer_path
from tillhouse.sources.literals import create_literal_df

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "a",
    "aa",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(plans.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> bpe.Codec:
    return bpe.Codec(Path(path).read_text("utf-8"))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert codec.decode(encoded) == texts


def test_encode_matches_reference_for_token_pairs_across_vocabulary(codec, library):
    texts = [
        library.decode([token_id, token_id * 7 % 50_000]) for token_id in range(50_256)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(100, 260) | st.integers(0, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], TOKEN_LIST_TYPE)) == [expected]


def test_plan_reports_token_id_and_text_digests(spark, medium_data, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := reference_token_ids(library, text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_sample_rows(medium_data)
    ]
    assert sort_rows(plans.bpe_round_trip(spark, medium_data)) == sort_rows(expected)


def test_edge_case_rows_round_trip(spark, path, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "IDS", "c0"
    )
    decoded_df = bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id", "ids", "decoded", "c0"
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "", "clash")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(decoded_df) == sort_rows(expected)


def test_decode_skips_null_and_unknown_ids(spark, path):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([None, -1, 64, 10**6],)], "ids array<int>"
    )
    assert sort_rows(bpe.decode(ids_df, path).select("decoded")) == [
        ("",),
        ("",),
        ("a",),
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.round_trip(make_documents_df(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []),
            resolve_tokenizer_path(plans.PACKING_TOKENIZER),
        )
