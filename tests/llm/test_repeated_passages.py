"""Test suffix arrays against plain sorting, and passage deduplication against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    replace_random_words,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import plans
from tillhouse.llm.repeated_passages import remove_repeats, deduplicate_passages
from tillhouse.llm.suffix_array import lcp_array, suffix_array


def reference_removal(rows, window: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes, computed by brute force."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + window]] < doc_id:
                mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (doc_id, spans, bytes(b for b, removed in zip(data, mask) if not removed))
        )
    return results


def run_removal(docs_df, **options) -> list[tuple]:
    rows = remove_repeats(docs_df, **options).collect()
    return sort_rows(
        (row.doc_id, [*map(tuple, row.removed)], b"".join(row.kept)) for row in rows
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 20]), min_size=1
    ),
    st.sampled_from([1, 8, 13, 50]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    assert sorted(order) == list(range(len(data)))
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(text, order, depth).tolist() == [0, *lcp_lengths]


def test_dedup_plan_matches_reference(spark, medium_data):
    expected = []
    for doc_id, spans, remaining in reference_removal(
        read_sample_rows(medium_data), 50
    ):
        removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + removed_bytes, removed_bytes, len(spans), digest)
        )
    assert sort_rows(plans.suffix_array_dedup(spark, medium_data)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "hot_copies", [100_000, 3], ids=["whole_fragments", "hot_anchors"]
)
def test_edge_cases_and_frequent_passages_match_reference(spark, hot_copies):
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=50))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{passage}>"),
        (2, passage),
        (3, f"[{passage[:49]}]"),
        # One window split across two adjacent documents.
        (4, passage[:25]),
        (5, passage[25:]),
        (6, "a" * 70),
        (9500, "ab " * 40 + "\0" * 60),
        (9501, "\0" * 51 + EDGE_CASE_ROWS[-1][1][:200]),
        (9502, EDGE_CASE_ROWS[7][1]),
        *(
            (
                n,
                f"{random_text(n % 7, n)} {random_text(12, 0)} {random_text(n % 5, n % 3)}",
            )
            for n in range(100, 400)
        ),
        *((n, replace_random_words(random_text(80, 1), 3, n)) for n in range(400, 440)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "variant", "spans", "removed", "kept"
    )
    actual = run_removal(docs_df, shard_bytes=4096, hot_copies=hot_copies)
    assert actual == sort_rows(reference_removal(rows, 50))


def test_short_windows_over_binary_alphabet_match_reference(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(120)]
    actual = run_removal(
        make_documents_df(spark, rows), min_bytes=13, shard_bytes=2048, hot_copies=50
    )
    assert actual == sort_rows(reference_removal(rows, 13))


def test_texts_with_same_id_stay_separate_on_hash_collision(spark):
    texts_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, text_a, text_b = by_hash_df.filter("a < b").orderBy("a").first()
    rows = [(1, text_a), (2, text_a), (2, text_b)]
    assert run_removal(make_documents_df(spark, rows)) == sort_rows(
        reference_removal(rows, 50)
    )


def test_deduplication_preserves_valid_utf8_and_all_columns(spark):
    # In UTF-8, "é" and "è" share their first byte, and "ä" and "Ĥ" share their last.
    passage = random_text(20, 4)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"xĤ{passage}èy"),
        (3, None),
        (4, passage),
        (5, ""),
    ]
    deduplicated_df = deduplicate_passages(
        with_conflicting_columns(make_documents_df(spark, rows), "a.`b", "spans")
    )
    expected = [rows[0], (2, "xy"), (3, None), (4, ""), (5, "")]
    assert sort_rows(deduplicated_df) == sort_rows(
        (*row, "clash", "clash") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_removal(make_documents_df(spark, [])) == []
