"""Tests that the filtered join matches a brute-force comparison of blocks and license templates."""

import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    replace_random_words,
    random_text,
    read_sample_rows,
    write_input_table,
    with_conflicting_columns,
)
from tillhouse.llm import licenses, plans
from tillhouse.llm.license_notices import PHRASES, TEMPLATES


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text: str | None, threshold_percent: int) -> list[tuple]:
    """Return (block start, template index, label, containment) for each template match."""
    bigrams = list(pairwise(split_words(text)))
    stride = licenses.block_stride(TEMPLATES)
    template_bigrams = [set(pairwise(split_words(notice))) for _, notice in TEMPLATES]
    return [
        (start, index, TEMPLATES[index][0], overlap / len(template))
        for start in range(0, len(bigrams), stride)
        for index, template in enumerate(template_bigrams)
        if 100
        * (overlap := len(template.intersection(bigrams[start : start + 2 * stride])))
        >= threshold_percent * len(template)
    ]


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    template_matches = reference_matches(text, 80)
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    phrase_labels = {label for _, label in phrase_matches}
    first_pos, last_pos = (
        (phrase_matches[0][0], phrase_matches[-1][0])
        if phrase_matches
        else (None, None)
    )
    labels = ",".join(sorted(phrase_labels)), ",".join(
        sorted(phrase_labels | {match[2] for match in template_matches})
    )
    score = max((match[3] for match in template_matches), default=0.0)
    return doc_id, len(words), len(phrase_matches), first_pos, last_pos, *labels, score


@pytest.fixture(scope="module")
def quoting_rows() -> list:
    """Embed license notices, with word edits and line breaks, at random offsets in random text."""
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        notice = replace_random_words(
            TEMPLATES[doc_id % len(TEMPLATES)][1], rng.randint(0, 2), doc_id
        )
        prefix = random_text(rng.randint(0, 99), doc_id)
        suffix = random_text(rng.randint(0, 9), -doc_id)
        rows.append((doc_id, f"{prefix} {notice.replace(' ', chr(10), 2)} {suffix}"))
    return rows


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filtered_join_matches_brute_force(spark, quoting_rows, percent):
    matches_df = licenses.template_matches(
        make_documents_df(spark, quoting_rows), containment=percent / 100
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in quoting_rows
        for match in reference_matches(text, percent)
    ]
    assert len(expected) > 50
    assert sort_rows(matches_df.drop("variant")) == sort_rows(expected)


def test_plan_matches_reference_scan(spark, small_data, quoting_rows, tmp_path):
    rows = [
        *read_sample_rows(small_data),
        *EDGE_CASE_ROWS,
        *quoting_rows,
        (None, "CC BY cc_by; Mit\nLICENSE, submit license, ÀCC BY, apache"),
        (9010, "All rights reserved. GNU general public license"),
        (9010, "All rights reserved. GNU general public license"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "words", "labels", "variant", "score", "pos"
    )
    result_df = plans.license_scan(spark, write_input_table(docs, tmp_path))
    assert sort_rows(result_df) == sort_rows(reference_scan(*row) for row in rows)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.template_matches(make_documents_df(spark, []), [("short", "word")])
