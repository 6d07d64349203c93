"""Tests that the quality cascade enforces every rule and runs the most cost-effective first."""

import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    read_sample_rows,
    write_input_table,
    with_conflicting_columns,
)
from tillhouse.llm import plans, quality
from tillhouse.llm.quality import RULES, Document, Rule, RuleProfile

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic low-quality texts, one designed to fail each rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(49, 1),
    "repeated_words": f"{random_text(30, 2)} " * 3,
    "repeated_lines": random_text(200, 3) + "\nmenu" * 4,
    "symbols": random_text(60, 4).replace(" ", "# "),
    "word_length": " ".join(
        random_text(6, seed).replace(" ", "") for seed in range(60)
    ),
    "few_letters": " ".join(str(number) for number in range(1000, 1060)),
    "shouting": random_text(60, 5).upper(),
    "lists": "\n".join(f"- {random_text(9, seed)}" for seed in range(9)),
    "ellipses": "\n".join(f"{random_text(9, seed)}..." for seed in range(9)),
}


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        pos + n
        for starts in trigram_starts.values()
        if len(starts) > 1
        for pos in starts
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def rejections(text: str | None) -> list[str]:
    return [rule.name for rule in RULES if rule.rejects(Document(text or ""))]


@pytest.mark.parametrize("name", [rule.name for rule in RULES])
def test_low_quality_text_fails_only_its_target_rule(name):
    assert rejections(LOW_QUALITY_TEXTS[name]) == [name]


def test_plan_matches_exhaustive_rule_evaluation(spark, small_data, tmp_path):
    rows = [
        *read_sample_rows(small_data),
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values(), 5000),
    ]
    data_dir = write_input_table(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "n_words"),
        tmp_path,
    )
    expected = [
        (doc_id, *reference_metrics(text), not rejections(text))
        for doc_id, text in rows
    ]
    assert sort_rows(plans.quality_cascade(spark, data_dir)) == sort_rows(expected)


def test_rules_match_quality_labels_excluding_short_documents(medium_data):
    texts = dict(read_sample_rows(medium_data))
    for label in pq.read_table(f"{medium_data}/labels.parquet").to_pylist():
        if "too_short" not in (failed_rules := rejections(texts[label["doc_id"]])):
            assert bool(failed_rules) != bool(label["quality"])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    profile = RuleProfile(
        seconds={"dear": 10, "cheap": 1, "echo": 2, "rare": 4},
        rejections={frozenset({"dear", "cheap", "echo"}): 50, frozenset({"dear"}): 30}
        | {frozenset({"rare"}): 2, frozenset(): 900},
    )
    rules = [Rule(name, bool) for name in profile.seconds]
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "dear",
        "rare",
        "echo",
    ]


def test_cheap_rule_short_circuits_expensive_rule(spark):
    call_count = spark.sparkContext.accumulator(0)

    def expensive_predicate(doc: Document) -> bool:
        call_count.add(1)
        return sum(range(50_000)) > 0 and len(doc.text) < 40

    rules = [
        Rule("dear", expensive_predicate),
        Rule("cheap", lambda doc: len(doc.text) < 30),
    ]
    docs = make_documents_df(spark, [(size, "x" * size) for size in range(50)])
    rejection_counts_df = (
        quality.apply_quality_rules(docs, rules).groupBy("rejected_by").count()
    )
    assert dict(rejection_counts_df.collect()) == {"cheap": 30, "dear": 10, None: 10}
    assert call_count.value == 50 + 20


def test_filter_preserves_all_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "rejected_by"
    )
    expected = [(*row, "clash") for row in EDGE_CASE_ROWS if not rejections(row[1])]
    assert sort_rows(quality.filter_by_quality(docs)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert quality.apply_quality_rules(make_documents_df(spark, [])).collect() == []
