"""Tests that the LSH forest finds the same near-duplicate clusters as an all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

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
from tillhouse.llm.components import connected_components
from tillhouse.llm.lsh_forest import Forest
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.prefix_filter import build_candidate_regions
from tillhouse.llm.words import build_shingle_sets
from tillhouse.sources.literals import create_literal_df


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_groups(rows, shingle_size: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, set(map(hash, shingles(text, shingle_size)))) for doc_id, text in rows
    ]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [s for s in shingle_sets if s[0] is not None], 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            low, high = sorted([component[left_id], component[right_id]])
            if low < high:
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return [
        (key, len(hashes), component[key], component[key] == key)
        for key, hashes in shingle_sets
    ]


def test_plan_matches_all_pairs_comparison(spark, medium_data):
    expected = reference_groups(read_sample_rows(medium_data), 4)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert sort_rows(plans.minhash_near_dedup(spark, medium_data)) == sort_rows(
        expected
    )


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = [f"w{index}" for index in range(400)]
    rows = [
        *EDGE_CASE_ROWS,
        # Exactly at the similarity threshold, and one shingle below it.
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
        # Transitive chain: each document is a near-duplicate of its neighbours only.
        *(
            (40 - step, " ".join(words[200 + 8 * step : 300 + 8 * step]))
            for step in range(10)
        ),
        (50, "Two  WORDS"),
        (51, "two\nwords"),
        (52, "two words more"),
        (53, "É"),
        (54, "é"),
        (55, EDGE_CASE_ROWS[7][1]),
        (56, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "digest", "region", "root", "kept", "n_shingles"
    )
    assert sort_rows(find_near_duplicates(docs).drop("digest")) == sort_rows(
        reference_groups(rows, 5)
    )


@pytest.mark.parametrize(
    ("forest", "most_edits"),
    [
        (Forest(), 9),
        (Forest(region_documents=8), 9),
        (Forest(region_documents=16, region_shingles=1500, task_documents=40), 1),
        (Forest(region_documents=16, region_shingles=1500, task_documents=40), 9),
    ],
    ids=["whole_roots", "deep_regions", "roots_over_tasks", "strays_over_tasks"],
)
def test_handles_large_duplicate_clusters(spark, forest, most_edits):
    original = random_text(150, 1)
    rows = [
        (doc_id, replace_random_words(original, 1 + doc_id % most_edits, doc_id))
        for doc_id in range(300)
    ]
    rows += [(doc_id, original) for doc_id in range(300, 600)]
    rows += [
        (doc_id, f"{random_text(40, 2)} {random_text(20, doc_id)}")
        for doc_id in range(600, 700)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), forest=forest)
    assert sort_rows(result_df.drop("digest")) == sort_rows(reference_groups(rows, 5))


def test_exact_pass_recovers_pairs_missed_by_lsh(spark):
    # Documents share a template with two word options at some positions. All are similar, but each
    # has only a few near-duplicates, which short signatures and tiny regions cannot isolate.
    words = random_text(200, 5).split()
    rng = random.Random(5)
    choices = [
        ["x", "y"] if index % 9 == 6 else [word] for index, word in enumerate(words)
    ]
    rows = [(doc_id, " ".join(map(rng.choice, choices))) for doc_id in range(300)]
    expected = reference_groups(rows, 5)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 200
    forest = Forest(trees=12, min_depth=1, region_documents=8)
    result_df = find_near_duplicates(make_documents_df(spark, rows), forest=forest)
    assert sort_rows(result_df.drop("digest")) == sort_rows(expected)


def collect_candidate_regions(
    spark, shingle_sets: list[tuple[int, int, list[int]]], forest: Forest
) -> list[set[int]]:
    shingles_df = create_literal_df(
        spark, shingle_sets, "doc_id long, component long, shingles array<long>"
    )
    regions = defaultdict(set)
    for region, doc_id in build_candidate_regions(
        shingles_df, Fraction(4, 5), forest
    ).collect():
        regions[region].add(doc_id)
    return list(regions.values())


def test_similar_sets_in_different_components_share_candidate_region(spark):
    rng = random.Random(2)
    shingle_sets = [
        (n, n % 40, rng.sample(range(14), rng.randint(1, 12))) for n in range(200)
    ]
    regions = collect_candidate_regions(
        spark, shingle_sets, Forest(region_documents=16)
    )
    similar_pairs = [
        {left_id, right_id}
        for (left_id, left_component, left), (
            right_id,
            right_component,
            right,
        ) in combinations(shingle_sets, 2)
        if left_component != right_component
        and 5 * len({*left} & {*right}) >= 4 * len({*left, *right})
    ]
    assert len(similar_pairs) > 50
    assert all(any(pair <= region for region in regions) for pair in similar_pairs)


def test_candidate_regions_prune_boilerplate_and_same_component_pairs(spark):
    passage = list(range(100))
    duplicate_rows = [(n, 0, [*passage, -n - 1]) for n in range(400)]
    boilerplate_rows = [
        (n, n, [*passage, *range(100 * n, 100 * n + 30)]) for n in range(400, 800)
    ]
    regions = collect_candidate_regions(
        spark,
        [*duplicate_rows, *boilerplate_rows, (900, 900, passage)],
        Forest(region_documents=40),
    )
    assert sorted(n for region in regions for n in region - {900}) == list(range(400))
    assert all(900 in region and len(region) <= 40 for region in regions)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = random_text(200, 3)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 0)),
        (4, text),
        (5, None),
        (None, text),
        (6, "alone"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0], rows[1]]), "kept", "digest", "rows"
    )
    expected = [
        (*row, "clash", "clash", "clash") for row in rows if row[0] not in (3, 4)
    ]
    assert sort_rows(drop_near_duplicates(docs)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for seed in range(200)
        for text in (random_text(104, seed), random_text(84, seed))
    ]
    roots, signatures = Forest().sign(build_shingle_sets(pa.array(texts), 5))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert (roots[::2] == roots[1::2]).mean() == pytest.approx(0.8**4, abs=0.02)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(1, 65), 64)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    expected = [(node, 1) for node in range(2, 65)] + [
        (n, 100) for n in [*range(101, 400), 900]
    ]
    assert sort_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    ) == sort_rows(expected)
