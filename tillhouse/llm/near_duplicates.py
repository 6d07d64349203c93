"""MinHash near-duplicate detection, with LSH forest candidates verified on full shingle sets.

1. Compute all signatures in one scan, and collapse exact duplicates into one representative.
2. Group the representatives into candidate regions of bounded size using the LSH forest.
3. Shuffle only the candidates' texts to their regions. Verify all pairs on the full shingle sets
   and reduce the matches to one edge per document.
4. Merge the edges from all regions with connected components.
5. Where a split root still spans several components, use an exact prefix filter to find candidates
   that could connect them. This ensures that the region size limits never lose a match.
6. Assign exact duplicates to their representative's component.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tillhouse.llm.batches import (
    Batches,
    Columns,
    binary_array,
    repartition_and_sort,
    map_batches,
    enumerate_runs,
    run_bounds,
    iter_slices,
    text_or_empty,
    iter_groups,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.lsh_forest import Forest
from tillhouse.llm.prefix_filter import build_candidate_regions, has_multiple_components
from tillhouse.llm.stages import checkpoint_and_free_shuffles
from tillhouse.llm.words import build_shingle_sets

# Intersections are summed over blocks of this many shingles to bound the matrix's memory use.
_SHINGLES_PER_BLOCK = 2048
# Shingles are dictionary-encoded with a hash table, which is much faster if it fits in CPU cache.
_SLICE_BYTES = 512 << 10


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component), ``kept`` (whether it has that id) and ``digest`` (the SHA-256 of
    its text).

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle
    counts as a single shingle. Null or blank texts never match. Rows with a null id never match
    either; they are kept and have a null component. Rows that share an id form a single graph
    node, but each gets its own output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    signatures = checkpoint_and_free_shuffles(
        _compute_signatures(docs, shingle_words, forest)
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "roots", "signature")
    )
    unique_docs = checkpoint_and_free_shuffles(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )

    min_similarity = Fraction(threshold).limit_denominator(10**6)
    regions = checkpoint_and_free_shuffles(forest.regions(unique_docs, threshold))
    components = connected_components(
        _verify_candidates(docs, regions.filter("!cut"), shingle_words, min_similarity)
    )
    unresolved = _find_unresolved_docs(regions.filter("cut"), components)
    if not unresolved.isEmpty():
        extra_regions = build_candidate_regions(
            _with_shingle_hashes(docs, unresolved, shingle_words),
            min_similarity,
            forest,
        )
        edges = _verify_candidates(docs, extra_regions, shingle_words, min_similarity)
        components = (
            components
            if extra_regions.isEmpty()
            else connected_components(components.union(edges))
        )

    digest_components = unique_docs.join(
        components, col("doc_id") == col("node"), "left"
    ).select("digest", coalesce("root", "doc_id").alias("class_id"))
    component_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    Kept rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, shingle_words, threshold, forest)
    id_stats = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = checkpoint_and_free_shuffles(
        id_stats.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)")
    )
    unflagged_docs = docs.join(
        flagged_ids, docs["doc_id"] == flagged_ids["doc_id"], "left_anti"
    )
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unflagged_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id", _digest(text_or_empty("text"))).agg(
        first(struct("*")).alias("row")
    )
    return unflagged_docs.union(deduplicated.select("row.*"))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    def process_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_slices(batches, "text", _SLICE_BYTES):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            roots, signatures = forest.sign(shingle_sets)
            row_offsets = np.arange(chunk.num_rows + 1)
            yield (
                chunk["doc_id"],
                chunk["digest"],
                shingle_sets.sizes,
                pa.ListArray.from_arrays(row_offsets * forest.trees, roots.ravel()),
                binary_array(signatures.ravel(), row_offsets * forest.hashes),
            )

    text = text_or_empty("text")
    texts = docs.select(col("doc_id").cast("long"), text, _digest(text))
    schema = "doc_id long, digest binary, n_shingles long, roots array<long>, signature binary"
    return map_batches(texts.toDF("doc_id", "text", "digest"), process_batches, schema)


def _find_unresolved_docs(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for documents in split roots with multiple components."""
    labeled = leaves.join(components, col("doc_id") == col("node"), "left").select(
        "region", "doc_id", coalesce("root", "doc_id").alias("component")
    )
    unresolved_roots = (
        labeled.groupBy("region")
        .agg(has_multiple_components().alias("divided"))
        .filter("divided")
    )
    members = labeled.join(unresolved_roots.hint("rebalance"), "region")
    return checkpoint_and_free_shuffles(
        members.select("doc_id", "component").distinct()
    )


def _with_shingle_hashes(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``component`` and the hashes of all its ``shingles``."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_slices(batches, "text", _SLICE_BYTES):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            hashes = pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
            yield chunk["doc_id"], chunk["component"], hashes

    schema = "doc_id long, component long, shingles array<long>"
    return map_batches(_with_texts(docs, candidates), process_batches, schema)


def _with_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``candidates`` to each distinct ``text`` for their ``doc_id``."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    # Rebalance so AQE can split join partitions skewed by duplicate rows, then deduplicate.
    return texts.join(candidates.hint("rebalance"), "doc_id").distinct()


def _verify_candidates(
    docs: DataFrame, regions: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return edges from candidates to the minimum id reachable by verified matches in a region."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for members in _batch_regions(batches):
            doc_ids = members["doc_id"].to_numpy()
            shingle_sets = build_shingle_sets(
                members["text"].combine_chunks(), shingle_words
            )
            sizes = shingle_sets.sizes
            min_ids = doc_ids.copy()
            bounds = run_bounds(members["region"].to_numpy())
            for start, end in zip(bounds, bounds[1:]):
                member_sizes = sizes[start:end]
                intersection = _intersection_sizes(
                    shingle_sets.codes[
                        shingle_sets.offsets[start] : shingle_sets.offsets[end]
                    ],
                    member_sizes,
                )
                union = member_sizes[:, None] + member_sizes - intersection
                adjacency = (
                    intersection * min_similarity.denominator
                    >= union * min_similarity.numerator
                ) & (intersection > 0)
                min_ids[start:end] = _min_component_ids(adjacency, doc_ids[start:end])
            yield doc_ids[min_ids < doc_ids], min_ids[min_ids < doc_ids]

    # A document belongs to a few regions per tree, or to one per block of a prefix filter group.
    doc_regions = regions.groupBy("doc_id").agg(
        sort_array(collect_list("region")).alias("regions")
    )
    candidates = _with_texts(docs, doc_regions)
    members = candidates.select(explode("regions").alias("region"), "doc_id", "text")
    return map_batches(
        repartition_and_sort(members, "region"),
        process_batches,
        "doc_id long, smallest long",
    )


def _batch_regions(batches: Batches) -> Iterator[pa.Table]:
    """Yield tables of complete regions, batching small regions together."""
    buffer, buffered_bytes = [], 0
    for region in iter_groups(batches, "region"):
        buffer.append(region)
        buffered_bytes += region["text"].nbytes
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _intersection_sizes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    n_sets = len(sizes)
    shingle, set_index = np.divmod(
        np.sort(codes * n_sets + enumerate_runs(sizes)[0]), n_sets
    )
    doc_freq = np.diff(run_bounds(shingle))
    set_index = set_index[np.repeat(doc_freq > 1, doc_freq)]
    block, column = np.divmod(
        enumerate_runs(doc_freq[doc_freq > 1])[0], _SHINGLES_PER_BLOCK
    )
    intersections = np.zeros((n_sets, n_sets), np.int64)
    bounds = run_bounds(block)
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros((n_sets, column[end - 1] + 1), np.float32)
        incidence[set_index[start:end], column[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _min_component_ids(adjacency: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component, using breadth-first search."""
    min_ids = doc_ids.copy()
    unvisited = adjacency.any(axis=1)
    for source in np.argsort(doc_ids):
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = doc_ids[source], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
