"""A sort-based LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Tree ``t`` rotates the signature to start at index ``t * min_depth``. Sorting by the rotated
signature orders the tree's leaves so that documents with a long common prefix are adjacent. Those
that share the first ``min_depth`` values fall into one bucket, called a *root*. A small root forms
a single candidate region. A large root uses an adaptive depth: it is split where adjacent rows have
the shortest common prefix, until the regions are small enough for all-pairs comparison. Each of
these regions also gets the root's most representative documents, since edited copies may be similar
to their original but not to each other. A split can still separate a similar pair, so split roots
are flagged for an exact pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    posexplode,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    map_batches,
    mix64,
    run_bounds,
)
from tillhouse.llm.words import ShingleSets

_DOCUMENTS_PER_TYPICAL = 16


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters and candidate generation.

    Two sets with similarity ``s`` share no root with probability ``(1 - s**min_depth) ** trees``.
    With the defaults, this is about 3e-6 at a similarity of 0.8 and 2e-8 at 0.85.
    """

    trees: int = 24
    min_depth: int = 4
    # Roots that exceed either limit are split into regions at a greater prefix depth.
    region_documents: int = 1024
    region_shingles: int = 500_000
    # Roots with more documents than this are range-partitioned across tasks.
    task_documents: int = 50_000
    seed: int = 1

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.trees * self.min_depth

    def sign(self, shingle_sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's root per tree and its MinHash signature, one byte per value."""
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        shingles = shingle_sets.hashes.astype(np.uint32)
        salts = mix64(
            np.arange(1, self.hashes + 1, dtype=np.uint64) + (self.seed << 32)
        )
        multipliers = (salts | 1).astype(np.uint32)
        increments = (salts >> 32).astype(np.uint32)
        min_hashes = np.zeros((len(non_empty), self.hashes), np.uint64)
        permuted = np.empty_like(shingles)
        for i in range(self.hashes):
            np.multiply(shingles, multipliers[i], out=permuted)
            permuted += increments[i]
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        values = mix64(min_hashes + salts)
        roots = values.reshape(-1, self.trees, self.min_depth).sum(axis=2)
        return roots.view(np.int64), values.astype(np.uint8)

    def regions(self, doc_signatures: DataFrame, threshold: float) -> DataFrame:
        """Return candidate regions as rows of ``region``, ``doc_id`` and ``cut`` set to false.

        ``doc_signatures`` must have ``doc_id``, ``n_shingles``, ``roots`` and ``signature``.
        Regions found by several trees are deduplicated. Additional rows with ``cut`` set to true
        list the documents of each split root; their ``region`` is the root's hash.
        """
        leaves = doc_signatures.select(
            "doc_id", posexplode("roots").alias("tree", "root")
        )
        # Most roots hold a single document. Filter them out to avoid shuffling their signatures.
        root_sizes = (
            leaves.groupBy("root").agg(count("*").alias("size")).filter("size > 1")
        )
        signatures = doc_signatures.select("doc_id", "n_shingles", "signature")
        # Rebalance to separate the aggregation from the join, so AQE can split skewed roots.
        candidates = leaves.join(root_sizes.hint("rebalance"), "root").join(
            signatures, "doc_id"
        )

        start = col("tree") * self.min_depth + 1
        path = substring(concat("signature", "signature"), start, lit(self.hashes))
        # Order identical signatures differently in each tree.
        tiebreaker = xxhash64("root", "doc_id")
        is_large = col("size") > self.task_documents
        sorted_leaves = (
            candidates.select(
                "root", path.alias("path"), "doc_id", "n_shingles", "size"
            )
            .repartitionByRange(
                "root", when(is_large, col("path")), when(is_large, tiebreaker)
            )
            .sortWithinPartitions("root", "path", tiebreaker)
        )
        schema = "region long, doc_id long, cut boolean"
        members = map_batches(
            sorted_leaves, lambda batches: self._walk(batches, threshold), schema
        )
        return members.distinct()

    def _walk(self, batches: Batches, threshold: float) -> Iterator[Columns]:
        """Stream the sorted leaves, buffering only the last, possibly incomplete, root."""
        fields = [
            ("root", "i8"),
            ("doc_id", "i8"),
            ("n_shingles", "i8"),
            ("size", "i8"),
        ]
        pending = np.zeros(0, [*fields, ("path", "u1", (self.hashes,))])
        for batch in batches:
            leaves = np.zeros(batch.num_rows, pending.dtype)
            for name, _ in fields:
                leaves[name] = batch[name].to_numpy()
            leaves["path"] = flatten_bytes(batch["path"])[0].reshape(-1, self.hashes)
            leaves = np.concatenate([pending, leaves])
            *ready, pending = np.split(leaves, run_bounds(leaves["root"])[1:-1])
            if len(pending) > self.task_documents:
                ready, pending = [*ready, pending], pending[-1:]
            yield from self._report(ready, threshold)
        yield from self._report([pending] if len(pending) else [], threshold)

    def _report(self, roots: list[np.ndarray], threshold: float) -> Iterator[Columns]:
        """Yield output rows for the given roots, or for the parts of them in this task."""
        regions = []
        for root in roots:
            regions += (parts := self._cut(root))
            if len(parts) > 1 or len(root) < root["size"][0]:
                yield root["root"], root["doc_id"], np.ones(len(root), bool)
        region_ids, doc_ids = self._members(regions, threshold)
        yield region_ids, doc_ids, np.zeros(len(doc_ids), bool)

    def _cut(self, root: np.ndarray) -> list[np.ndarray]:
        """Split a root into regions that overlap by one document to preserve adjacent pairs."""
        regions, remaining = [], root
        while len(remaining) > 2:
            cumulative_shingles = remaining["n_shingles"][
                : self.region_documents
            ].cumsum()
            max_docs = max(2, int((cumulative_shingles <= self.region_shingles).sum()))
            if max_docs == len(remaining):
                break
            paths = remaining["path"][max_docs // 2 : max_docs + 1]
            prefix_lengths = np.logical_and.accumulate(
                paths[1:] == paths[:-1], axis=1
            ).sum(axis=1)
            split_index = max_docs // 2 + int(prefix_lengths.argmin())
            regions.append(remaining[: split_index + 1])
            remaining = remaining[split_index:]
        if not regions:
            return [root]
        modes = [np.bincount(values).argmax() for values in root["path"].T]
        by_distance = np.argsort((root["path"] != modes).sum(axis=1), kind="stable")
        representatives = root[
            by_distance[: 1 + min(map(len, regions)) // _DOCUMENTS_PER_TYPICAL]
        ]
        return [
            np.concatenate([region, representatives])
            for region in (*regions, remaining)
        ]

    def _members(self, regions: Iterable[np.ndarray], threshold: float) -> Columns:
        """Return region and document ids for signatures similar to another in their region.

        The cutoff is five standard deviations below the expected number of matching values,
        which misses about one true pair in a million.
        """
        stddev = math.sqrt(self.hashes * threshold * (1 - threshold))
        min_matches = self.hashes * threshold - 5 * stddev
        region_members = [np.zeros(0, np.int64)]
        for region in regions:
            members = np.unique(
                region["doc_id"][_has_similar_signature(region["path"], min_matches)]
            )
            if len(members) > 1:
                region_members.append(members)
        sizes = np.array([len(members) for members in region_members])
        doc_ids = np.concatenate(region_members)
        # Hash the members so that identical regions from different trees get the same id.
        region_ids = np.add.reduceat(
            mix64(~doc_ids.view(np.uint64)), sizes.cumsum()[:-1]
        )
        return np.repeat(region_ids.view(np.int64), sizes[1:]), doc_ids


def _has_similar_signature(paths: np.ndarray, min_matches: float) -> np.ndarray:
    """Flag signatures matching another in ``min_matches`` positions, trying adjacent rows first."""
    has_match = np.zeros(len(paths), bool)
    has_match[1:] = (paths[1:] == paths[:-1]).sum(axis=1) >= min_matches
    has_match[:-1] |= has_match[1:]
    if len(paths) > 2:
        for row in np.flatnonzero(~has_match):
            has_match[row] = (
                np.count_nonzero((paths == paths[row]).sum(axis=1) >= min_matches) > 1
            )
    return has_match
