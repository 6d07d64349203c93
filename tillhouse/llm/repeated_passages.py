"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. Equal windows have equal anchors (see
``anchors``), so an anchor can be the shard key for a whole *fragment* of consecutive windows.

1. Shuffle only the anchors to find candidate spans, whose anchors also occur elsewhere. No window
   outside these spans can be a duplicate.
2. Split the candidate spans into fragments and shuffle them by anchor. Each shard builds a suffix
   array of its fragments, where equal windows are adjacent, and finds each window's first document.
3. Merge the windows that occur in an earlier document into spans, and remove them from the texts.

Hashes are used only for partitioning; matches are decided by comparing bytes. Duplicate anchors and
fragments are combined map-side before each shuffle. The windows of a hot anchor are partitioned
individually, so that a frequent passage does not skew a single shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    inline,
    length,
    lit,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.anchors import AnchorSelector
from tillhouse.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_bytes,
    map_batches,
    mix64,
    enumerate_runs,
    sizes_to_offsets,
    run_bounds,
    iter_slices,
    text_or_empty,
    with_columns,
)
from tillhouse.llm.parcels import PACKED_RECORDS_SCHEMA, map_buckets, pack_records
from tillhouse.llm.stages import checkpoint_and_free_shuffles, settled_briefly
from tillhouse.llm.suffix_array import lcp_array, suffix_array
from tillhouse.sources.storage import unique_name

# ``variant``, a hash of the text, distinguishes rows that share an id.
_POSITION_FIELDS = [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])
# ``copies`` is the number of occurrences a record represents, or 0 if another record counts it.
_ANCHOR_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("windows", "<u2"), ("copies", "<u2"), ("check", "<u4")]
)

_SPAN_LIST_SCHEMA = (
    "doc_id long, variant long, spans array<struct<start: int, end: int>>"
)
_NO_DOCUMENT = np.iinfo(np.int64).max

# Hot anchors are sent to every task. Any beyond this cap has under a millionth of all fragments.
_MAX_HOT_ANCHORS = 1 << 20
# A task buffers about this many bytes of records and combines duplicates before the shuffle.
_COMBINER_BYTES = 12 << 20
_FRAGMENTS_PER_SPLIT = 4096
_PIECES_PER_SLICE = 1024

KeyedRecords = tuple[np.ndarray, np.ndarray]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2 << 20,
    hot_copies: int = 100_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Adds two columns: ``removed``, the maximal removed spans as ``start`` and ``end`` UTF-8 byte
    offsets, and ``kept``, the binary segments before, between and after them. Substrings are
    matched against the original input and never cross documents. Null text is treated as empty.
    Repeats within one document, or between rows that share an id, are retained. Rows with a null
    id are left intact and do not affect other rows.

    ``shard_bytes`` is the target shard size. An anchor that occurs more than ``hot_copies``
    times is spread over all shards. Neither affects the result.
    """
    docs = docs.drop("removed", "kept")
    joined, spans, segments = _join_repeated_spans(
        docs, _find_repeated_spans(docs, min_bytes, shard_bytes, hot_copies)
    )
    return joined.select(docs["*"], spans.alias("removed"), segments.alias("kept"))


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2 << 20,
    hot_copies: int = 100_000,
) -> DataFrame:
    """Replace ``text`` with what ``remove_repeats`` keeps, preserving all rows and null texts.

    A partially removed multi-byte character is dropped entirely, so the text stays valid UTF-8.
    """

    def decode_segments(segments: list[bytes] | None) -> str | None:
        return segments and "".join(
            segment.decode(errors="ignore") for segment in segments
        )

    def decode_batch(texts: pa.Array) -> Columns:
        return [[*map(decode_segments, texts.to_pylist())]]

    joined, _, segments = _join_repeated_spans(
        docs, _find_repeated_spans(docs, min_bytes, shard_bytes, hot_copies)
    )
    temp_col = unique_name()
    deduplicated = joined.select(
        docs["*"], when(docs["text"].isNotNull(), segments).alias(temp_col)
    )
    deduplicated = deduplicated.withColumn("text", col(temp_col)).drop(temp_col)
    return with_columns(
        deduplicated, col("text"), decode_batch, "text string", _PIECES_PER_SLICE
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, hot_copies: int
) -> DataFrame:
    """Return the spans to remove, omitting texts that have none."""
    text = text_or_empty("text").cast("binary")
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("variant"), text.alias("text")
    ).filter(col("doc_id").isNotNull() & (length("text") >= min_bytes))
    corpus_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    search = _RepeatSearch(
        AnchorSelector(min_bytes), buckets=1 + corpus_bytes // (4 * shard_bytes)
    )

    candidates, hot_anchors = search.suspect_stretches(texts, hot_copies)
    candidate_spans = candidates.select(inline("spans"))
    candidate_bytes = (
        candidate_spans.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    )
    num_shards = 1 + math.floor(
        candidate_bytes * search.anchoring.overlap / shard_bytes
    )
    return search.repeated_spans(
        texts.join(candidates, ["doc_id", "variant"]), hot_anchors, num_shards
    )


def _join_repeated_spans(
    docs: DataFrame, repeats: DataFrame
) -> tuple[DataFrame, Column, Column]:
    """Left join ``docs`` to ``repeats``; return the result, removed spans and retained segments."""
    text = coalesce(docs["text"], lit("")).cast("binary")
    join_condition = (docs["doc_id"] == repeats["doc_id"]) & (
        xxhash64(text) == repeats["variant"]
    )
    spans = coalesce(repeats["spans"], array())
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))

    def extract_segments(full_text: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: full_text.substr(start + 1, end - start)
        )

    # Pass the text as a lambda argument so that it is cast once rather than once per segment.
    return (
        docs.join(repeats, join_condition, "left"),
        spans,
        transform(array(text), extract_segments)[0],
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Two-pass distributed search for repeats. Anchors and spans are shuffled into ``buckets``."""

    anchoring: AnchorSelector
    buckets: int

    @property
    def fragment(self) -> np.dtype:
        """The fragment record dtype. ``text`` is zero-padded, and all zeros if ``copy`` is set."""
        text_field = ("text", "u1", (self.anchoring.run_bytes,))
        return np.dtype(
            [*_POSITION_FIELDS, ("copy", "?"), ("windows", "<u2"), text_field]
        )

    def suspect_stretches(
        self, texts: DataFrame, hot_copies: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return each text's candidate spans, and the sorted ``check`` hashes of hot anchors."""

        def emit_anchors(batches: Batches) -> Iterator[Columns]:
            for anchors, keys in _buffer_records(
                map(self._anchors, _distinct_texts(batches))
            ):
                # One record per anchor carries the count. The others are already known to be
                # candidates, so they are partitioned by document instead.
                order = np.argsort(keys)
                bounds = run_bounds(keys[order])
                anchors["copies"][order[bounds[:-1]]] = np.minimum(
                    np.diff(bounds), 2**16 - 1
                )
                partition_keys = np.where(
                    anchors["copies"] > 0, keys, _document_keys(anchors)
                )
                yield pack_records(anchors, partition_keys, self.buckets)

        def compare_anchors(anchors: np.ndarray) -> Iterator[Columns]:
            anchors = anchors.take(np.argsort(anchors["check"]))
            bounds = run_bounds(anchors["check"])
            starts = bounds[:-1]
            sizes = np.diff(bounds)
            ids = anchors["doc_id"]
            is_shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(
                ids, starts
            )
            is_shared |= np.logical_or.reduceat(anchors["copies"] != 1, starts)
            spans = self._send_spans(anchors.compress(np.repeat(is_shared, sizes)))
            yield *spans, *[pa.nulls(len(spans[0]))] * 2
            counts = np.add.reduceat(anchors["copies"], starts, dtype=np.int64)
            hot_idx = np.flatnonzero(counts > hot_copies)
            yield *[pa.nulls(len(hot_idx))] * len(spans), anchors["check"][
                starts[hot_idx]
            ], counts[hot_idx]

        # Each output row holds either packed spans or a hot anchor.
        packed = map_batches(texts, emit_anchors, PACKED_RECORDS_SCHEMA)
        output_schema = f"{PACKED_RECORDS_SCHEMA}, hot long, copies long"
        with settled_briefly(
            map_buckets(packed, _ANCHOR_DTYPE, compare_anchors, output_schema)
        ) as results:
            ranked = results.filter("hot IS NOT NULL").orderBy(desc("copies"), "hot")
            hot_anchors = (
                ranked.limit(_MAX_HOT_ANCHORS).select("hot").toArrow()["hot"].to_numpy()
            )
            candidates = results.filter("bucket IS NOT NULL").drop("hot", "copies")
            return _spans_by_text(candidates), np.sort(hot_anchors.astype(np.uint32))

    def repeated_spans(
        self, candidates: DataFrame, hot_anchors: np.ndarray, num_shards: int
    ) -> DataFrame:
        """Return the spans to remove, given texts joined with their candidate ``spans``."""

        def emit_fragments(batches: Batches) -> Iterator[Columns]:
            for buffered in _buffer_records(
                map(self._fragments, _distinct_texts(batches))
            ):
                fragments, keys = _combine_fragments(*buffered)
                hashes = keys.astype(np.uint32)
                is_hot = hot_anchors.searchsorted(hashes) < hot_anchors.searchsorted(
                    hashes, "right"
                )
                is_hot &= ~fragments["copy"]
                yield pack_records(
                    fragments.compress(~is_hot), keys[~is_hot], num_shards
                )
                for windows in self._single_windows(fragments.compress(is_hot)):
                    yield pack_records(*_combine_fragments(*windows), num_shards)

        def search_shard(fragments: np.ndarray) -> Iterator[Columns]:
            unresolved = fragments.compress(~fragments["copy"])
            repeats = (
                self._repeated_windows(unresolved) if len(unresolved) else unresolved
            )
            yield self._send_spans(
                np.concatenate([fragments.compress(fragments["copy"]), repeats])
            )

        packed = map_batches(candidates, emit_fragments, PACKED_RECORDS_SCHEMA)
        return _spans_by_text(map_buckets(packed, self.fragment, search_shard))

    def _anchors(self, batch: pa.RecordBatch) -> KeyedRecords:
        runs = self.anchoring.runs(*flatten_bytes(batch["text"]))
        anchors = _make_position_records(batch, runs.text, runs.start, _ANCHOR_DTYPE)
        anchors["windows"], anchors["check"] = runs.windows, runs.anchor.astype(
            np.uint32
        )
        return anchors, runs.anchor

    def _fragments(self, batch: pa.RecordBatch) -> KeyedRecords:
        """Split a batch's candidate spans into fragments, keyed by anchor."""
        data, offsets = flatten_bytes(batch["text"])
        row = enumerate_runs(batch["spans"].value_lengths().to_numpy())[0]
        starts, ends = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        segments = [
            data[start:end]
            for start, end in zip(offsets[row] + starts, offsets[row] + ends)
        ]
        width = self.anchoring.run_bytes
        bounds = sizes_to_offsets(ends - starts)
        candidate_text = np.concatenate([*segments, np.zeros(width, np.uint8)])

        runs = self.anchoring.runs(candidate_text[:-width], bounds)
        fragments = _make_position_records(
            batch, row[runs.text], starts[runs.text] + runs.start, self.fragment
        )
        fragments["windows"] = runs.windows
        unmasked_text = sliding_window_view(candidate_text, width)[
            bounds[runs.text] + runs.start
        ]
        fragments["text"] = unmasked_text * self._filled(runs.windows)
        return fragments, runs.anchor

    def _filled(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding text bytes of fragments with the given window counts."""
        sizes = np.arange(self.anchoring.reach + 1) + self.anchoring.window - 1
        return (np.arange(self.anchoring.run_bytes) < sizes[:, None]).take(
            window_counts, axis=0
        )

    def _single_windows(self, fragments: np.ndarray) -> Iterator[KeyedRecords]:
        """Yield each window as a separate fragment, keyed by a hash of all its bytes."""
        window = self.anchoring.window
        weights = mix64(np.arange(1, window + 1, dtype=np.uint64))
        for start in range(0, len(fragments), _FRAGMENTS_PER_SPLIT):
            chunk = fragments[start : start + _FRAGMENTS_PER_SPLIT]
            row, offset = enumerate_runs(chunk["windows"])
            texts = sliding_window_view(chunk["text"], window, axis=1)[row, offset]
            window_records = chunk.take(row)
            window_records["start"] += offset.astype(np.int32)
            window_records["windows"], window_records["text"] = 1, 0
            window_records["text"][:, :window] = texts
            yield window_records, np.einsum("ij,j->i", texts, weights)

    def _repeated_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Return the runs of windows in one shard that also occur under a smaller document id."""
        codes, first_indices = _factorize_fragments(fragments)
        distinct = fragments.take(first_indices)
        window = self.anchoring.window
        text = distinct["text"][self._filled(distinct["windows"])]
        fragment_idx, offset = enumerate_runs(distinct["windows"])
        positions = np.arange(len(fragment_idx)) + fragment_idx * (window - 1)
        # Windows that cross into the next fragment belong to no document.
        doc_ids = np.full(len(text), _NO_DOCUMENT)
        doc_ids[positions] = distinct["doc_id"][fragment_idx]

        order = suffix_array(text, window)
        starts = np.flatnonzero(lcp_array(text, order, window) < window)
        min_doc_ids = np.minimum.reduceat(doc_ids[order], starts)
        doc_ids[order] = np.repeat(min_doc_ids, np.diff(starts, append=len(text)))

        first_doc_by_window = np.full(
            (len(distinct), self.anchoring.reach + 2), _NO_DOCUMENT
        )
        first_doc_by_window[fragment_idx, offset + 1] = doc_ids[positions]
        is_repeated = (
            first_doc_by_window.take(codes, axis=0) < fragments["doc_id"][:, None]
        )
        row, edge = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
        runs = fragments.take(row[::2])
        runs["start"] += edge[::2].astype(np.int32)
        runs["windows"] = edge[1::2] - edge[::2]
        return runs

    def _send_spans(self, runs: np.ndarray) -> Columns:
        """Convert runs of windows to byte spans, packed and bucketed by document."""
        spans = np.zeros(len(runs), _SPAN_DTYPE)
        for name, _ in _POSITION_FIELDS:
            spans[name] = runs[name]
        spans["end"] = runs["start"] + runs["windows"] + (self.anchoring.window - 1)
        return pack_records(spans, _document_keys(spans), self.buckets)


def _distinct_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``doc_id`` and ``variant``, and yield it in slices."""
    for batch in batches:
        keys = np.stack([batch["doc_id"].to_numpy(), batch["variant"].to_numpy()])
        order = np.lexsort(keys)
        first_indices = np.sort(order[run_bounds(*keys[:, order])[:-1]])
        yield from iter_slices(
            [batch if len(first_indices) == len(batch) else batch.take(first_indices)],
            "text",
        )


def _make_position_records(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, dtype
) -> np.ndarray:
    records = np.zeros(len(row), dtype)
    records["doc_id"] = batch["doc_id"].to_numpy()[row]
    records["variant"] = batch["variant"].to_numpy()[row]
    records["start"] = start
    return records


def _document_keys(records: np.ndarray) -> np.ndarray:
    return (records["doc_id"] ^ records["variant"]).view(np.uint64)


def _buffer_records(chunks: Iterable[KeyedRecords]) -> Iterator[KeyedRecords]:
    """Buffer records and their keys, flushing once the records reach ``_COMBINER_BYTES``."""
    buffer, size = [], 0
    for records, keys in chunks:
        buffer.append((records, keys))
        size += records.nbytes
        if size >= _COMBINER_BYTES:
            merged = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield merged
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _factorize_fragments(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode fragments by content; also return each code's row with the smallest id."""
    record_size = fragments.itemsize
    header_size = np.dtype(_POSITION_FIELDS).itemsize
    content = fragments.view(np.uint8).reshape(-1, record_size)[:, header_size:].ravel()
    bounds = np.arange(len(fragments) + 1) * (record_size - header_size)
    codes = binary_array(content, bounds).dictionary_encode().indices.to_numpy()
    order = np.lexsort((fragments["doc_id"], codes))
    return codes, order[run_bounds(codes[order])[:-1]]


def _combine_fragments(fragments: np.ndarray, keys: np.ndarray) -> KeyedRecords:
    """Combine duplicate fragments map-side, so only the first document's copy keeps its shard key.

    Copies in later documents are known repeats: their text is zeroed and they are keyed by
    document instead.
    """
    codes, first_indices = _factorize_fragments(fragments)
    is_duplicate = fragments["doc_id"] > fragments["doc_id"][first_indices][codes]
    fragments["copy"] = is_duplicate
    fragments["text"][is_duplicate] = 0
    return fragments, np.where(is_duplicate, _document_keys(fragments), keys)


def _spans_by_text(packed: DataFrame) -> DataFrame:
    """Aggregate packed spans into one row per text, merging overlapping and adjacent spans."""

    def merge_spans(spans: np.ndarray) -> Iterator[Columns]:
        ids, id_codes = np.unique(spans["doc_id"], return_inverse=True)
        variants, variant_codes = np.unique(spans["variant"], return_inverse=True)
        text_keys, text_codes = np.unique(
            id_codes << 32 | variant_codes, return_inverse=True
        )
        # The high bits give each text a disjoint range, so all texts are merged in one pass.
        # A merged span starts wherever all earlier spans have ended.
        starts = np.sort(text_codes << 32 | spans["start"])
        ends = np.sort(text_codes << 32 | spans["end"])
        gaps = starts[1:] > ends[:-1]
        starts = starts[np.append(True, gaps)]
        ends = ends[np.append(gaps, True)]
        bounds = [starts.astype(np.int32), ends.astype(np.int32)]
        merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_lists = pa.ListArray.from_arrays(run_bounds(starts >> 32), merged)
        yield ids[text_keys >> 32], variants[text_keys.astype(np.int32)], span_lists

    return checkpoint_and_free_shuffles(
        map_buckets(packed, _SPAN_DTYPE, merge_spans, _SPAN_LIST_SCHEMA)
    )
