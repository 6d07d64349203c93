"""Bounded-depth suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are compared by their first ``depth`` bytes, treating the text as zero-padded.
"""

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``text`` in sorted order.

    Only S-type suffixes, which are smaller than their successors, are sorted directly. Within each
    first-byte bucket, the remaining L-type suffixes follow the order of their successors, so one
    scan induces their positions.
    """
    is_s_type = _s_type_mask(text)
    sorted_s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)
    return _induced_sort(text, is_s_type, sorted_s_suffixes)


def lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous in ``order``, up to ``depth``."""
    words = _words(text, depth)
    lcp = np.zeros(len(order), np.int32)
    rows = np.arange(1, len(order))
    previous = order[:-1]
    current = order[1:]
    for offset in range(0, depth, 8):
        difference = words[offset:][previous] ^ words[offset:][current]
        # The words are little-endian, so trailing zero bits give the matching prefix length.
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        lcp[rows] = equal_bytes + np.int32(offset)
        still_equal = np.flatnonzero(equal_bytes == 8)
        rows = rows[still_equal]
        previous = previous[still_equal]
        current = current[still_equal]
    return np.minimum(lcp, depth)


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the eight bytes starting at each position, as overlapping little-endian integers."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    return np.ndarray(len(text) + depth, "<u8", padded, strides=(1,))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes: positions where the next differing byte is larger."""
    deltas = np.diff(text.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then refine ties by group id and the next bytes."""
    words = _words(text, depth)
    rows = np.arange(len(positions))
    keys = words[positions].byteswap()
    sorted_depth = 8
    while len(rows):
        order = np.argsort(keys)
        positions[rows] = positions[rows[order]]
        if sorted_depth >= depth:
            break
        keys = keys[order]
        is_group_start = np.ones(len(rows) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[tied]
        group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64)
        width = (63 - (len(rows) // 2).bit_length()) // 8
        next_bytes = words[sorted_depth:][positions[rows]].byteswap() >> (
            64 - 8 * width
        )
        keys = (group_ids << (8 * width)) | next_bytes
        sorted_depth = sorted_depth + width
    return positions


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the buckets from left to right, inserting each suffix's predecessor if it is L-type."""
    bounds = sizes_to_offsets(np.bincount(text, minlength=256))
    s_type_counts = np.bincount(text[sorted_s_suffixes], minlength=256)
    # Within a bucket, L-type suffixes come before S-type suffixes.
    s_type_starts = bounds[1:] - s_type_counts
    order = np.empty(len(text), np.int64)
    order[_slots(s_type_starts, s_type_counts)] = sorted_s_suffixes
    heads = bounds[:-1].copy()

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        order[_slots(heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += counts

    # Start from the empty suffix, which sorts first.
    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        scanned = bounds[byte]
        # A run of identical bytes appends to the bucket currently being scanned.
        while scanned < (filled := heads[byte]):
            induce_predecessors(order[scanned:filled])
            scanned = filled
        induce_predecessors(order[s_type_starts[byte] : bounds[byte + 1]])
    return order


def _slots(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return ``counts[b]`` consecutive indices starting at ``starts[b]``, for each bucket ``b``."""
    return np.repeat(starts - sizes_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )
