"""Vectorised word splitting and shingling for batches of texts, using integer arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    flatten_bytes,
    mix64,
    enumerate_runs,
    sizes_to_offsets,
    run_bounds,
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(non_empty))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    data, offsets = flatten_bytes(strings)
    _, positions = enumerate_runs(np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64((positions.astype(np.uint64) + 1 << 8) | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch. Text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``codes`` are collision-free, but are only comparable within this batch.
    ``hashes`` are comparable across batches, but may collide.
    """

    offsets: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.values.dictionary_encode()
    lengths = np.diff(words.offsets.to_numpy())

    # Pad short texts with word id 0, which is reserved for padding.
    padded_offsets = sizes_to_offsets(np.maximum(lengths, shingle_size))
    padded_ids = np.zeros(padded_offsets[-1], np.int64)
    row_idx, positions = enumerate_runs(lengths)
    padded_ids[padded_offsets[row_idx] + positions] = vocabulary.indices.to_numpy() + 1
    row_idx, positions = enumerate_runs(
        np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    )
    starts = padded_offsets[row_idx] + positions

    columns = [padded_ids[starts + shift] for shift in range(shingle_size)]
    codes, num_distinct = _factorize_rows(columns, len(vocabulary.dictionary) + 1)
    start_by_code = np.zeros(num_distinct, np.int64)
    start_by_code[codes] = starts
    packed_pairs = np.sort(row_idx * num_distinct + codes)
    row_idx, codes = np.divmod(
        packed_pairs[run_bounds(packed_pairs)[:-1]], max(num_distinct, 1)
    )

    word_hashes = np.concatenate(
        [np.zeros(1, np.uint64), hash_strings(vocabulary.dictionary)]
    )
    hashes = np.zeros(num_distinct, np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + word_hashes[padded_ids[start_by_code + shift]])
    return ShingleSets(
        sizes_to_offsets(np.bincount(row_idx, minlength=len(texts))),
        codes,
        hashes[codes],
    )


def _factorize_rows(columns: list[np.ndarray], radix: int) -> tuple[np.ndarray, int]:
    """Return a zero-based code for each row of base-``radix`` digits, and the distinct count."""
    codes = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        if upper_bound * radix >= 2**63:
            codes, upper_bound = _factorize(codes)
        codes = codes * radix + column
        upper_bound = upper_bound * radix
    return _factorize(codes)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
