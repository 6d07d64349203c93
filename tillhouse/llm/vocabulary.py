"""Tokenizer path resolution and a word-level cache of token ids."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_LIST_TYPE = pa.list_(pa.int32())

# Each lookup scans the whole cache, so tokenizers use larger slices to amortise the cost.
TOKENIZER_SLICE_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Above ``max_bytes``, the least frequently used words are evicted. Eviction affects performance
    but not results.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 32 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each list of words."""
        encoded = word_lists.values.dictionary_encode()
        slots = self._look_up(encoded.dictionary.cast(pa.string()))
        token_ids = self._ids.take(slots).take(encoded.indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rare_words()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_lists.offsets), token_ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        query_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(query_idx >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[query_idx[hit_slots]] = hit_slots
        self._uses[hit_slots] += 1

        new_words = distinct_words.filter(slots < 0)
        if len(new_words):
            token_ids = self._encode_words(new_words.to_pylist())
            slots[slots < 0] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, token_ids])
            self._uses = np.concatenate([self._uses, np.ones(len(new_words), np.int32)])
        return slots

    def _forget_rare_words(self) -> None:
        word_bytes = pc.binary_length(self._words).to_numpy()
        entry_bytes = word_bytes + 4 * (pc.list_value_length(self._ids).to_numpy() + 2)
        priority_order = np.argsort(entry_bytes / self._uses)
        keep_mask = np.zeros(len(entry_bytes), bool)
        keep_mask[priority_order] = (
            np.cumsum(entry_bytes[priority_order]) <= 0.75 * self._max_bytes
        )
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask]
