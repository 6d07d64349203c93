"""Best-fit packing of documents into training sequences of a fixed length.

Only documents longer than a sequence are split, which avoids unnecessary truncation (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). The pieces are hash-partitioned into shards.
Spark sorts each shard by descending length, and a task streams through it, assigning each piece to
the sequence with the least remaining capacity that still fits it (best-fit decreasing).
"""

import functools
import math
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    Batches,
    Columns,
    binary_array,
    map_batches,
    enumerate_runs,
    sizes_to_offsets,
    iter_slices,
    text_or_empty,
)
from tillhouse.llm.vocabulary import TOKEN_LIST_TYPE, TOKENIZER_SLICE_BYTES, WordCache
from tillhouse.llm.words import split_words

# A shard of this many documents fills thousands of sequences, and leaves about one half empty.
DOCUMENTS_PER_SHARD = 20_000

_WORDS_PER_CALL = 2_000


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf ``r`` represents the sequences with exactly ``r`` free token slots. Each node stores the
    maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Allocate space for a piece and return its sequence index and offset in that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._largest[1] >= length:
            remaining = self._tightest(length)
            seq_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            seq_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(seq_index)
            self._refresh(remaining - length)
        return seq_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence id and offset."""
    return pack(
        tokenize_and_split(docs, tokenizer_path, capacity),
        capacity,
        get_shard_count(docs),
    )


def get_shard_count(docs: DataFrame) -> int:
    """Return the number of shards needed for about ``DOCUMENTS_PER_SHARD`` documents each."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing
    only ``eos_id``. Each row is split independently, even if its ``doc_id`` is null or duplicated.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encode = _build_encoder(definition.value)
        for batch in iter_slices(batches, "text", TOKENIZER_SLICE_BYTES):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype("<u4"), offsets[1:], eos_id
            )
            token_counts = np.diff(offsets) + 1
            row_index, piece_index = enumerate_runs(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[row_index] - piece_index * capacity, capacity
            )
            tokens = binary_array(ids, sizes_to_offsets(lengths))
            yield batch["doc_id"].take(
                row_index
            ), piece_index, piece_index * capacity, lengths, tokens

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence's pieces are contiguous from offset 0 and total at most ``capacity`` tokens. Ties in
    length are broken by ``doc_id`` and ``piece``, and duplicate rows are packed separately. Other
    columns are passed through; a task holds only one batch of them in memory at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length_index = pieces.columns.index("length")

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            *input_columns, shard_id = batch.columns
            seq_index, offset = np.array(
                [*map(sequences.place, batch[length_index].to_pylist())]
            ).T
            yield *input_columns, (
                shard_id.to_numpy().astype(np.int64) << 32
            ) + seq_index, offset

    sorted_pieces = (
        pieces.repartition(shards, "doc_id", "piece", "length")
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .select("*", spark_partition_id())
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in pieces.schema]
    )
    return map_batches(
        sorted_pieces,
        pack_partition,
        schema.add("sequence_id", "long").add("offset", "long"),
    )


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-token-id encoder, cached per word if the tokenizer discards whitespace."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
        )

    if encode_text(" an \t ox\n") != encode_text("an") + encode_text("ox"):
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), TOKEN_LIST_TYPE
        )
    cache = WordCache(encode_words)
    return lambda texts: cache.encode(split_words(texts))
