"""Byte-level BPE encoding using a single depth-first traversal of a trie of distinct words.

The encoding of any word prefix is the encoding of a shorter prefix plus one *last token*: the only
token that ends there and would not merge with the preceding token (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The traversal tracks the last token at each depth, so shared
prefixes are encoded once and a word's ids are recovered by backtracking along its path.

Encoding requires no shuffle. Each worker keeps a bounded cache of encoded words across slices.
"""

import functools
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    text_or_empty,
    with_columns,
)
from tillhouse.llm.vocabulary import TOKEN_LIST_TYPE, TOKENIZER_SLICE_BYTES, WordCache

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# Cap the trie size to bound memory. Words are sorted, so few shared prefixes span two tries.
_WORDS_PER_TRIE = 20_000


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``; empty for null or empty text.

    Special-token strings in the text are encoded as those tokens; no other tokens are added. Rows
    are encoded independently, so duplicates are preserved.
    """
    return _apply_codec(
        docs_df,
        text_or_empty("text"),
        tokenizer_path,
        lambda codec, texts: [codec.encode(texts)],
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``; empty if ``ids`` is null.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(col("ids"), array()).cast("array<int>")
    return _apply_codec(
        df,
        ids,
        tokenizer_path,
        lambda codec, id_lists: [codec.decode(id_lists)],
        "decoded string",
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for checking that tokenization is lossless."""

    def encode_decode(codec: Codec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return _apply_codec(
        docs_df,
        text_or_empty("text"),
        tokenizer_path,
        encode_decode,
        "ids array<int>, decoded string",
    )


class BpeModel:
    """A BPE vocabulary and the merge rules that determine which tokens can be adjacent."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]]):
        vocab_size = max(vocab.values()) + 1
        self._pair_rank = {}
        # Rank and pair of the merge that produces each token; single symbols have none.
        self._rank = [-1] * vocab_size
        self._halves = [None] * vocab_size
        reachable = {
            token: token_id for token, token_id in vocab.items() if len(token) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocab[left], vocab[right]), left + right
            # A token is reachable only if no earlier merge crosses the boundary between its halves.
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[token] = vocab[token]
                self._rank[reachable[token]], self._halves[reachable[token]] = (
                    rank,
                    pair,
                )
            self._pair_rank.setdefault(pair, rank)

        entries = {
            token: (token_id, len(token)) for token, token_id in reachable.items()
        }
        prefixes = {token[:end] for token in reachable for end in range(len(token) + 1)}
        # Map each token prefix to the tokens that are suffixes of it, longest first.
        self._endings = {
            prefix: tuple(
                entries[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in entries
            )
            for prefix in prefixes
        }
        self._may_follow = functools.lru_cache(1 << 17)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word."""
        words, encoded = sorted(set(words)), {}
        for start in range(0, len(words), _WORDS_PER_TRIE):
            encoded.update(self._walk(_trie(words[start : start + _WORDS_PER_TRIE])))
        return encoded

    def _walk(self, root: dict) -> Iterator[tuple[str, list[int]]]:
        suffix_tokens = self._endings
        is_valid_pair = self._may_follow
        # For each depth on the current path, the last token and the depth where it starts.
        last_token, token_start = {}, {}
        # ``suffix`` is trimmed to the longest suffix of the path that is also a token prefix.
        stack = [(child, 1, symbol) for symbol, child in root.items()]
        while stack:
            node, depth, suffix = stack.pop()
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token_id, length in suffix_tokens[suffix]:
                if length == depth or is_valid_pair(
                    last_token[depth - length], token_id
                ):
                    last_token[depth], token_start[depth] = token_id, depth - length
                    break
            else:
                raise ValueError(
                    "the vocabulary lacks a byte, or its merges are out of order"
                )
            for symbol, child in node.items():
                if symbol:
                    stack.append((child, depth + 1, suffix + symbol))
                    continue
                ids, end = [], depth
                while end:
                    ids.append(last_token[end])
                    end = token_start[end]
                yield child, ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the token boundary, undoing merges latest first."""
        rank = self._rank
        merge_pairs = self._halves
        pair_rank = self._pair_rank
        rank_limit = len(rank) + len(pair_rank)
        while pair_rank.get((left, right), rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = merge_pairs[left][1]
            elif rank[right] >= 0:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit = rank[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class Codec:
    """Encodes and decodes Arrow arrays using the byte-level BPE model in a ``tokenizer.json``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_level(config)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = BpeModel(model["vocab"], pairs)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._cache = WordCache(self._encode_chunks)

        id_to_bytes = {
            i: t.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for t, i in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # The extra entry after the last token is an empty placeholder for unknown ids.
        self._bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(self._chunks(texts))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, offsets = flatten_bytes(
            self._bytes.take(np.minimum(ids, len(self._bytes) - 1))
        )
        bounds = id_lists.offsets.to_numpy()
        texts = binary_array(data, offsets[bounds - bounds[0]])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at guaranteed pre-tokenizer boundaries so repeated chunks can be cached."""
        data, offsets = flatten_bytes(texts)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # In UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
        may_be_space = (data <= 0x20) | (data == 0xC2) | (data - np.uint8(0xE1) < 3)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == 0x20) & ~may_be_space[1:]
        for special_token in self._special:
            for row in np.flatnonzero(pc.match_substring(texts, special_token)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
        # Don't split before a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] &= data[offsets[offsets > 0] - 1] != 0x20
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            bounds.searchsorted(offsets), binary_array(data, bounds)
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        word_lists = [self._words(chunk) for chunk in chunks]
        ids = self._merges.encode(
            word for word in chain(*word_lists) if isinstance(word, str)
        )
        ids |= {token_id: [token_id] for token_id in self._special.values()}
        return pa.array(
            [[*chain(*map(ids.get, words))] for words in word_lists], TOKEN_LIST_TYPE
        )

    def _words(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the byte-level alphabet and special-token ids."""
        words = []
        for part in self._around_special(chunk):
            if part in self._special:
                words.append(self._special[part])
            else:
                words += [word for word, _ in self._split(part)]
        return words


def _trie(words: Iterable[str]) -> dict:
    """Build a nested-dict trie keyed by symbol. Terminal nodes store their word under ``""``."""
    root = {}
    for word in words:
        node = root
        for symbol in word:
            if symbol not in node:
                node[symbol] = {}
            node = node[symbol]
        node[""] = word
    return root


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@functools.lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)


def _apply_codec(
    df: DataFrame,
    input_col: Column,
    tokenizer_path: str,
    func: Callable[[Codec, pa.Array], Columns],
    added_schema: str,
) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_plain_byte_level(json.loads(tokenizer_json))
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute(values: pa.Array) -> Columns:
        return func(_load_codec(definition.value), values)

    return with_columns(df, input_col, compute, added_schema, TOKENIZER_SLICE_BYTES)
