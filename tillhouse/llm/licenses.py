"""License detection by exact phrase matching and an exact set-similarity join with templates.

A *token* is a word bigram. Each text is split into *blocks* of tokens with 50% overlap, so a notice
up to half a block long fits entirely in one block, regardless of line breaks. A block matches a
template if it contains a given fraction of the template's tokens. The join orders tokens by
ascending corpus frequency and prunes pairs with length, prefix and positional filters (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), which cause no false negatives.

Everything runs in the JVM. Only data derived from the ``templates`` argument is broadcast.
"""

import json
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.batches import text_or_empty
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.llm.stages import checkpoint_and_free_shuffles

# A word is a run of any characters except ASCII controls, spaces, punctuation and uppercase.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maximum number of template tokens to broadcast (a few dozen megabytes).
MAX_TEMPLATE_TOKENS = 200_000

# ``variant`` is a hash of the text that distinguishes rows with the same ``doc_id``.
_TEXT_KEY = ("doc_id", "variant")

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    docs_df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """Detect the licenses named or quoted anywhere in each row's ``text``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (phrase match count), ``first_word`` and
    ``last_word`` (positions of the first and last phrase match), ``base_labels`` (phrase labels),
    ``labels`` (phrase and template labels) and ``score`` (highest containment among matched
    templates, or 0). Labels are sorted arrays. Null or empty text has no words, matches or labels.
    Each row gets the result for its own text, even if its id is null or duplicated.
    """
    matches = template_matches(docs_df, templates, containment).groupBy(*_TEXT_KEY)
    matches = matches.agg(
        collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    phrase_matches_df = _find_phrase_matches(docs_df, phrases)
    matches = matches.withColumnsRenamed({name: f"met_{name}" for name in _TEXT_KEY})
    join_condition = [col(name).eqNullSafe(col(f"met_{name}")) for name in _TEXT_KEY]
    labels = array_union("base_labels", coalesce("labels", array()))
    # Rebalancing makes this join side a plain shuffle, so AQE can split skew from duplicate rows.
    return phrase_matches_df.join(
        matches.hint("rebalance"), join_condition, "left"
    ).select(
        *(name for name in phrase_matches_df.columns if name != "variant"),
        sort_array(labels).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def template_matches(
    docs_df: DataFrame, templates: Templates = TEMPLATES, containment: float = 0.8
) -> DataFrame:
    """Find all (block, template) pairs that meet the ``containment`` threshold.

    Returns ``doc_id``, ``variant``, ``block_start`` (word offset), ``template`` (index into
    ``templates``), ``label`` and ``containment``. Blocks start every ``block_stride`` words.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    tokens_df = _template_tokens(docs_df.sparkSession, templates, containment)
    # Tokens absent from every template cannot add to any overlap, so drop them during the scan.
    vocab_df = tokens_df.select("word", "next_word", "token").distinct()
    blocks_df = checkpoint_and_free_shuffles(
        _block_token_sets(docs_df, vocab_df, block_stride(templates))
    )

    counts_df = (
        blocks_df.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    rank = coalesce("count", lit(0)) * MAX_TEMPLATE_TOKENS + col("token")
    ranks_df = vocab_df.join(counts_df, "token", "left").select(
        "token", rank.alias("rank")
    )
    ranks_df = broadcast(checkpoint_and_free_shuffles(ranks_df))
    sorted_ranks = sort_array(collect_list("rank"))
    templates_df = tokens_df.join(ranks_df, "token").groupBy(
        "template", "label", "needed"
    )
    templates_df = templates_df.agg(sorted_ranks.alias("wanted"))
    min_overlap = min(_min_overlap(_tokens(text), containment) for _, text in templates)
    ranked_blocks_df = (
        blocks_df.filter(size("tokens") >= min_overlap)
        .select(*_TEXT_KEY, "block_start", explode("tokens").alias("token"))
        .join(ranks_df, "token")
        .groupBy(*_TEXT_KEY, "block_start")
        .agg(sorted_ranks.alias("held"))
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        _find_candidate_pairs(ranked_blocks_df, templates_df, min_overlap)
        .join(broadcast(templates_df), "template")
        .filter(overlap >= col("needed"))
        .withColumn("containment", overlap / size("wanted"))
        .select(*_TEXT_KEY, "block_start", "template", "label", "containment")
    )


def block_stride(templates: Templates) -> int:
    """Return the stride (half a block) in words: the longest template plus 25% for insertions."""
    return ceil(1.25 * max(len(_split(text)) for _, text in templates))


def _find_candidate_pairs(
    blocks_df: DataFrame, templates_df: DataFrame, min_overlap: int
) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters.

    If a pair has enough overlap, its rarest shared token is in the prefix of both sorted sets.
    """

    def explode_prefix(tokens_col: str, threshold: Column) -> Column:
        return posexplode(F.slice(tokens_col, 1, size(tokens_col) - threshold + 1))

    threshold = col("needed")
    index_df = templates_df.select(
        "template", "needed", "wanted", explode_prefix("wanted", threshold)
    ).select(
        "template",
        "needed",
        col("col").alias("rank"),
        (size("wanted") - col("pos")).alias("wanted_left"),
    )
    probes_df = blocks_df.select(
        "*", explode_prefix("held", lit(min_overlap)).alias("place", "rank")
    )
    return (
        probes_df.join(broadcast(index_df), "rank")
        .filter(size("held") >= threshold)
        .filter(least(size("held") - col("place"), "wanted_left") >= threshold)
        .select(*blocks_df.columns, "template")
        .distinct()
    )


def _block_token_sets(
    docs_df: DataFrame, vocab_df: DataFrame, stride: int
) -> DataFrame:
    """Collect the set of template tokens in each block, omitting blocks with none."""
    words = col("words")
    next_words = F.slice(words, 2, size(words))
    bigrams = arrays_zip(words.alias("word"), next_words.alias("next_word"))
    bigrams_df = (
        _words(docs_df)
        .select(*_TEXT_KEY, posexplode(bigrams))
        .select(*_TEXT_KEY, "pos", "col.*")
    )
    last_start = col("pos") - col("pos") % stride
    return (
        bigrams_df.join(broadcast(vocab_df), ["word", "next_word"])
        .withColumn("block_start", explode(array(last_start, last_start - stride)))
        .filter("block_start >= 0")
        .groupBy(*_TEXT_KEY, "block_start")
        .agg(collect_set("token").alias("tokens"))
    )


def _find_phrase_matches(docs_df: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    words = col("words")

    def match_phrase(phrase: str, label: str) -> Column:
        phrase_words = _split(phrase)
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase_words))
            == lit(phrase_words),
        )
        matches = transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(array_contains(words, phrase_words[0]), matches).otherwise(array())

    empty_matches = array().cast("array<struct<start: int, label: string>>")
    matches = concat(
        empty_matches, *(match_phrase(*entry) for entry in phrases.items())
    )
    return (
        _words(docs_df)
        .select(
            *_TEXT_KEY,
            size(words).cast("long").alias("n_words"),
            matches.alias("found"),
        )
        .select(
            *_TEXT_KEY,
            "n_words",
            size("found").cast("long").alias("n_base"),
            array_min("found.start").cast("long").alias("first_word"),
            array_max("found.start").cast("long").alias("last_word"),
            sort_array(array_distinct("found.label")).alias("base_labels"),
        )
    )


def _words(docs_df: DataFrame) -> DataFrame:
    lowercase_text = translate(text_or_empty("text"), _CAPITALS, _CAPITALS.lower())
    words = regexp_extract_all(lowercase_text, lit(WORD), 0)
    return docs_df.select(
        "doc_id", xxhash64("text").alias("variant"), words.alias("words")
    )


def _template_tokens(
    spark: SparkSession, templates: Templates, containment: float
) -> DataFrame:
    """Return one row per template and distinct token, with the minimum overlap in ``needed``."""
    token_sets = [_tokens(text) for _, text in templates]
    if not token_sets or not all(token_sets):
        raise ValueError("give at least one template, and at least two words in each")
    if sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"scan with at most {MAX_TEMPLATE_TOKENS} template words at a time"
        )
    token_ids = {bigram: i for i, bigram in enumerate(sorted(set().union(*token_sets)))}
    rows = [
        {
            "template": template_idx,
            "label": label,
            "needed": _min_overlap(bigrams, containment),
        }
        | {"word": bigram[0], "next_word": bigram[1], "token": token_ids[bigram]}
        for template_idx, ((label, _), bigrams) in enumerate(zip(templates, token_sets))
        for bigram in sorted(bigrams)
    ]
    schema = "template int, label string, needed int, word string, next_word string, token int"
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def _split(text: str) -> list[str]:
    return re.findall(WORD, text.translate(str.maketrans(_CAPITALS, _CAPITALS.lower())))


def _tokens(text: str) -> set[tuple[str, str]]:
    return set(pairwise(_split(text)))


def _min_overlap(tokens: set, containment: float) -> int:
    return ceil(Fraction(containment).limit_denominator(10**6) * len(tokens))
