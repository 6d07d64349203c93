"""Exact candidate generation between near-duplicate components, for roots the LSH forest split.

Only a shingle that occurs in multiple components can link two of them. With these shingles sorted
by ascending frequency, two similar sets must share one within their prefixes (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). A document with enough unique
text is therefore pruned, however frequent its other shingles are, and the remaining documents are
compared only where their prefixes overlap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.lsh_forest import Forest
from tillhouse.llm.stages import checkpoint_and_free_shuffles


def has_multiple_components() -> Column:
    """Return an aggregate that is true if a group has more than one distinct ``component``."""
    return F.min("component") < F.max("component")


def build_candidate_regions(
    shingle_sets: DataFrame, threshold: Fraction, forest: Forest
) -> DataFrame:
    """Return ``region`` and ``doc_id`` rows, with regions sized roughly to ``forest``'s limits.

    ``shingle_sets`` has ``doc_id``, its current ``component`` and its hashed ``shingles``. Any two
    sets from different components with a similarity of at least ``threshold`` share a region.
    """
    shingle_sets = checkpoint_and_free_shuffles(
        shingle_sets.withColumn("row", monotonically_increasing_id())
    )
    return _build_tiles(
        checkpoint_and_free_shuffles(
            _group_by_host_component(
                _apply_length_and_position_filters(
                    checkpoint_and_free_shuffles(_prefixes(shingle_sets, threshold))
                )
            )
        ),
        forest,
    )


def _prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: every ``shingle`` that could be the first it shares with a match.

    ``reach`` is the size of the largest set that can still match using only the shingles from that
    position onward.
    """
    postings = shingle_sets.select(
        "row", "component", explode("shingles").alias("shingle")
    )
    doc_frequency = when(has_multiple_components(), count("*")).alias("holders")
    shared_shingles = checkpoint_and_free_shuffles(
        postings.groupBy("shingle").agg(doc_frequency).dropna()
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    sorted_shingles = (
        postings.join(shared_shingles, "shingle")
        .groupBy("row")
        .agg(rarest_first.alias("shared"))
    )

    size = F.size("shingles").cast("long").alias("size")
    set_metadata = shingle_sets.select("row", "doc_id", "component", size)
    shingle_positions = set_metadata.join(sorted_shingles, "row").select(
        "doc_id",
        "component",
        "size",
        F.size("shared").cast("long").alias("n_shared"),
        posexplode("shared").alias("place", "shingle"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"(n_shared - place) * {numerator + denominator} DIV {numerator} - size"
    )
    prefixes = shingle_positions.filter(
        f"(n_shared - place) * {denominator} >= size * {numerator}"
    )
    return prefixes.select(
        "shingle", "doc_id", "component", "size", max_match_size.alias("reach")
    )


def _apply_length_and_position_filters(prefixes: DataFrame) -> DataFrame:
    """Apply the length and positional filters using each shingle's min size and max ``reach``."""
    bound_aggs = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    bounds = checkpoint_and_free_shuffles(prefixes.groupBy("shingle").agg(*bound_aggs))
    candidates = prefixes.join(bounds, "shingle").filter(
        "reach >= smallest AND size <= farthest"
    )
    return checkpoint_and_free_shuffles(
        candidates.select("shingle", "doc_id", "component", "size")
    )


def _group_by_host_component(prefixes: DataFrame) -> DataFrame:
    """Assign each shingle's documents to a ``host``, the component that contains the most of them.

    Documents from other components are flagged as ``guest``. The shingles of a passage usually
    share one host, so their documents are compared only once.
    """
    component_counts = prefixes.groupBy("shingle", "component").count()
    host = when(
        has_multiple_components(), F.max(struct("count", "component"))["component"]
    )
    hosts = checkpoint_and_free_shuffles(
        component_counts.groupBy("shingle").agg(host.alias("host")).dropna()
    )
    is_guest = (col("component") != col("host")).alias("guest")
    return (
        prefixes.join(hosts, "shingle")
        .select("host", "doc_id", "size", is_guest)
        .distinct()
    )


def _build_tiles(host_groups: DataFrame, forest: Forest) -> DataFrame:
    """Hash each group into blocks of half a region, and pair each guest block with all the others.

    The host's own documents are already connected, so host blocks are not paired with each other.
    This avoids quadratic cost for a large cluster of duplicates.
    """
    load = greatest(
        lit(1 / forest.region_documents), col("size") / forest.region_shingles
    )
    is_guest = col("guest")
    block_counts = host_groups.groupBy("host").agg(
        ceil(2 * F.sum(when(is_guest, load))).alias("guest_blocks"),
        ceil(2 * F.sum(when(~is_guest, load))).alias("host_blocks"),
    )
    guest_blocks = col("guest_blocks")
    host_blocks = col("host_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_guest, pmod(doc_hash, guest_blocks)).otherwise(
        guest_blocks + pmod(doc_hash, host_blocks)
    )
    other_blocks = sequence(
        lit(0), when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks) - 1
    )
    tile_id = xxhash64("host", least("block", "other"), greatest("block", "other"))
    return (
        host_groups.join(block_counts.hint("rebalance"), "host")
        .select(
            "host", "doc_id", block.alias("block"), explode(other_blocks).alias("other")
        )
        .filter("block <> other")
        .select(tile_id.alias("region"), "doc_id")
    )
