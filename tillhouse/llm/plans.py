"""Pipelines that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``labels.parquet`` (``doc_id``,
``toxic``), ``embeddings.parquet`` (``vec_id``, ``embedding``) and ``pages.parquet`` (``page_id``,
``url``, ``html``). Large outputs are reported as digests, which can be used to compare runs.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    transform,
    when,
)

from tillhouse.llm import bpe, licenses, packing, pii, quality, top_k, toxicity, warc
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.vocabulary import resolve_tokenizer_path
from tillhouse.session import get_shared_folder
from tillhouse.sources.storage import unique_name

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
# For demo runs only: anyone can reverse pseudonyms generated with this key.
_DEMO_KEY = "public trial key"


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(digests, SEQUENCE_TOKENS, packing.get_shard_count(docs))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, threshold=0.8).drop("digest")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by name or by quoted notice."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return scanned.withColumns(label_columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation.

    Among the remaining labels, the toxic ones are the positive examples and their rate is the
    class prior.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").filter(
        col("doc_id").isNotNull() & ~held_out
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = toxicity.train(docs, labels.filter("toxic = 1"), prior)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th vector, quantized in steps of 1/64."""
    vector = top_k.quantize(col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


EXACT_TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read back one row per capture."""
    archive_dir = f"{get_shared_folder(spark)}/tillhouse/{unique_name()}"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )

    def get_metadata_long(name: str) -> Column:
        return warc.get_metadata_field(get("metadata", 0), name).cast("long")

    is_revisit = col("response.record_type") == "revisit"
    payload_bytes = when(is_revisit, get_metadata_long("payload-bytes")).otherwise(
        col("response.payload_bytes")
    )
    return captures.select(
        get_metadata_long("page-id").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        "response.payload_digest",
        "response.record_type",
        get_metadata_long("original-page-id").alias("refers_to"),
        "response.target_uri",
        get("requests", 0)["http_head"].alias("request"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document stats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Casting between binary and string preserves the bytes.
    kept_bytes = concat_ws("", col("kept").cast("array<string>")).cast("binary")
    span_sizes = transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(docs, min_bytes=50).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        aggregate(span_sizes, lit(0).cast("long"), lambda acc, size: acc + size).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the kind and span of each finding."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pii.pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_pii", F.size("pii").cast("long"))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether they alone reject it, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    is_kept = ~base_failed & col("rejected_by").isNull()
    evaluated = quality.apply_quality_rules(docs, measures=metrics)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the Spark config, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anybody can undo the pseudonyms"
        )
    return (key or _DEMO_KEY).encode()
