"""Pipeline that turns raw documents into packed training sequences.

The stages filter out low-quality documents, drop near-duplicates, remove repeated passages,
pseudonymize PII, then tokenize and pack the result. Each stage is checkpointed as Parquet in the
shared folder, so losing an executor never forces an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillhouse.llm import (
    near_duplicates,
    packing,
    pii,
    plans,
    quality,
    repeated_passages,
)
from tillhouse.llm.vocabulary import resolve_tokenizer_path
from tillhouse.session import get_shared_folder
from tillhouse.sources.storage import ManagedFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, keeping all rows."""
    return _recompute_n_chars(
        repeated_passages.deduplicate_passages(docs, min_bytes=50)
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, keeping all rows."""
    return pii.pseudonymize(docs, plans.get_pseudonym_key(spark), findings=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, checksum and position."""
    tokenizer_path = resolve_tokenizer_path(plans.PACKING_TOKENIZER)
    packed_df = packing.pack_documents(docs, tokenizer_path, plans.SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


# See each stage's operator for how it handles null texts, duplicate rows and empty tables.
STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", pseudonymize),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the last stage's files."""
    docs = plans.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(
            spark, f"{get_shared_folder(spark)}/tillhouse", prefix=f"{name}-"
        )
        stage(spark, docs, sf_dir).write.parquet(folder.root)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.parquet(folder.root)
        previous_folder = folder
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
