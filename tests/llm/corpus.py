"""Builders for small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.literals import create_literal_df

SYLLABLES = "ba de fi go ku la mé ni os pu ra sü ti vo wa xe yñ zo".split()

Row = tuple[int | None, str | None]


def random_text(num_words: int, seed: int) -> str:
    """Generate words from random syllables; texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null, empty, blank, very long and unusual Unicode texts; null, negative and duplicate ids.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, random_text(30_000, 9004)),
    (9005, "Ünï cödé \x1c İ K J̌ 漢字 🙂  \x00 it's <|endoftext|> \n\n end "),
    (9006, "a" * 3000),
    (9007, "ab " * 700),
    (None, random_text(60, 9008)),
    (None, None),
    (-(2**62), random_text(60, 9009)),
    (9010, random_text(60, 9010)),
    (9010, random_text(60, 9010)),
    (9011, random_text(60, 9011)),
    (9011, random_text(70, 9012)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return docs.withColumns({name: lit("clash") for name in names})


def read_sample_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_input_table(df: DataFrame, data_dir: Path, name: str = "documents") -> str:
    """Write a Parquet input table for the plans and return the data directory."""
    df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
