"""End-to-end tests that the packed sequences reflect every stage of the corpus pipeline."""

from unittest.mock import patch

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.building import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    replace_random_words,
    random_text,
    write_input_table,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces
from tillhouse.llm import pii, plans
from tillhouse.llm.feistel import FeistelCipher

# The key and card number are dummy test values.
PSEUDONYM_KEY = "test key"
CARD = "4111111111111111"


@pytest.fixture(autouse=True)
def keyed(spark):
    with setting(spark, plans.PSEUDONYM_KEY_SETTING, PSEUDONYM_KEY):
        yield


def test_output_excludes_low_quality_docs_duplicates_and_pii(spark, tmp_path):
    passage = f"[{random_text(60, 1)}]"
    pii_text = f"{random_text(60, 5)} {CARD}"
    rows = [
        (1, random_text(200, 2) + passage),
        (2, replace_random_words(random_text(200, 2), 2, 0) + passage),
        (3, f"{random_text(100, 3)}:{passage}{random_text(100, 4)}"),
        (4, pii_text),
        (5, "buy now " * 50),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        "kept",
        "pii",
        "ids",
        "rejected_by",
    )
    packed_df = corpus_pipeline.run(spark, write_input_table(docs, tmp_path))
    expected = [
        rows[0],
        (3, f"{random_text(100, 3)}:{random_text(100, 4)}"),
        (4, pii.rewrite_text(pii_text, FeistelCipher(PSEUDONYM_KEY.encode()))[0]),
        *(EDGE_CASE_ROWS[index] for index in (3, 7, 9, 10, 12, 13)),
    ]
    pieces_df = packed_df.select("doc_id", "piece", "start", "length", "ids")
    assert sort_rows(pieces_df) == sort_rows(
        reference_pieces(expected, plans.PACKING_TOKENIZER, 2048)
    )


def test_stages_before_packing_preserve_document_schema(spark, small_data):
    docs = input_docs = plans.read_table(spark, small_data, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, small_data).toArrow())
        assert docs.dtypes == input_docs.dtypes
        assert (
            docs.filter("n_chars = length(text)").count()
            == docs.count()
            > input_docs.count() / 2
        )


def test_task_retries_do_not_change_output(spark, small_data):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("the machine went away")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with patch.object(dataframe_cls, "mapInArrow", flaky_map_in_arrow):
        result_with_retries = sort_rows(corpus_pipeline.run(spark, small_data))
    assert result_with_retries == sort_rows(corpus_pipeline.run(spark, small_data))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_table(make_documents_df(spark, []), tmp_path)
        ).collect()
        == []
    )
