"""Test that the toxicity classifier detects unlabeled and unseen toxic documents."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    write_input_table,
    with_conflicting_columns,
)
from tillhouse.llm import plans, toxicity
from tillhouse.sources.literals import create_literal_df

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnik", "zlorpish", "quarfle"]


def ids(spark, doc_ids):
    return create_literal_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_unlabeled_toxic_documents_are_not_treated_as_negatives(spark):
    toxic_rows = [
        (n, f"{random_text(20, n)} {INSULTS[n % 3]} {random_text(20, -n)}")
        for n in range(1, 301)
    ]
    clean_rows = [(n, random_text(40, n)) for n in range(301, 1001)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, toxic_rows + clean_rows), "positive", "markers"
    )
    # Only a fifth of the toxic documents are labeled positive.
    model = toxicity.train(docs_df, ids(spark, [*range(1, 61), 1, None]), prior=0.3)

    unseen_rows = [
        (1, "GROBNIK!"),
        (2, f"{random_text(30_000, 0)} zlorpishly zlorpish"),
        (3, "(quarfle)"),
    ]
    scored_rows = model.score(
        with_conflicting_columns(
            make_documents_df(spark, [*unseen_rows, *EDGE_CASE_ROWS]), "score"
        )
    ).collect()
    assert len(scored_rows) == len(unseen_rows) + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {1, 2, 3}
    flagged_df = model.score(docs_df).where("score >= 0.5").select("doc_id")
    assert sort_rows(flagged_df) == sort_rows((doc_id,) for doc_id, _ in toxic_rows)


def test_held_out_precision_and_recall(spark, large_data):
    labels = pq.read_table(f"{large_data}/labels.parquet").to_pandas()
    scores = plans.toxicity_scores(spark, large_data).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels, on="doc_id")
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives / held_out.predicted.sum() > 0.9
    assert true_positives / held_out.toxic.sum() > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels_df = plans.read_table(spark, medium_data, "labels")
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    write_input_table(labels_df.withColumn("toxic", flipped_label), tmp_path, "labels")
    flipped_dir = write_input_table(
        plans.read_table(spark, medium_data, "documents").repartition(3), tmp_path
    )
    before, after = (
        sort_rows(plans.toxicity_scores(spark, data_dir))
        for data_dir in (medium_data, flipped_dir)
    )
    assert before == after


def test_scores_equal_prior_without_labeled_positives(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.train(docs_df, ids(spark, [77]), prior=0.25).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.25] * len(EDGE_CASE_ROWS)
    )


def test_trains_on_single_positive_with_null_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.train(docs_df, ids(spark, [9001]), prior=0.1).score(docs_df)
    assert scored_df.where("score >= 0 AND score < 0.5").count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        toxicity.train(docs_df, ids(spark, []), prior=0.0).score(docs_df).collect()
        == []
    )
