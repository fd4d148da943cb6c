"""Tests for the quality classifier on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from clickloom.llm import quality_classifier, queries
from clickloom.llm.quality_classifier import (
    Training,
    fit_quality_model,
    keep_good_documents,
    score_documents,
)
from clickloom.llm.storage import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(10)
    # Documents with even IDs are synthetic low-quality text.
    rows = [
        (n, generate_text(rng, 40).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(100, 300)
    ]
    labels = [(n, n % 2) for n in range(100, 200)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (100, 0),
    ]
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), *rows, rows[0]],
        "score",
        "features",
        "is_good",
        "quality",
    )
    return docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)


def test_held_out_recall_meets_threshold_for_both_classes(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    eval_df = scored_df.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    recall = dict(eval_df.groupBy("quality").agg(accuracy).collect())
    assert recall[1] >= 0.98 and recall[0] >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    docs_df, labels_df = labelled
    flipped = when(queries._is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    models = []
    for name, df in (
        ("true", labels_df),
        ("flipped", labels_df.withColumn("quality", flipped)),
    ):
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        models.append(queries.fit_on_training_split(docs_df, f"{tmp_path}/{name}"))
    assert models[0].weights.any() and np.array_equal(
        models[0].weights, models[1].weights
    )


def test_scores_edge_cases_and_drops_low_quality_documents(labelled):
    docs_df, labels_df = labelled
    model = fit_quality_model(docs_df, labels_df)
    scored_rows = score_documents(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.filter("doc_id >= 200").collect()} == set(
        range(201, 300, 2)
    )


def test_training_sample_respects_size_limits(labelled):
    _, _, classes = quality_classifier._sample_training_data(
        *labelled, "quality", Training(max_examples=10)
    )
    assert len(classes) == 10
    _, offsets, _ = quality_classifier._sample_training_data(
        *labelled, "quality", Training(max_indicators=500)
    )
    assert 500 <= offsets[-1] < 500 + np.diff(offsets).max()


def test_dual_coordinate_descent_finds_max_margin():
    # With x = 2 e0 (positive example) and x = e1 (negative), the optimum can be derived by hand.
    ratios = np.zeros(quality_classifier._FEATURES)
    ratios[:2] = 2, 1
    weights, bias = quality_classifier._dual_coordinate_descent(
        np.array([0, 1]),
        np.arange(3),
        ratios,
        np.array([1.0, -1.0]),
        Training(tolerance=1e-9),
    )
    assert (*weights[:2], bias) == pytest.approx((2 / 3, -2 / 3, -1 / 3))


def test_empty_training_set_keeps_all_documents(spark, labelled):
    docs_df, labels_df = labelled
    model = fit_quality_model(documents(spark, []), labels_df)
    assert score_documents(documents(spark, []), model).collect() == []
    assert {
        (row.score, row.predicted) for row in score_documents(docs_df, model).collect()
    } == {(0.5, 1)}
