"""Quality classifier tests. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table
from tickertone.llm import queries
from tickertone.llm.quality_model import (
    TrainingSettings,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_predicts_holdout_labels_on_sample_data(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    predictions_pdf = scores_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).toPandas()
    holdout_pdf = predictions_pdf[
        predictions_pdf.held_out & predictions_pdf.quality.notna()
    ]
    assert len(predictions_pdf) == 1000 and predictions_pdf.score.between(0, 1).all()
    assert (holdout_pdf.predicted == holdout_pdf.quality).groupby(
        holdout_pdf.quality
    ).mean().min() >= 0.9


def test_model_is_independent_of_holdout_labels_and_partitioning(spark):
    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(40)]
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    flipped_labels_df = labels_df.withColumn(
        "quality",
        F.expr("IF(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)"),
    )
    baseline_model = queries.train_quality_with_holdout(docs, labels_df)
    retrained_model = queries.train_quality_with_holdout(
        docs.repartition(5), flipped_labels_df
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, retrained_model.weights
    )


def test_rejects_repeated_unseen_word_and_scores_edge_case_rows(spark):
    texts = [
        generate_prose(doc_id, 80) if doc_id % 3 else f"junk{doc_id} " * 80
        for doc_id in range(90)
    ]
    rows = make_edge_case_rows(*texts, "unseen " * 200, generate_prose(1000, 200))
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    labels += [(1, 1), (2, None), (None, 0), (92, 1), (5000, 0)]
    model = train_quality_model(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        TrainingSettings(max_examples=70),
    )
    scored_rows = (
        score_quality(documents(spark, rows), model).select("doc_id", "score").collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[90] < 0.3 and scores[91] > 0.7 and scores[92] == scores[93] == scores[94]
    )


def test_model_without_training_examples_accepts_all_documents(spark):
    model = train_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_quality(
        documents(spark, [(1, "any")]), model
    ).first().score == pytest.approx(0.731, abs=0.001)
    assert score_quality(documents(spark, []), model).isEmpty()
