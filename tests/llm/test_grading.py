"""Test ordinal regression by parameter recovery, and the grader by held-out accuracy."""

import os

import numpy as np
import pytest

from cropledger.llm import grading, jobs
from cropledger.llm.ordinal import SparseRows, fit_ordinal
from tests.llm.support import documents, generate_text


def test_recovers_weights_and_thresholds_for_five_grades():
    rng = np.random.default_rng(0)
    num_samples = 20_000
    weights = np.array([1.5, -1, 0])
    thresholds = np.array([-2, -0.5, 0.5, 2.5])
    features = rng.normal(size=(num_samples, 3))
    grades = thresholds.searchsorted(
        features @ weights + rng.logistic(size=num_samples)
    )
    rows = SparseRows(
        3 * np.arange(num_samples + 1),
        np.tile(np.arange(3), num_samples),
        features.ravel(),
    )
    model = fit_ordinal(rows, grades, levels=5, features=3, penalty=0.01)
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)
    assert (np.diff(model.chances_above(rows)) <= 0).all()


def test_grader_is_accurate_on_held_out_documents(spark):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    ratings_df = grading.ratings_from_labels(
        spark.read.parquet(f"{dataset_dir}/labels.parquet")
    )
    model = grading.fit_grader(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = ratings_df.filter("doc_id % 4 = 0").withColumnRenamed(
        "grade", "rating"
    )
    graded_pdf = (
        grading.with_grades(docs_df.join(held_out_df, "doc_id"), model)
        .drop("text")
        .toPandas()
    )
    assert (graded_pdf.grade == graded_pdf.rating).mean() > 0.94
    retention_rates = (
        (graded_pdf.tail_probability >= 0.5).groupby(graded_pdf.rating).mean()
    )
    assert (
        retention_rates[0] < 0.05
        and retention_rates[1] < 0.4
        and retention_rates[2] > 0.98
    )
    assert graded_pdf.groupby("rating").expected_grade.mean().is_monotonic_increasing


def test_training_sample_respects_row_and_entry_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(grading, "fit_ordinal", lambda rows, *_: samples.append(rows))
    docs_df = documents(spark, [(i, generate_text(50, i)) for i in range(400)])
    ratings_df = docs_df.selectExpr("doc_id", "doc_id % 3 AS grade")
    grading.fit_grader(docs_df, ratings_df, training_rows=30)
    grading.fit_grader(docs_df, ratings_df, training_entries=5000)
    assert len(samples[0].bounds) == 31 and 2500 < len(samples[1].features) < 7500


def test_grade_distribution_is_uniform_without_valid_ratings(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (None, None), (2, "")], "grade features values"
    )
    ratings_df = spark.createDataFrame(
        [(1, None), (2, 7), (9, 0), (None, 1)], ["doc_id", "grade"]
    )
    graded_pdf = grading.with_grades(
        docs_df, grading.fit_grader(docs_df, ratings_df)
    ).toPandas()
    assert list(graded_pdf.expected_grade) == pytest.approx([1] * 4, abs=0.01)
    assert list(graded_pdf.tail_probability) == pytest.approx([1 / 3] * 4, abs=0.01)


def test_job_grades_every_document(spark, corpus_dir):
    graded_pdf = jobs.grade_documents(spark, corpus_dir).toPandas()
    assert (
        len(graded_pdf) == spark.read.parquet(f"{corpus_dir}/documents.parquet").count()
    )
    assert (
        graded_pdf.expected_grade.between(0, 2).all()
        and (graded_pdf.kept == (graded_pdf.grade == 2)).all()
    )
