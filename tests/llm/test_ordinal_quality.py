from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortframe.llm import ordinal_quality
from cohortframe.llm.ordinal_quality import (
    OrdinalModel,
    cumulative_link_loss,
    grade_documents,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_words,
    table,
)

RATINGS_SCHEMA = {"doc_id": pa.int64(), "grade": pa.int64()}
GRADES = (1, 2, 3, 5)


def generate_graded_text(rng, grade, n_words=100):
    """Generate synthetic text in which lower grades contain more filler words."""
    words = generate_words(rng, n_words) + ["blah"] * (
        n_words * {1: 40, 2: 16, 3: 4, 5: 0}[grade] // 100
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng, grades = Random(9), GRADES * 60
    docs = documents(
        spark,
        [*(generate_graded_text(rng, grade) for grade in grades), *EDGE_CASE_TEXTS],
    )
    edge_case_ratings = [(0, 5), (None, 1), (1, None), (240, 1), (241, 1)]
    return train_quality_model(
        docs, table(spark, [*enumerate(grades), *edge_case_ratings], RATINGS_SCHEMA)
    )


def test_cumulative_link_loss_and_gradients_match_numerical_reference():
    rng = np.random.default_rng(0)
    params = np.append(rng.normal(size=20), [-1.0, 0.2, 1.5])
    ranks = rng.integers(0, 4, 20)

    def reference_loss(params):
        probs = -np.diff(
            OrdinalModel(np.arange(4), params[20:], np.zeros(0), np.zeros(0)).tails(
                params[:20]
            )
        )
        return -np.log(probs[np.arange(20), ranks]).sum()

    loss, *gradients = cumulative_link_loss(params[:20], params[20:], ranks)
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradients) == pytest.approx(
        [
            (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(23)
        ],
        abs=1e-5,
    )


def test_active_set_fit_matches_dense_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(1), 2.0
    dense = rng.random((150, 8)) * (rng.random((150, 8)) < 0.5)
    ranks = np.searchsorted([-1, 1], dense[:, :3] @ [4, -4, 2] + rng.logistic(size=150))
    weights, thresholds = np.zeros(8), np.array([-1.0, 1.0])
    for _ in range(10_000):
        cutpoints = np.array([-50, *thresholds, 50])
        upper, lower = (
            1 / (1 + np.exp(cutpoints[rank] - dense @ weights))
            for rank in (ranks, ranks + 1)
        )
        upper_grad, lower_grad = (
            tail * (1 - tail) / (upper - lower) for tail in (upper, lower)
        )
        updated_weights = weights + 0.01 * (upper_grad - lower_grad) @ dense
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.01 * penalty, 0
        )
        thresholds -= (
            0.01
            * (
                np.bincount(ranks, upper_grad, 4)
                - np.bincount(ranks + 1, lower_grad, 4)
            )[1:3]
        )
    matrix = ordinal_quality._CooMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    fitted = np.concatenate(ordinal_quality._fit_active_set(matrix, ranks, penalty))
    assert fitted == pytest.approx([*weights, *thresholds], abs=0.01) and 0 in weights


def test_fit_reports_non_convergence_after_max_passes(caplog, monkeypatch):
    rng, grades = Random(12), np.array(GRADES * 40)
    texts = pa.chunked_array([[generate_graded_text(rng, grade) for grade in grades]])
    assert (
        ordinal_quality.fit_ordinal_model(texts, grades, 0.5).converged
        and not caplog.text
    )
    monkeypatch.setattr(ordinal_quality, "_STEPS_PER_PASS", 3)
    assert not ordinal_quality.fit_ordinal_model(
        texts, grades, 0.5, most_passes=2
    ).converged
    assert "not converged after 2 passes" in caplog.text


def test_predicts_held_out_grades_regardless_of_text_length(spark, model):
    rng, grades = Random(10), GRADES * 26
    texts = [
        generate_graded_text(rng, grade, 100_000 if i < 4 else 100)
        for i, grade in enumerate(grades)
    ]
    actual = collect_sorted_by_id(
        grade_documents(documents(spark, texts), model, least_grade=3)
    )
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [abs(row["expected_grade"] - grade) for row, grade in zip(actual, grades)]
        )
        < 0.15
    )
    assert [row["kept"] for row in actual] == [grade >= 3 for grade in grades]


def test_grading_preserves_all_rows_and_leaves_blank_texts_ungraded(spark, model):
    actual = collect_sorted_by_id(
        grade_documents(documents(spark, EDGE_CASE_TEXTS), model, least_grade=1)
    )
    assert [(row["tail_probability"], row["kept"]) for row in actual] == [
        (None, False)
    ] * 3 + [(1.0, True)] * 4
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            grade_documents(make_edge_case_id_docs(spark, "text"), model, 3)
        )
    ] == [1, 1, 2, 2, None]
    assert grade_documents(documents(spark, []), model, 3).count() == 0


@pytest.mark.parametrize(("ratings", "expected"), [([], None), ([(1, 4), (2, 4)], 4.0)])
def test_model_keeps_all_texts_when_ratings_are_insufficient(spark, ratings, expected):
    docs = make_edge_case_id_docs(spark, "text")
    graded_df = grade_documents(
        docs,
        train_quality_model(docs, table(spark, ratings, RATINGS_SCHEMA)),
        least_grade=3,
    )
    assert {(row["expected_grade"], row["kept"]) for row in graded_df.collect()} == {
        (expected, True)
    }


def test_unmatched_ratings_do_not_count_toward_sample_size(spark, caplog):
    rng, grades = Random(11), GRADES * 10
    docs = documents(spark, [generate_graded_text(rng, grade, 50) for grade in grades])
    ratings = table(spark, enumerate(grades), RATINGS_SCHEMA)
    unmatched_ratings = spark.range(1000, 100_000).selectExpr(
        "id AS doc_id", "1 AS grade"
    )
    baseline, with_unmatched = (
        train_quality_model(docs, df, 30)
        for df in (ratings, ratings.union(unmatched_ratings))
    )
    assert (
        len(baseline.weights)
        and baseline.weights.tolist() == with_unmatched.weights.tolist()
        and not caplog.text
    )
    train_quality_model(docs, unmatched_ratings)
    assert "keeps every text" in caplog.text
