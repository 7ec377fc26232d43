from itertools import combinations

import numpy as np
import pytest

from staymart.llm import queries
from staymart.llm.quality import SparseRows, fit_quality, score_quality
from staymart.sources.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_market):
    labels_df = read_table(spark, sample_market, "labels")
    held_out_df = queries.quality_scores(spark, sample_market).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    for label in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_linear_time_score_and_gradient_match_brute_force(spark):
    model = fit_quality(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    rng = np.random.default_rng(0)
    model.weights[:] = rng.normal(0, 0.3, model.weights.shape)
    rows = SparseRows(np.array([0, 6]), np.arange(6) * 11, rng.random(6))

    terms = (model.weights[:, rows.features] * rows.values).T
    expected = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert model.logits(rows)[0] == pytest.approx(expected)

    _, gradient = model.gradients(rows, np.zeros(1))
    for weight_index in ((0, 11), (3, 22)):
        loss_before = np.logaddexp(0, model.logits(rows)[0])
        model.weights[weight_index] += 1e-3
        numerical_gradient = (
            np.logaddexp(0, model.logits(rows)[0]) - loss_before
        ) / 1e-3
        assert gradient[weight_index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_learns_interaction_between_word_and_metadata(spark):
    # These four cases are not linearly separable.
    cases = [(word, source) for word in ("red", "tan") for source in ("a", "b")] * 100
    df = make_documents_df(
        spark, [(n, word, None, source) for n, (word, source) in enumerate(cases)]
    )
    labels = [int((word == "red") == (source == "a")) for word, source in cases]
    model = fit_quality(
        df, spark.createDataFrame(enumerate(labels), LABEL_SCHEMA), metadata=["source"]
    )
    assert [round(row.score) for row in score_quality(df, model).collect()] == labels


def test_handles_edge_case_rows_and_labels(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "score", "label", "categories"
    )
    label_rows = [(1, 1), (1, 1), (2, 1), (2, 0), (3, 0), (4, None), (None, 1), (99, 0)]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    model = fit_quality(df, labels_df, metadata=["size"], steps=40)
    rows = score_quality(df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in rows
    )
    assert rows[0].score == rows[1].score > rows[4].score == rows[5].score
    assert_conflicting_columns_preserved(rows)
    refit_model = fit_quality(df.repartition(4), labels_df, metadata=["size"], steps=40)
    assert np.array_equal(refit_model.weights, model.weights)


def test_scores_default_to_one_half_without_labels(spark):
    df = make_documents_df(spark, make_edge_case_rows())
    model = fit_quality(df, spark.createDataFrame([], LABEL_SCHEMA))
    assert {row.score for row in score_quality(df, model).collect()} == {0.5}
    assert score_quality(make_documents_df(spark, []), model).collect() == []
