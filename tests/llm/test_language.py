import numpy as np
import pytest

from staymart.llm import queries
from staymart.llm.language import (
    MAX_LANGUAGES,
    fit_languages,
    identify_language,
    filter_by_language,
)
from staymart.sources.tables import read_table
from tests.llm.support import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 100, language), language)
    for language in SYLLABLES
    for n in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(make_documents_df(spark, TRAINING_ROWS))


def test_identifies_language_of_held_out_documents(spark, sample_market):
    labels_df = read_table(spark, sample_market, "documents").select("doc_id", "lang")
    held_out_df = queries.language_id(spark, sample_market).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    mixed_text = (
        generate_text(0, 200, "de") + " " + generate_text(0, 2000, "ru").upper()
    )
    assert (
        identify_language(make_documents_df(spark, [(1, mixed_text)]), model)
        .first()
        .lang_pred
        == "ru"
    )


def test_model_is_normalized_and_independent_of_partitioning(spark, model):
    refit_model = fit_languages(make_documents_df(spark, TRAINING_ROWS).repartition(5))
    assert refit_model.languages == model.languages == ["de", "en", "ru"]
    assert np.array_equal(refit_model.log_probabilities, model.log_probabilities)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    df = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    tied_model = fit_languages(df)
    assert {row[-2:] for row in identify_language(df, tied_model).collect()} == {
        ("a", 0.5)
    }
    assert filter_by_language(df, tied_model).isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "score", "language"
    )
    model = fit_languages(df)
    rows = identify_language(df, model).collect()
    expected = ["en", "en", "de", "de", "und", "und", "und", "und", "en", "und", "en"]
    assert [row.lang_pred for row in rows] == expected
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)
    assert_conflicting_columns_preserved(rows)
    filtered_df = filter_by_language(df, model, ["de"])
    assert filtered_df.collect() == df.filter("doc_id = 2").collect()


def test_language_is_undetermined_without_usable_training_data(spark):
    for rows in ([], [(1, "123", "en"), (2, "text", None)]):
        model = fit_languages(make_documents_df(spark, rows))
        assert identify_language(
            make_documents_df(spark, [(1, "text")]), model
        ).first()[-2:] == ("und", 0)
        assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            make_documents_df(
                spark, [(n, "a", f"l{n}") for n in range(MAX_LANGUAGES + 1)]
            )
        )
