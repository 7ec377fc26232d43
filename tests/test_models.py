"""Validate price models against NumPy, brute-force references and held-out data."""

import math
from contextlib import suppress
from functools import partial
from itertools import combinations
from threading import Barrier, BrokenBarrierError

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, lit

from staymart.execution import checkpoint, run_concurrently
from staymart.models import attribution, queries
from staymart.models.amenities import evaluate_amenity_features
from staymart.models.evaluation import cross_validate, score_held_out
from staymart.models.features import FEATURES, NUMERIC_FEATURES
from staymart.models.linear import fit_linear
from staymart.models.pricing import PriceModel, run_price_models
from staymart.models.trees import fit_boosted, fit_forest
from staymart.operators.columns import create_literal_table
from staymart.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_rows

SHAPLEY_COLUMNS = [f"phi_{feature}" for feature in FEATURES]
# A small model for tests that do not depend on accuracy.
fit_small_boosted = partial(fit_boosted, trees=4, depth=4)


@pytest.fixture(scope="module")
def folded(spark, sample_market):
    return checkpoint(queries.fold_assignment(spark, sample_market))


def build_design_matrix(pdf) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)]])


def least_squares(x: np.ndarray, y) -> np.ndarray:
    return np.linalg.lstsq(x, y)[0]


def two_tailed_p_value(t: float, dof: int) -> float:
    """Compute the two-tailed Student's t p-value using Gauss-Legendre quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    tail_area, half_area = (
        weights @ (1 + (start + 15 * (nodes + 1)) ** 2 / dof) ** (-(dof + 1) / 2)
        for start in (abs(t), 0)
    )
    return tail_area / half_area


def test_folds_are_balanced_and_preserve_all_rows(spark, sample_market, folded):
    training_df = queries.model_features(spark, sample_market).drop("room_type")
    assert_same_rows(folded.drop("fold"), training_df)
    pdf = folded.toPandas()
    assert sorted(pdf.fold.unique()) == [0, 1, 2, 3, 4]
    for _, fold_pdf in pdf.groupby("fold"):
        assert abs(len(fold_pdf) - len(pdf) / 5) <= 2 * math.sqrt(len(pdf))
        for name in ("id", "price"):
            assert abs(
                (fold_pdf[name] <= pdf[name].median()).mean() - 0.5
            ) < 2 / math.sqrt(len(fold_pdf))


def test_ols_coefficients_and_diagnostics_match_numpy(spark, sample_market, folded):
    pdf = folded.toPandas()
    x = build_design_matrix(pdf)
    y = pdf.price.to_numpy()
    coefficients = least_squares(x, y)
    residuals = y - x @ coefficients
    r2 = float(1 - residuals.var() / y.var())
    terms = zip(["intercept", *FEATURES], coefficients.tolist())
    expected = [(term, coefficient, len(y), r2) for term, coefficient in terms]
    assert_same_rows(queries.linear_price_model(spark, sample_market), expected)

    diagnostics_pdf = queries.regression_diagnostics(spark, sample_market).toPandas()
    dof = len(y) - 7
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(x.T @ x)) * (residuals @ residuals) / dof
    )
    assert diagnostics_pdf.std_error.to_numpy() == pytest.approx(std_errors[1:])
    assert diagnostics_pdf.t_statistic.to_numpy() == pytest.approx(
        (coefficients / std_errors)[1:]
    )
    for col_index, row in enumerate(diagnostics_pdf.itertuples(), start=1):
        feature = x[:, col_index]
        other_features = np.delete(x, col_index, axis=1)
        feature_residuals = feature - other_features @ least_squares(
            other_features, feature
        )
        assert row.vif == pytest.approx(feature.var() / feature_residuals.var())
        assert row.p_value == pytest.approx(
            two_tailed_p_value(row.t_statistic, dof), abs=1e-12
        )


def test_collinear_features_fit_with_null_diagnostics(spark):
    columns = ("id AS a", "3 * id + 1 AS b", "0.1D AS c", "5D + 2 * id AS price")
    df = spark.range(50).selectExpr(*columns)
    model = fit_linear(df, "abc")
    assert model.r2 == 1
    assert model.predict(df).where("abs(prediction - price) > 1e-9").isEmpty()
    assert to_sorted_rows(model.diagnostics()) == [
        (name, *[None] * 5) for name in "abc"
    ]
    assert_same_rows(
        fit_linear(df, "a").diagnostics(), [("a", 2.0, 0.0, None, None, 1.0)]
    )
    assert fit_linear(df.withColumn("price", lit(0.1)), "a").r2 is None


def test_cross_validation_excludes_test_fold_from_training(folded):
    pdf, expected = folded.toPandas(), []
    for fold, test in pdf.groupby("fold"):
        train = pdf[pdf.fold != fold]
        errors = (
            build_design_matrix(test)
            @ least_squares(build_design_matrix(train), train.price)
            - test.price
        )
        mse = (errors**2).mean()
        scores = errors.abs().mean(), math.sqrt(mse), 1 - mse / test.price.var(ddof=0)
        expected.append(
            ("linear", fold, len(pdf), len(train), len(test), *map(float, scores))
        )
    assert_same_rows(cross_validate(folded, {"linear": fit_linear}), expected)


@pytest.mark.parametrize(
    "fit", [fit_forest, partial(fit_boosted, bins=32, min_leaf_rows=20)]
)
def test_full_size_ensembles_are_comparable_to_ols_on_held_out_data(folded, fit):
    _, baseline_mae, _, _ = score_held_out(folded, 0, fit_linear)
    _, mae, rmse, r2 = score_held_out(folded, 0, fit)
    assert mae <= 1.05 * baseline_mae and mae <= rmse and r2 > 0.4


def test_boosting_without_min_leaf_size_is_comparable_to_ols_on_held_out_data(folded):
    _, baseline_mae, _, _ = score_held_out(folded, 0, fit_linear)
    assert score_held_out(folded, 0, fit_boosted)[1] <= 1.25 * baseline_mae


def test_boosting_fits_small_high_price_group_at_least_as_well_as_ols(spark):
    df = spark.range(1200).selectExpr(
        "if(id < 18, 12, 2) AS accommodates",
        "if(id < 18, 6, 1) AS bedrooms",
        *(f"pmod(hash(id, '{name}'), 30) AS {name}" for name in FEATURES[2:]),
        "if(id < 18, 9000D, 800 + pmod(hash(id), 401)) AS price",
    )
    boosted_mse, linear_mse = (
        fit(df).predict(df).selectExpr("avg(pow(prediction - price, 2))").first()[0]
        for fit in (fit_boosted, fit_linear)
    )
    assert boosted_mse <= linear_mse


def test_more_bins_allow_finer_splits(spark):
    df = spark.range(200).selectExpr("id AS x", "if(id < 3, 9D, 1D) AS price")
    error_counts = [
        fit_boosted(df, "x", 1, bins=bins)
        .predict(df)
        .where("prediction != price")
        .count()
        for bins in (8, 256)
    ]
    assert error_counts[0] > error_counts[1] == 0


@pytest.mark.parametrize("count", [1, 2, 19])
def test_forest_bootstraps_small_datasets(spark, count):
    df = spark.range(count).selectExpr("id AS x", "100D + 10 * id AS price")
    model = fit_forest(df, "x")
    assert len({tree.predict(Vectors.dense(0)) for tree in model.ensemble.trees}) > 1
    predictions = model.predict(df).toPandas().prediction
    inclusive = "both" if count == 1 else "neither"
    assert predictions.between(100, 100 + 10 * (count - 1), inclusive).all()


def test_training_partitioning_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    df = spark.range(13_000).selectExpr("id % 97 AS x", "double(id % 89) AS price")
    expected = to_sorted_rows(fit_forest(df, "x", trees=3, depth=2).predict(df))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert to_sorted_rows(fit_forest(df, "x", trees=3, depth=2).predict(df)) == expected


def test_forest_on_large_input_builds_same_trees_with_lower_memory_limit(
    spark, monkeypatch
):
    columns = (
        "id % 251 AS x",
        "id % 241 AS y",
        "double(x * y + pmod(hash(id), 100)) AS price",
    )
    df = spark.range(260_000).selectExpr(*columns)
    # Each tree's deepest level needs 1.4 MB, so all three cannot fit in a single 2 MB pass.
    low_memory_forest = fit_forest(df, "xy", trees=3, bins=256).ensemble
    assert low_memory_forest.getMaxMemoryInMB() == 2
    monkeypatch.setattr("staymart.models.trees._NARROW_PASS_ROWS", 260_000)
    high_memory_forest = fit_forest(df, "xy", trees=3, bins=256).ensemble
    assert high_memory_forest.getMaxMemoryInMB() == 256
    assert (
        low_memory_forest.toDebugString.splitlines()[1:]
        == high_memory_forest.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("trees, together", [(2, True), (3, False)])
def test_forest_concurrency_is_limited_only_for_large_bootstrap_samples(
    spark, monkeypatch, trees, together
):
    df = spark.range(50).selectExpr("id AS x", "double(id) AS price")
    barrier = Barrier(3, timeout=120 if together else 5)
    original_fit = RandomForestRegressor.fit

    def fit_after_barrier(forest, training_df):
        with suppress(BrokenBarrierError):
            barrier.wait()
        return original_fit(forest, training_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_after_barrier)
    monkeypatch.setattr("staymart.models.trees._MAX_SHARED_COUNTS", 100, raising=False)
    run_concurrently(spark, [partial(fit_forest, df, "x", trees, depth=1)] * 3)
    assert barrier.broken != together


@pytest.mark.parametrize("fit", [fit_small_boosted, partial(fit_forest, trees=5)])
def test_fit_is_independent_of_input_partitioning(folded, fit):
    assert_same_rows(
        fit(folded).predict(folded), fit(folded.repartition(5)).predict(folded)
    )


def test_shapley_values_match_brute_force(folded, tmp_path):
    model = fit_boosted(folded, trees=6)
    model.ensemble.save(f"{tmp_path}/model")
    node_rows = pq.read_table(f"{tmp_path}/model/data").to_pylist()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }
    shap_pdf = attribution.compute_attributions(folded, model).toPandas()
    x_train = shap_pdf[list(FEATURES)].to_numpy(float)

    def expected_value(
        tree_id: int, node_id: int, row, coalition, node_samples
    ) -> float:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        feature = node["split"]["featureIndex"]
        (threshold,) = node["split"]["leftCategoriesOrThreshold"]
        left_mask = node_samples[:, feature] <= threshold
        left_weight = (
            float(row[feature] <= threshold)
            if feature in coalition
            else left_mask.mean()
        )
        branches = (
            ("leftChild", left_weight, left_mask),
            ("rightChild", 1 - left_weight, ~left_mask),
        )
        return sum(
            weight
            * expected_value(tree_id, node[child], row, coalition, node_samples[mask])
            for child, weight, mask in branches
            if weight
        )

    tree_weights = list(enumerate(model.ensemble.treeWeights))
    coalitions = [
        frozenset(coalition)
        for size in range(7)
        for coalition in combinations(range(6), size)
    ]
    for row_index in (0, 700):
        payoffs = {
            coalition: sum(
                w * expected_value(t, 0, x_train[row_index], coalition, x_train)
                for t, w in tree_weights
            )
            for coalition in coalitions
        }
        expected = [
            sum(
                (payoffs[s | {f}] - payoffs[s]) / math.comb(5, len(s)) / 6
                for s in coalitions
                if f not in s
            )
            for f in range(6)
        ]
        assert shap_pdf[SHAPLEY_COLUMNS].iloc[row_index].tolist() == pytest.approx(
            expected
        )

    assert len(shap_pdf) == folded.count()
    assert np.allclose(shap_pdf.base_value, shap_pdf.prediction.mean(), rtol=1e-10)
    assert np.allclose(
        shap_pdf.base_value + shap_pdf[SHAPLEY_COLUMNS].sum(axis=1), shap_pdf.prediction
    )
    mean_abs_shap = (
        shap_pdf[SHAPLEY_COLUMNS].abs().mean().sort_values(ascending=False).items()
    )
    ranking = [
        (rank, name[4:], mean, len(shap_pdf))
        for rank, (name, mean) in enumerate(mean_abs_shap, start=1)
    ]
    assert_same_rows(attribution.compute_feature_importance(folded, model), ranking)


def test_attributions_support_many_features(spark):
    features = [f"x{n}" for n in range(24)]
    df = spark.range(600).selectExpr(
        *(f"pmod(hash(id, '{x}'), 5) AS {x}" for x in features)
    )
    df = df.withColumns(
        {"x23": lit(1), "price": expr(f"1D + {' + '.join(features[:12])}")}
    )
    shap_pdf = attribution.compute_attributions(
        df, fit_boosted(df, features, trees=5)
    ).toPandas()
    assert np.allclose(
        shap_pdf.filter(regex="phi_|base").sum(axis=1), shap_pdf.prediction
    )
    assert all(
        shap_pdf[f"phi_{name}"].corr(shap_pdf[name]) > 0.5 for name in features[:12]
    )
    assert not shap_pdf.phi_x23.any()


@pytest.mark.parametrize("copies", [1, 30])
def test_attributions_are_zero_for_constant_data(spark, copies):
    df = spark.range(copies).selectExpr(
        *(f"1 AS {name}" for name in FEATURES), "8D AS price"
    )
    shap_df = attribution.compute_attributions(df, fit_small_boosted(df))
    result_df = shap_df.select("prediction", "base_value", *SHAPLEY_COLUMNS)
    assert to_sorted_rows(result_df) == [(8, 8, *[0] * 6)] * copies
    assert fit_forest(df, trees=20).predict(df).first().prediction == pytest.approx(8)


def test_run_price_models_persists_model_that_scores_new_listings(
    spark, sample_market, tmp_path
):
    listings_df = read_table(spark, sample_market, "listings_detailed")
    model_families = {"boosted": fit_small_boosted, "linear": fit_linear}
    best, second_best = (
        run_price_models(listings_df, str(tmp_path), model_families)
        .sort("position")
        .collect()
    )
    scores_pdf = read_table(spark, str(tmp_path), "fold_scores").toPandas()
    assert (best.is_best, second_best.is_best) == (
        True,
        False,
    ) and best.mae < second_best.mae
    assert best.rmse == pytest.approx(
        scores_pdf[scores_pdf.model == best.model].rmse.mean()
    )
    assert read_table(spark, str(tmp_path), "feature_importance").count() == 6

    schema = (
        ", ".join(f"{name} double" for name in NUMERIC_FEATURES) + ", room_type string"
    )
    new_rows = [
        (*[2.0] * 5, "Private room"),
        (*[2.0] * 5, "Igloo"),
        (*[None] * 5, "Private room"),
    ]
    new_listings_df = create_literal_table(spark, new_rows, schema)
    suggestions_df = PriceModel.load(spark, str(tmp_path)).suggest_prices(
        new_listings_df
    )
    flags_df = suggestions_df.selectExpr("scorable", "prediction > 0")
    assert to_sorted_rows(flags_df) == [(False, None), (False, None), (True, True)]
    refitted_model = PriceModel.fit(listings_df, fit_small_boosted)
    assert_same_rows(suggestions_df, refitted_model.suggest_prices(new_listings_df))

    importance_df = queries.attribution_importance(
        spark, sample_market, model=str(tmp_path)
    )
    assert_same_rows(
        importance_df, read_table(spark, str(tmp_path), "feature_importance")
    )
    features_df = queries.model_features(spark, sample_market).drop("room_type")
    shap_df = queries.price_attributions(spark, sample_market, model=str(tmp_path))
    assert_same_rows(
        shap_df, attribution.compute_attributions(features_df, refitted_model.trees)
    )


def test_predictive_amenity_feature_reduces_mae(spark):
    # Synthetic data: a pool triples the price, and only listing 1 has a sauna.
    amenities_expr = """CASE WHEN id = 1 THEN '["Sauna", "Sauna", "Sauna", "Sauna", "Sauna"]'
        WHEN id % 2 = 0 THEN '["Pool", "Lift"]' WHEN id % 3 = 0 THEN '["Pool"' END"""
    listings_df = spark.range(400).selectExpr(
        "id",
        *(f"id % 5 AS {name}" for name in NUMERIC_FEATURES),
        "'Room' AS room_type",
        "if(id % 2 = 0, '$300', '$100') AS price",
        f"{amenities_expr} AS amenities",
    )
    baseline, with_amenities = evaluate_amenity_features(
        listings_df, fit=fit_small_boosted
    ).collect()
    assert (baseline.n_features, with_amenities.n_features, baseline.n_rows) == (
        6,
        8,
        400,
    )
    assert (
        baseline.n_test == with_amenities.n_test
        and with_amenities.mae < 1 < 90 < baseline.mae
    )
