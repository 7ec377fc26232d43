"""Named queries that train, score and explain price models on a folder's detailed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.execution import checkpoint
from staymart.functions.parsing import parse_money
from staymart.models import attribution
from staymart.models.amenities import evaluate_amenity_features
from staymart.models.evaluation import cross_validate
from staymart.models.features import (
    NUMERIC_FEATURES,
    assign_folds,
    summarize_target,
    build_training_set,
)
from staymart.models.linear import fit_linear
from staymart.models.pricing import PriceModel, run_price_models
from staymart.models.trees import TreeModel, fit_boosted, fit_forest
from staymart.sources.tables import read_table
from staymart.storage import create_scratch_folder


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings_detailed")


def _load_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return build_training_set(_read_listings(spark, folder)).rows


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table: trimmed price, five numeric features and encoded room type."""
    return build_training_set(_read_listings(spark, folder), carry=["room_type"]).rows


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training table's row count and price statistics."""
    return summarize_target(_read_listings(spark, folder))


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training rows to the five reproducible, shuffled folds shared by all models."""
    return assign_folds(_load_training_rows(spark, folder))


def linear_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the least-squares baseline and return its coefficients."""
    return fit_linear(_load_training_rows(spark, folder)).coefficients()


def regression_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard error, significance and variance inflation of each baseline predictor."""
    return fit_linear(_load_training_rows(spark, folder)).diagnostics()


def forest_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest with fold 0 held out, and predict prices for all folds."""
    folds_df = assign_folds(_load_training_rows(spark, folder))
    df = checkpoint(folds_df.withColumn("held_out", col("fold") == 0).drop("fold"))
    return fit_forest(df.filter("NOT held_out")).predict(df)


def boosted_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit gradient-boosted trees on all training rows and return in-sample predictions."""
    df = _load_training_rows(spark, folder)
    return fit_boosted(df).predict(df)


def cross_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the linear, forest and boosted models with five-fold cross-validation."""
    return cross_validate(assign_folds(_load_training_rows(spark, folder)))


def _get_training_rows_and_model(
    spark: SparkSession, folder: str, model: str | None
) -> tuple[DataFrame, TreeModel]:
    if model is None:
        df = _load_training_rows(spark, folder)
        return df, fit_boosted(df)
    price_model = PriceModel.load(spark, model)
    return price_model.training_rows(_read_listings(spark, folder)), price_model.trees


def price_attributions(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Compute per-feature Shapley values for each prediction of the boosted model.

    `model` is the output folder of a previous `price_model_run`. If omitted, a new model is fitted.
    """
    return attribution.compute_attributions(
        *_get_training_rows_and_model(spark, folder, model)
    )


def attribution_importance(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Rank the boosted model's features by their mean absolute Shapley value.

    `model` is the output folder of a previous `price_model_run`. If omitted, a new model is fitted.
    """
    return attribution.compute_feature_importance(
        *_get_training_rows_and_model(spark, folder, model)
    )


def price_model_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare the three model families and save the refitted model with its feature importance."""
    return run_price_models(
        _read_listings(spark, folder), output or create_scratch_folder(spark, "models")
    )


def score_unpriced_listings(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Predict prices for listings with a missing price.

    `model` is the output folder of a previous `price_model_run`. If omitted, a new model is fitted.
    """
    listings = _read_listings(spark, folder)
    unpriced = listings.filter(parse_money("price").isNull()).select(
        "id", *NUMERIC_FEATURES, "room_type"
    )
    price_model = PriceModel.load(spark, model) if model else PriceModel.fit(listings)
    return price_model.suggest_prices(unpriced)


def amenity_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much indicator features for common amenities improve the boosted model."""
    return evaluate_amenity_features(_read_listings(spark, folder))
