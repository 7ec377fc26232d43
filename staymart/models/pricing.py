"""Price model training job and a persistable model for scoring new listings."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staymart.execution import checkpoint, run_concurrently
from staymart.models import attribution
from staymart.models.evaluation import (
    MODEL_FAMILIES,
    FitFunction,
    compare_models,
    cross_validate,
)
from staymart.models.features import FEATURES, assign_folds, build_training_set
from staymart.models.trees import TreeModel, fit_boosted
from staymart.operators.columns import union_all
from staymart.operators.lookup import join_lookup
from staymart.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceModel:
    """A gradient-boosted tree model and the room type encoding it was trained with."""

    trees: TreeModel
    room_codes: DataFrame

    @classmethod
    def fit(
        cls, listings: DataFrame, fit_fn: FitFunction = fit_boosted
    ) -> "PriceModel":
        training_set = build_training_set(listings)
        return cls(fit_fn(training_set.rows), training_set.room_codes.frame)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceModel":
        tree_model = TreeModel(
            FEATURES, GBTRegressionModel.load(f"{folder}/boosted_trees")
        )
        return cls(tree_model, checkpoint(read_table(spark, folder, "room_codes")))

    def save(self, folder: str) -> None:
        self.trees.ensemble.write().overwrite().save(f"{folder}/boosted_trees")
        write_table(self.room_codes, folder, "room_codes")

    def training_rows(self, listings: DataFrame) -> DataFrame:
        """Build training rows using this model's encoding, dropping unseen room types."""
        df = build_training_set(listings, carry=["room_type"]).rows
        encoded = join_lookup(
            df.drop("room_type_enc"), self.room_codes, ["room_type"], how="inner"
        )
        return encoded.select(*df.drop("room_type").columns)

    def suggest_prices(self, listings: DataFrame) -> DataFrame:
        """Add `scorable` and `prediction` (null for missing features or unseen room types)."""
        is_complete = " AND ".join(
            f"{feature} IS NOT NULL" for feature in self.trees.features
        )
        encoded = join_lookup(listings, self.room_codes, ["room_type"])
        encoded = encoded.withColumn("scorable", expr(is_complete))
        dfs = [
            self.trees.predict(encoded.filter("scorable")),
            encoded.filter("NOT scorable"),
        ]
        return union_all(dfs).drop("room_type_enc")


def run_price_models(
    listings: DataFrame,
    output: str,
    families: Mapping[str, FitFunction] = MODEL_FAMILIES,
) -> DataFrame:
    """Cross-validate the model families, and refit and explain the boosted model on all rows.

    Overwrites `fold_scores`, `model_comparison`, `feature_importance` and the `PriceModel` in
    `output`, and returns the model comparison.
    """
    training_set = build_training_set(listings)
    df = checkpoint(training_set.rows)

    def evaluate_models() -> DataFrame:
        scores = write_table(
            cross_validate(assign_folds(df), families), output, "fold_scores"
        )
        return write_table(
            compare_models(scores, len(families)), output, "model_comparison"
        )

    def refit_and_explain() -> None:
        model = families["boosted"](df)
        write_table(
            attribution.compute_feature_importance(df, model),
            output,
            "feature_importance",
        )
        if model.ensemble is not None:
            PriceModel(model, training_set.room_codes.frame).save(output)

    comparison, _ = run_concurrently(
        listings.sparkSession, [evaluate_models, refit_and_explain]
    )
    logger.info(
        "Stored the price model, its scores and its feature importance in %s.", output
    )
    return comparison
