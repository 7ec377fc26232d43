"""Measure how much amenity features improve the gradient-boosted price model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    expr,
    isnotnull,
)

from staymart.execution import checkpoint, run_concurrently, measure
from staymart.functions.json import parse_json_strings
from staymart.models.evaluation import SCORES_SCHEMA, FitFunction, score_held_out
from staymart.models.features import FEATURES, assign_folds, build_training_set
from staymart.models.trees import fit_boosted
from staymart.operators.columns import create_literal_table


def _find_common_amenities(df: DataFrame, min_percent: float) -> list[str]:
    """Return the amenities that appear in at least `min_percent` percent of the rows.

    At any row count, the result size is at most 100 / `min_percent` times the mean amenities per row.
    """
    # Append a null to every row's array, so the maximum count equals the row count.
    names = df.selectExpr("explode(array_append(amenities, NULL)) AS name")
    counts = checkpoint(names.groupBy("name").count())
    n_rows = counts.agg(F.max("count")).scalar()
    common_amenities = counts.filter(
        isnotnull("name") & (col("count") * 100 >= n_rows * min_percent)
    )
    return sorted(row.name for row in common_amenities.collect())


def evaluate_amenity_features(
    listings: DataFrame, min_percent: float = 1, fit: FitFunction = fit_boosted
) -> DataFrame:
    """Return the scores on fold 0 with and without a binary feature for each common amenity.

    `amenities` is a JSON array of names; any other text is treated as an empty array.
    """
    spark = listings.sparkSession
    parsed_amenities = coalesce(parse_json_strings("amenities"), array())
    training_df = build_training_set(listings, carry=["amenities"]).rows
    training_df = training_df.withColumn("amenities", array_distinct(parsed_amenities))
    common_amenities = _find_common_amenities(training_df, min_percent)
    # Encode the names as flags before the rows are shuffled into folds.
    amenity_flags = array(
        *(array_contains("amenities", name) for name in common_amenities)
    )
    folded = measure(assign_folds(training_df.withColumn("amenities", amenity_flags)))
    flag_cols = {
        f"amenity_{i}": expr(f"int(amenities[{i}])")
        for i in range(len(common_amenities))
    }
    encoded_df = folded.frame.withColumns(flag_cols)

    def evaluate_feature_set(feature_set: str, features: tuple[str, ...]) -> tuple:
        scores = score_held_out(encoded_df, 0, partial(fit, features=features))
        return feature_set, len(features), folded.rows, *scores

    feature_sets = {"base": FEATURES, "with_amenities": (*FEATURES, *flag_cols)}
    trials = [
        partial(evaluate_feature_set, name, features)
        for name, features in feature_sets.items()
    ]
    schema = f"feature_set string, n_features int, n_rows bigint, {SCORES_SCHEMA}"
    return create_literal_table(spark, run_concurrently(spark, trials), schema)
