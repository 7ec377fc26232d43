"""Evaluate price models on held-out data."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from staymart.execution import checkpoint, run_concurrently
from staymart.models.linear import LinearModel, fit_linear
from staymart.models.trees import TreeModel, fit_boosted, fit_forest
from staymart.operators.columns import create_literal_table
from staymart.operators.ordering import nulls_last, get_top_rows

FitFunction = Callable[[DataFrame], LinearModel | TreeModel]

# Start the slowest model first, so that the others train while it is still running.
MODEL_FAMILIES: Mapping[str, FitFunction] = {
    "boosted": fit_boosted,
    "forest": fit_forest,
    "linear": fit_linear,
}

SCORES_SCHEMA = "n_test bigint, mae double, rmse double, r2 double"


def score_held_out(folded: DataFrame, fold: int, fit: FitFunction) -> tuple:
    """Train on the other folds and compute this fold's `SCORES_SCHEMA` metrics in one prediction pass."""
    is_held_out = col("fold") == fold
    predictions = fit(folded.filter(~is_held_out)).predict(folded.filter(is_held_out))
    return (
        predictions.selectExpr("price", "prediction - price AS error")
        .selectExpr(
            "count(*)",
            "avg(abs(error))",
            "greatest(sqrt(avg(error * error)), avg(abs(error)))",
            "if(min(price) < max(price), 1 - try_divide(avg(error * error), var_pop(price)), NULL)",
        )
        .first()
    )


def cross_validate(
    folded: DataFrame, families: Mapping[str, FitFunction] = MODEL_FAMILIES
) -> DataFrame:
    """Return the held-out scores of each model family on each non-empty `fold`.

    Models are fitted concurrently, because a single fit leaves the cluster idle between passes.
    """
    spark = folded.sparkSession
    folded = checkpoint(folded)
    fold_sizes = dict(folded.groupBy("fold").count().collect())
    n_rows = sum(fold_sizes.values())
    trials = [(name, fold) for name in families for fold in sorted(fold_sizes)]
    jobs = [
        partial(score_held_out, folded, fold, families[name]) for name, fold in trials
    ]
    rows = [
        (name, fold, n_rows, n_rows - fold_sizes[fold], *scores)
        for (name, fold), scores in zip(trials, run_concurrently(spark, jobs))
    ]
    schema = f"model string, fold int, n_rows bigint, n_train bigint, {SCORES_SCHEMA}"
    return create_literal_table(spark, rows, schema)


def compare_models(
    fold_scores: DataFrame, num_families: int = len(MODEL_FAMILIES)
) -> DataFrame:
    """Average each family's scores over the folds, unweighted, and rank by mean absolute error."""
    mean_scores = fold_scores.groupBy("model", "n_rows").agg(
        *(avg(metric).alias(metric) for metric in ("mae", "rmse", "r2"))
    )
    ranked = get_top_rows(mean_scores, nulls_last("mae", "model"), num_families)
    return ranked.select(
        *mean_scores.columns, "position", (col("position") == 1).alias("is_best")
    )
