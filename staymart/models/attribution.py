"""Exact Shapley values for the predictions of a gradient-boosted model.

The value of a feature coalition is the model's expected output when splits on its features follow
the row, and other splits weight both branches by their training rows (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018).

Each leaf contributes its own value times one factor per feature: for a feature in the coalition,
whether the row is in the leaf's interval; for any other, the fraction of training rows that pass
its splits (the cover fraction). A leaf's Shapley values thus depend only on which intervals contain
the row, and are precomputed for each such bitmask. Explaining a row then takes one lookup per leaf.
Only features on a leaf's path affect it, so the table size depends on the tree count and depth.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, pandas_udf, struct

from staymart.execution import shuffle_partitions
from staymart.models.trees import TreeModel
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import desc_with_tie_breaker, get_top_rows
from staymart.storage import create_scratch_folder


class Leaves(NamedTuple):
    """Each leaf's weighted value, with its interval and cover fraction (`share`) per feature."""

    value: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    share: np.ndarray

    @property
    def base_value(self) -> float:
        """The value of the empty coalition, which is the mean prediction over the training rows."""
        return float(self.value @ self.share.prod(axis=1))

    @property
    def path_features(self) -> np.ndarray:
        """The split features on each leaf's path, padded to equal length with unused features."""
        is_unused = np.isinf(self.above) & np.isinf(self.at_most)
        max_path_features = (~is_unused).sum(axis=1).max(initial=1)
        return np.sort(
            np.argsort(is_unused, axis=1, kind="stable")[:, :max_path_features], axis=1
        )


def read_leaves(spark: SparkSession, model: TreeModel) -> Leaves:
    """Collect the leaves of all trees: at most 2^depth per tree, regardless of training set size.

    MLlib exposes a node's training weight only in a saved model, so it is saved and read back.
    """
    n_features = len(model.features)
    if model.ensemble is None:
        return Leaves(np.zeros(0), *np.zeros((3, 0, n_features)))
    model_path = f"{create_scratch_folder(spark, 'trees')}/model"
    model.ensemble.save(model_path)
    columns = [
        "treeID",
        "nodeData.*",
        "nodeData.split.*",
        "nodeData.impurityStats[0] AS weight",
    ]
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr(*columns)
        .drop("split")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    leaves = []

    def collect_leaves(node, tree_weight: float, lower, upper, cover) -> None:
        if node.leftChild < 0:
            leaves.append((tree_weight * node.prediction, lower, upper, cover))
            return
        is_split_feature = np.arange(n_features) == node.featureIndex
        threshold = node.leftCategoriesOrThreshold[0]
        for child_id, interval in (
            (
                node.leftChild,
                (
                    lower,
                    np.where(is_split_feature, np.minimum(upper, threshold), upper),
                ),
            ),
            (
                node.rightChild,
                (
                    np.where(is_split_feature, np.maximum(lower, threshold), lower),
                    upper,
                ),
            ),
        ):
            child = nodes[node.treeID, child_id]
            child_fraction = np.where(is_split_feature, child.weight / node.weight, 1)
            collect_leaves(child, tree_weight, *interval, cover * child_fraction)

    for tree_id, tree_weight in enumerate(model.ensemble.treeWeights):
        collect_leaves(
            nodes[tree_id, 0],
            tree_weight,
            *np.full((n_features, 3), [-np.inf, np.inf, 1.0]).T,
        )
    return Leaves(*map(np.array, zip(*leaves)))


def build_shapley_table(leaves: Leaves) -> np.ndarray:
    """Precompute Shapley values by leaf, bitmask and path feature. Bit f marks a row in interval f.

    A Shapley value is the expected marginal contribution when each other feature is included with
    probability t, integrated over t (Owen, 1972). Gaussian quadrature is exact for this polynomial.
    """
    cover = np.take_along_axis(leaves.share, leaves.path_features, axis=1)[:, None, :]
    n_path_features = cover.shape[2]
    in_interval = (
        np.arange(2**n_path_features)[:, None] >> np.arange(n_path_features)
    ) & 1
    integral = 0
    for node, weight in zip(
        *np.polynomial.legendre.leggauss((n_path_features + 1) // 2)
    ):
        factors = cover + (node + 1) / 2 * (in_interval - cover)
        integral += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
    return leaves.value[:, None, None] * (in_interval - cover) * integral


def _explain_distinct(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return each distinct feature combination with its count (`rows`), `base_value` and Shapley values."""
    spark = df.sparkSession
    leaves = read_leaves(spark, model)
    lookups = (
        leaves.above,
        leaves.at_most,
        leaves.path_features,
        build_shapley_table(leaves),
    )
    lookups_broadcast = spark.sparkContext.broadcast(lookups)
    phi_cols = [f"phi_{feature}" for feature in model.features]

    # Keep this UDF self-contained so that executors don't need this package installed.
    @pandas_udf(", ".join(f"{name} double" for name in phi_cols))
    def compute_shapley_values(features: pd.DataFrame) -> pd.DataFrame:
        lower, upper, paths, shapley_table = lookups_broadcast.value
        bitmasks = np.zeros(
            (len(features), len(shapley_table)),
            np.min_scalar_type(shapley_table.shape[1] - 1),
        )
        for feature, column in enumerate(features.to_numpy(float).T):
            bits = ((paths == feature) @ 2 ** np.arange(paths.shape[1])).astype(
                bitmasks.dtype
            )
            values, inverse_indices = np.unique(
                column[:, None], return_inverse=True, axis=0
            )
            in_interval = (values > lower[:, feature]) & (values <= upper[:, feature])
            bitmasks |= (in_interval * bits)[inverse_indices.ravel()]
        totals = np.zeros(features.shape)
        for path in np.unique(paths, axis=0):
            leaf_indices = np.flatnonzero((paths == path).all(axis=1))
            totals[:, path] += sum(
                shapley_table[leaf].take(bitmasks[:, leaf], axis=0)
                for leaf in leaf_indices
            )
        return pd.DataFrame(totals, columns=phi_cols)

    return (
        df.groupBy(*model.features)
        .agg(count("*").alias("rows"))
        # These rows are small but expensive to process, so prevent size-based partition coalescing.
        .repartition(shuffle_partitions(spark))
        .withColumn("base_value", lit(leaves.base_value))
        .withColumn("phi", compute_shapley_values(struct(*model.features)))
        .select(*model.features, "rows", "base_value", "phi.*")
    )


def compute_attributions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add `prediction` and its decomposition into `base_value` and one `phi_` column per feature."""
    return join_lookup(
        model.predict(df), _explain_distinct(df, model).drop("rows"), model.features
    )


def compute_feature_importance(df: DataFrame, model: TreeModel) -> DataFrame:
    """Rank the features by their mean absolute Shapley value over all rows, in price units."""
    stack_args = ", ".join(f"'{feature}', phi_{feature}" for feature in model.features)
    importances = (
        _explain_distinct(df, model)
        .selectExpr(
            "rows", f"stack({len(model.features)}, {stack_args}) AS (feature, phi)"
        )
        .groupBy("feature")
        .agg(
            expr("sum(abs(phi) * rows) / sum(rows) AS importance"),
            expr("sum(rows) AS n_rows"),
        )
    )
    return get_top_rows(
        importances, desc_with_tie_breaker("importance", "feature"), len(model.features)
    )
