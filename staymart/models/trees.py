"""Random forest and gradient-boosted tree price models, with distributed training in MLlib."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import count
from threading import Semaphore

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from staymart.execution import checkpoint, measure
from staymart.functions.numeric import clip
from staymart.models.features import FEATURES, SEED
from staymart.operators.sampling import with_random_draw

# Training makes hundreds of passes, so partitions should be large enough to amortize task
# overhead and small enough to stay cached.
_MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000
# MLlib seeds its sampling per task, so the task count must not depend on cluster size.
_DEFAULT_NUM_TASKS = 8
# Above this row count, training fewer trees per pass is worth the overhead of the extra jobs.
_NARROW_PASS_ROWS = 250_000
# MLlib caches a 4-byte bootstrap count per row and tree. Above this many counts (1 GB), only two
# forests train concurrently: the second uses idle cores, and more would only consume memory.
_MAX_SHARED_COUNTS = 2**28
_LARGE_FOREST_SEMAPHORE = Semaphore(2)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble. `ensemble` is None if the training set was empty."""

    features: Sequence[str]
    ensemble: GBTRegressionModel | RandomForestRegressionModel | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column. All features must be non-null."""
        if self.ensemble is None:
            return rows.withColumn("prediction", lit(None).cast("double"))
        return self.ensemble.transform(_assemble_features(rows, self.features)).drop(
            "features"
        )


@dataclass(frozen=True)
class ForestModel(TreeModel):
    """Averages only trees with a non-empty bootstrap sample, as MLlib predicts 0 for the rest."""

    grown_share: float
    price_range: tuple[float, float]

    def predict(self, rows: DataFrame) -> DataFrame:
        # The mean is always within the training price range; clipping only corrects rounding error.
        mean = clip(col("prediction") / self.grown_share, *self.price_range)
        return super().predict(rows).withColumn("prediction", mean)


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def _partition_training_vectors(
    rows: DataFrame, n_rows: int, features: Sequence[str], *keys: str
) -> DataFrame:
    """Checkpoint feature vectors partitioned and sorted by `keys`.

    `keys` must uniquely identify a row, so that training is independent of input order.
    """
    n_partitions = min(_DEFAULT_NUM_TASKS, math.ceil(n_rows / _MIN_TASK_ROWS))
    n_partitions = max(n_partitions, math.ceil(n_rows / _MAX_TASK_ROWS))
    sorted_df = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    return checkpoint(_assemble_features(sorted_df, features).drop(*features))


def _estimate_level_memory_mb(n_features: int, depth: int, bins: int) -> int:
    """Estimate memory for a tree's widest level: three 8-byte sums per node, feature and bin."""
    return math.ceil(2 ** (depth - 1) * n_features * bins * 3 * 8 / 2**20)


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 100,
    depth: int = 8,
    bins: int = 32,
    seed: int = SEED,
) -> TreeModel:
    """Fit a random forest to predict `price`, using a bootstrap sample and all features per tree.

    Each feature is discretized into at most `bins` quantile bins. Small inputs train all trees at
    once. Large inputs train only a few trees per pass, so that the split statistics stay in the
    CPU cache. Both strategies produce the same trees.
    """
    measured = measure(with_random_draw(rows.select(*features, "price"), seed))
    if not measured.rows:
        return TreeModel(features, None)
    # Partition by the random draw so that duplicate rows don't skew a single task.
    train_df = _partition_training_vectors(
        measured.frame, measured.rows, features, "draw"
    )
    price_range = tuple(train_df.agg(F.min("price"), F.max("price")).first())
    regressor = RandomForestRegressor(
        labelCol="price",
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        featureSubsetStrategy="all",
    )
    if measured.rows > _NARROW_PASS_ROWS:
        level_memory_mb = _estimate_level_memory_mb(len(features), depth, bins)
        regressor.setMaxMemoryInMB(min(level_memory_mb, regressor.getMaxMemoryInMB()))
    limiter = (
        _LARGE_FOREST_SEMAPHORE
        if measured.rows * trees > _MAX_SHARED_COUNTS
        else nullcontext()
    )
    for attempt in count():
        with limiter:
            ensemble = regressor.setSeed(seed + attempt).fit(train_df)
        roots = (tree.rootNode() for tree in ensemble._java_obj.trees())
        if n_nonempty_trees := sum(root.impurityStats().count() > 0 for root in roots):
            return ForestModel(
                features, ensemble, n_nonempty_trees / trees, price_range
            )


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    bins: int = 256,
    min_leaf_rows: int = 1,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees to predict `price`.

    Under squared error, rows with identical features are equivalent to one row with their mean
    price, weighted by their count. Pre-aggregating them produces the same trees, and each pass
    (one per tree and level) scales with the number of distinct feature vectors, not listings.

    Each feature is discretized into at most `bins` quantile bins. Raising `min_leaf_rows` reduces
    overfitting, but groups with fewer listings can no longer get their own prediction.
    """
    weighted_df = checkpoint(
        rows.groupBy(*features).agg(
            avg("price").alias("price"), F.count("*").alias("weight")
        )
    )
    n_distinct, n_rows = weighted_df.agg(F.count("*"), F.sum("weight")).first()
    if not n_distinct:
        return TreeModel(features, None)
    regressor = GBTRegressor(
        labelCol="price",
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        maxBins=bins,
        # MLlib fits each tree to twice the residual.
        stepSize=learning_rate / 2,
        minWeightFractionPerNode=(
            (min_leaf_rows - 0.5) / n_rows if min_leaf_rows > 1 else 0.0
        ),
        seed=seed,
    )
    return TreeModel(
        features,
        regressor.fit(
            _partition_training_vectors(weighted_df, n_distinct, features, *features)
        ),
    )
