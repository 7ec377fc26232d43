"""Ordinary least squares regression in a single scan.

Spark aggregates the rows into a co-moment matrix with one row and column per feature. That matrix
is sufficient to compute the coefficients, their standard errors and the variance inflation factors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from staymart.functions.probability import clamp_p_value, t_two_tails
from staymart.models.features import FEATURES
from staymart.operators.columns import create_literal_table
from staymart.operators.correlation import compute_pair_moments

# Variance fractions below this threshold are treated as floating-point error.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted OLS model. `squares` and `correlations` describe the features, `total_squares` the price."""

    spark: SparkSession
    features: Sequence[str]
    n_rows: int
    intercept: float
    slopes: np.ndarray
    r2: float | None
    total_squares: float
    squares: np.ndarray
    correlations: np.ndarray

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null if the training set was empty."""
        terms = (
            col(name) * slope
            for name, slope in zip(self.features, self.slopes.tolist())
        )
        intercept = lit(self.intercept if self.n_rows else None)
        return rows.withColumn("prediction", sum(terms, intercept))

    def coefficients(self) -> DataFrame:
        """Return a row for the intercept and each feature, or no rows if the training set was empty."""
        terms = zip(
            ["intercept", *self.features], [self.intercept, *self.slopes.tolist()]
        )
        rows = [
            (term, value, self.n_rows, self.r2) for term, value in terms if self.n_rows
        ]
        schema = "term string, coefficient double, n_rows bigint, r2 double"
        return create_literal_table(self.spark, rows, schema)

    def diagnostics(self) -> DataFrame:
        """Return each slope's standard error, t-test and VIF, or nulls if the model is not identifiable."""
        residual_dof = self.n_rows - len(self.features) - 1
        rows = [(name, None, None, None) for name in self.features]
        if (
            residual_dof > 0
            and np.linalg.eigvalsh(self.correlations).min() > _TOLERANCE
        ):
            vif = np.diag(np.linalg.inv(self.correlations))
            residual_sum_squares = self.total_squares * (1 - (self.r2 or 0))
            std_errors = np.sqrt(
                residual_sum_squares / residual_dof * vif / self.squares
            )
            rows = zip(
                self.features, self.slopes.tolist(), std_errors.tolist(), vif.tolist()
            )
        schema = "feature string, coefficient double, std_error double, vif double"
        return (
            create_literal_table(self.spark, rows, schema)
            .withColumn("t_statistic", try_divide("coefficient", "std_error"))
            .withColumn(
                "p_value",
                clamp_p_value(t_two_tails(col("t_statistic"), lit(residual_dof))),
            )
            .select(
                "feature", "coefficient", "std_error", "t_statistic", "p_value", "vif"
            )
        )


def fit_linear(rows: DataFrame, features: Sequence[str] = FEATURES) -> LinearModel:
    """Regress `price` on `features` with an intercept. Collinear features share their effect."""
    columns = [*features, "price"]
    moments = compute_pair_moments(
        rows, combinations_with_replacement(columns, 2)
    ).collect()
    comoments = np.zeros((len(columns), len(columns)))
    means = np.zeros(len(columns))
    for pair in moments:
        x = columns.index(pair.x)
        y = columns.index(pair.y)
        comoments[x, y] = comoments[y, x] = pair.sxy
        means[x] = pair.mean_x or 0.0

    # Standardize the columns before solving so that feature scales don't affect the numerical rank.
    sum_squares = np.diag(comoments)
    scales = np.sqrt(np.where(sum_squares > 0, sum_squares, 1))
    standardized = comoments / np.outer(scales, scales)
    correlations = standardized[:-1, :-1]
    target_correlations = standardized[:-1, -1]
    weights = np.linalg.lstsq(correlations, target_correlations, rcond=_TOLERANCE)[0]
    slopes = weights * scales[-1] / scales[:-1]
    r2 = float(weights @ target_correlations)
    return LinearModel(
        spark=rows.sparkSession,
        features=features,
        n_rows=moments[0].n,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=slopes,
        r2=(r2 if r2 < 1 - _TOLERANCE else 1.0) if sum_squares[-1] else None,
        total_squares=float(sum_squares[-1]),
        squares=sum_squares[:-1],
        correlations=correlations,
    )
