"""Tail probabilities and critical values, for use on rows that are already aggregated.

They call the special functions of Commons Math, which ships with Spark, so a test statistic and
its p-value stay in one plan and no Python worker is started.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    sequence,
    tan,
    try_divide,
    try_reflect,
    when,
)

SIGNIFICANCE_LEVEL = 0.05
SMALLEST_REPORTED_P = 1e-12


def _call_special_function(
    class_name: str, method: str, *args: Column | float
) -> Column:
    double_args = [lit(arg).cast("double") for arg in args]
    class_name = f"org.apache.commons.math3.special.{class_name}"
    return try_reflect(lit(class_name), lit(method), *double_args).cast("double")


def normal_tail(z: Column) -> Column:
    """Return the upper-tail probability of the standard normal distribution at `z`."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def f_tail(f: Column, df1: Column | int, df2: Column) -> Column:
    """Return the upper-tail probability of the F(`df1`, `df2`) distribution at `f`."""
    exact = _call_special_function(
        "Beta", "regularizedBeta", try_divide(df2, df2 + df1 * f), df2 / 2, df1 / 2
    )
    # With billions of rows, the beta function's argument is too close to 1 for double precision,
    # and the chi-squared limit is more accurate.
    chi2_limit = _call_special_function(
        "Gamma", "regularizedGammaQ", df1 / 2, df1 * f / 2
    )
    return when(df2 > 1e8 * df1, chi2_limit).otherwise(exact)


def t_two_tails(t: Column, dof: Column) -> Column:
    """Return the two-tailed p-value of a Student's t statistic with `dof` degrees of freedom."""
    return f_tail(t * t, 1, dof)


def t_critical(confidence: float, dof: Column) -> Column:
    """Return the two-sided Student's t critical value for the given confidence level.

    Uses bisection on arctan(t), which brackets the root even for the heaviest tails.
    """

    def bisect(angle: Column, step: Column) -> Column:
        is_too_small = t_two_tails(tan(angle), dof) > 1 - confidence
        return angle + when(is_too_small, math.pi).otherwise(-math.pi) / F.pow(
            2.0, step
        )

    steps = sequence(lit(3), lit(52))
    return when(dof > 0, tan(aggregate(steps, lit(math.pi / 4), bisect)))


def clamp_p_value(p_value: Column) -> Column:
    """Report p-values below `SMALLEST_REPORTED_P` as 0, since their digits are not meaningful."""
    return when(p_value < SMALLEST_REPORTED_P, 0.0).otherwise(p_value)
