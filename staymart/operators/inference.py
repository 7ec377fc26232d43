"""Hypothesis tests, effect sizes and confidence intervals as aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from staymart.execution import checkpoint
from staymart.functions.names import ColumnOrName, as_column
from staymart.functions.numeric import assign_band, clip, sample_variance, total
from staymart.functions.probability import (
    SIGNIFICANCE_LEVEL,
    f_tail,
    normal_tail,
    clamp_p_value,
    t_critical,
)
from staymart.operators.ordering import with_running_totals
from staymart.operators.quantiles import mean, median, variance

# Cohen's conventional effect size labels, mapped to their lower bounds.
COHENS_D_LABELS = {"negligible": 0.0, "small": 0.2, "medium": 0.5, "large": 0.8}
ETA_SQUARED_LABELS = {"negligible": 0.0, "small": 0.01, "medium": 0.06, "large": 0.14}


def assign_cohorts(df: DataFrame, value: ColumnOrName, in_first: Column) -> DataFrame:
    """Select `value` and the cohort flag `in_first`. Tests ignore rows where either is null."""
    return df.select(as_column(value).alias("value"), in_first.alias("in_first"))


def _with_significance(df: DataFrame, p_value: Column) -> DataFrame:
    return (
        df.withColumn("p_value", p_value)
        .withColumn("p_value", clamp_p_value(clip(col("p_value"), upper=1.0)))
        .withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def mann_whitney(cohorts: DataFrame, two_sided: bool) -> DataFrame:
    """Run a Mann-Whitney U test on `assign_cohorts` output, with tie and continuity corrections.

    The one-sided alternative is that the first cohort is greater. `u` counts the pairs where the
    first cohort's value is greater, with ties counting as half. It is computed from running totals
    of the second cohort, which avoids a cross join. `z`, `p_value` and `significant` are null if
    there is no variance. The result also includes the cohort medians and the
    `compute_cohort_moments` columns, so computing an effect size needs no second scan.
    """
    frequencies = (
        cohorts.groupBy("value")
        .agg(
            expr("nvl2(value, count_if(in_first), 0) AS n1"),
            expr("nvl2(value, count_if(NOT in_first), 0) AS n2"),
        )
        .selectExpr("*", "double(value) * n1 AS mass1", "double(value) * n2 AS mass2")
    )
    # Use doubles throughout: cubing a tie count overflows a bigint at two million rows.
    stats = with_running_totals(
        frequencies, ["n1", "n2", "mass1", "mass2"], ["value"]
    ).agg(
        *(total(f"n{k}").alias(f"n{k}") for k in (1, 2)),
        *(median(f"n{k}").alias(f"median{k}") for k in (1, 2)),
        *(mean(f"n{k}").alias(f"mean{k}") for k in (1, 2)),
        *(variance(f"n{k}", f"mass{k}").alias(f"variance{k}") for k in (1, 2)),
        total(expr("n1 * (n2_before + n2 / 2)")).alias("u"),
        expr(
            "if(count_if(n1 + n2 > 0) > 1, sum(pow(n1 + n2, 3) - (n1 + n2)), NULL) AS ties"
        ),
    )
    u = col("u")
    n_pairs = expr("double(n1) * n2")
    n = expr("double(n1 + n2)")
    u_variance = n_pairs / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    u_stat = greatest(u, n_pairs - u) if two_sided else u
    result = stats.withColumn(
        "z", try_divide(u_stat - n_pairs / 2 - 0.5, sqrt(u_variance))
    )
    return _with_significance(
        result.drop("ties"), normal_tail(col("z")) * (2 if two_sided else 1)
    )


def compute_cohort_moments(cohorts: DataFrame) -> DataFrame:
    """Aggregate `assign_cohorts` output to one row of cohort sizes, means and sample variances."""
    values = {
        1: expr("if(in_first, value, NULL)"),
        2: expr("if(NOT in_first, value, NULL)"),
    }
    return cohorts.agg(
        *(count(value).alias(f"n{k}") for k, value in values.items()),
        *(avg(value).alias(f"mean{k}") for k, value in values.items()),
        *(sample_variance(value).alias(f"variance{k}") for k, value in values.items()),
    )


def with_cohens_d(moments: DataFrame) -> DataFrame:
    """Add Cohen's d and its effect size label to `compute_cohort_moments` output."""
    pooled_std = (
        "sqrt(try_divide((n1 - 1) * variance1 + (n2 - 1) * variance2, n1 + n2 - 2))"
    )
    result = moments.withColumn(
        "cohens_d", expr(f"try_divide(mean1 - mean2, {pooled_std})")
    )
    return result.withColumn(
        "effect_label", assign_band(F.abs("cohens_d"), COHENS_D_LABELS)
    )


def compute_group_moments(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the row count `rows`, value count `n`, `mean` and `variance` per non-null group."""
    exact_mean = when(F.min(value_col) == F.max(value_col), F.min(value_col)).otherwise(
        avg(value_col)
    )
    return (
        df.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            count("*").alias("rows"),
            count(value_col).alias("n"),
            exact_mean.alias("mean"),
            sample_variance(value_col).alias("variance"),
        )
    )


def one_way_anova(moments: DataFrame) -> DataFrame:
    """Run a one-way ANOVA on `compute_group_moments` output, with eta squared as effect size."""
    groups = checkpoint(moments.filter("n > 0"))
    grand_mean = groups.agg(expr("sum(n * mean) / sum(n)")).scalar()
    stats = groups.withColumn("offset", col("mean") - grand_mean).agg(
        count("*").alias("n_groups"),
        total("n").alias("n_values"),
        expr("sum(n * offset * offset) * int(min(mean) != max(mean)) AS ss_between"),
        expr("sum((n - 1) * coalesce(variance, 0)) AS ss_within"),
    )
    df_between = expr("n_groups - 1")
    df_within = expr("n_values - n_groups")
    f = try_divide(
        try_divide("ss_between", df_between), try_divide("ss_within", df_within)
    )
    p_value = f_tail(col("f_statistic"), df_between, df_within)
    return (
        _with_significance(stats.withColumn("f_statistic", f), p_value)
        .withColumn(
            "eta_squared", expr("try_divide(ss_between, ss_between + ss_within)")
        )
        .withColumn("effect_label", assign_band("eta_squared", ETA_SQUARED_LABELS))
    )


def with_confidence_intervals(
    moments: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Add `std_error`, `ci_low` and `ci_high` to `compute_group_moments` output; null if n < 2."""
    margin = col("std_error") * t_critical(confidence, col("n") - 1)
    return (
        moments.withColumn("std_error", sqrt(try_divide("variance", "n")))
        .withColumn("_margin", margin)
        .withColumns(
            {"ci_low": expr("mean - _margin"), "ci_high": expr("mean + _margin")}
        )
        .drop("variance", "_margin")
    )
