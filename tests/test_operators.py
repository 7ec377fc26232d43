"""Test operators against brute-force references and under skew (one key in a third of rows)."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from staymart.execution import Measured, measure
from staymart.operators import distributions, inference
from staymart.operators.columns import create_literal_table
from staymart.operators.components import connected_components
from staymart.operators.correlation import correlations
from staymart.operators.groups import keep_large_groups
from staymart.operators.lookup import LookupTable, join_lookup, join_lookups
from staymart.operators.ordering import (
    first_per_key,
    with_row_number,
    with_running_totals,
)
from staymart.operators.quantiles import quantile, rank_distinct_values, variance
from staymart.operators.sampling import sample_rows, with_fold
from tests.support import (
    assert_same_rows,
    brute_force_components,
    get_executed_plan,
    to_sorted_rows,
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark, cluster_plans, fixed_partitions):
    """Return 30,000 rows in 16 partitions, a third of them with key 0."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_does_not_drop_or_duplicate_rows(spark, either_plan, nulls_match):
    keys = [1] * 40 + [None] * 20 + [2, 3]
    names = {1: "one", 2: "two", None: "none", 9: "unused"}
    df = create_literal_table(spark, [(key,) for key in keys], "key int").repartition(5)
    lookup_df = create_literal_table(spark, names.items(), "key bigint, name string")
    expected = [(key, names.get(key) if key or nulls_match else None) for key in keys]
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], nulls_match=nulls_match), expected
    )


def test_lookup_selects_join_strategy_by_measured_size(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(df, spark.range(100), ["id"])
    )
    # Spark's optimizer estimates this table at only a few kilobytes.
    large_lookup = spark.range(100).withColumn(
        "text", expr("repeat(string(id), 200000)")
    )
    assert "ShuffledHashJoin" in get_executed_plan(
        join_lookup(df, large_lookup, ["id"])
    )
    huge_lookup = Measured(spark.range(100), rows=10**10, bytes=10**12)
    assert "SortMergeJoin" in get_executed_plan(join_lookup(df, huge_lookup, ["id"]))


def test_multiple_large_lookups_shuffle_full_rows_once(spark, cluster_plans):
    df = spark.range(60).selectExpr(
        "nullif(id % 4, 0) AS a", "id % 5 AS b", "id AS payload"
    )
    lookups = [
        LookupTable(
            measure(spark.range(3).selectExpr(f"id AS {key}", f"-id AS minus_{key}")),
            [key],
        )
        for key in "ab"
    ]
    joined_df = join_lookups(df, lookups)
    assert get_executed_plan(joined_df).count("ShuffledHashJoin") == 1
    expected_df = df.selectExpr(
        "*", *(f"if({k} < 3, -{k}, NULL) AS minus_{k}" for k in "ab")
    )
    assert_same_rows(joined_df, expected_df)


def test_lookup_splits_skewed_key_across_partitions(spark, skewed):
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS negated")
    joined_df = join_lookup(skewed, lookup_df, ["key"]).filter(
        "negated = -key OR negated IS NULL"
    )
    assert (
        joined_df.count() == joined_df.filter("negated IS NOT NULL").count() == 30_000
    )
    assert max_partition_fraction(joined_df) < 0.22


def test_running_totals_split_skewed_group_across_partitions(skewed):
    ranked_df = with_running_totals(
        skewed.withColumn("one", lit(1)), ["one"], ["id"], ["key"]
    )
    has_correct_totals = (
        "one_before = if(key = 0, id / 3, 0) AND one_total = if(key = 0, 10000, 1)"
    )
    assert ranked_df.filter(has_correct_totals).count() == 30_000
    assert max_partition_fraction(ranked_df.filter(has_correct_totals)) < 0.25


def test_quantiles_and_variance_are_exact(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "wide": [rng.lognormvariate(5, 2) for _ in range(500)],
        "tied": [float(rng.choice([1, 1, 1, 2, 9])) for _ in range(400)],
        "constant": [0.1] * 7,
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_table(
        spark, [*rows, ("unpriced", None)], "key string, price double"
    )
    probabilities = (0, 0.25, 0.5, 0.99, 1)
    grouped = rank_distinct_values(df, "price", ["key"]).groupBy("key")
    expected = [
        (
            key,
            *np.quantile(values, probabilities).tolist(),
            float(np.var(values, ddof=1)),
        )
        for key, values in groups.items()
    ]
    expected.append(("unpriced", *[None] * 6))
    assert_same_rows(grouped.agg(*map(quantile, probabilities), variance()), expected)


def test_row_numbers_are_consecutive(spark, either_plan):
    numbered_df = with_row_number(spark.range(500).repartition(7), [desc("id")])
    assert_same_rows(numbered_df, [(500 - number, number) for number in range(500)])


def test_first_per_key_returns_full_row_and_sorts_nulls_last(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("b", 1, None),
        ("b", 1, "z"),
        (None, None, "n"),
    ]
    df = create_literal_table(spark, rows, "key string, id int, name string")
    deduplicated_df = first_per_key(df, ["key"], ["id", "name"])
    assert_same_rows(
        deduplicated_df, [("a", 1, None), ("b", 1, "z"), (None, None, "n")]
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    edges += [(rng.randrange(100), rng.randrange(100, 200)) for _ in range(80)]
    components_df = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        brute_force_components([edge for edge in edges if edge != (7, 7)]).items(),
    )


def test_chain_of_30k_edges_forms_single_component(spark):
    components_df = connected_components(
        spark.range(30_000).selectExpr("id", "id + 1 AS next")
    )
    assert to_sorted_rows(components_df.groupBy("component").count()) == [(0, 30_001)]


def test_sampling_ignores_partitioning_and_treats_duplicates_independently(
    spark, fixed_partitions
):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    folds_df = with_fold(df, 5, seed=42)
    assert to_sorted_rows(folds_df) == to_sorted_rows(
        with_fold(df.repartition(3), 5, seed=42)
    )
    assert to_sorted_rows(folds_df.drop("fold")) == to_sorted_rows(df)
    duplicates_per_fold = Counter(
        fold for key, fold in to_sorted_rows(folds_df) if key == 0
    )
    assert all(abs(duplicates_per_fold[fold] - 4000) < 300 for fold in range(5))
    sample = to_sorted_rows(sample_rows(df, 2000, seed=42))
    assert len(sample) == 2000 and abs(sample.count((0,)) / 2000 - 1 / 3) < 0.05
    assert sample != to_sorted_rows(sample_rows(df, 2000, seed=43))


def test_passthrough_columns_do_not_affect_fold_assignment(spark, either_plan):
    df = spark.range(300).selectExpr(
        "id % 20 AS id", "string(nullif(id % 7, 0)) AS note"
    )
    folds_df = with_fold(df, 5, 42, ["id"])
    assert to_sorted_rows(folds_df.drop("note")) == to_sorted_rows(
        with_fold(df.drop("note"), 5, 42)
    )
    assert to_sorted_rows(folds_df.drop("fold")) == to_sorted_rows(df)


def cohorts(spark, first, second):
    rows = [(float(v), True) for v in first] + [(float(v), False) for v in second]
    rows += [(None, True), (5.0, None)]
    return create_literal_table(spark, rows, "value double, in_first boolean")


@pytest.mark.parametrize(
    ("two_sided", "p_value"), [(False, 0.099545), (True, 0.199090)]
)
def test_mann_whitney_matches_hand_computed_values(spark, two_sided, p_value):
    result = inference.mann_whitney(
        cohorts(spark, [3, 4, 4, 6], [1, 2, 4]), two_sided
    ).first()
    assert (result.n1, result.n2, result.u, result.significant) == (4, 3, 10, False)
    assert (result.z, result.p_value) == pytest.approx((1.284149, p_value), abs=1e-6)


def test_u_statistic_matches_pairwise_comparison(spark, either_plan):
    rng = random.Random(8)
    first = rng.choices(range(60), k=150)
    second = rng.choices(range(50), k=120)
    expected_u = sum((a > b) + (a == b) / 2 for a in first for b in second)
    assert (
        inference.mann_whitney(cohorts(spark, first, second), True).first().u
        == expected_u
    )


@pytest.mark.parametrize(
    ("first", "second"), [([], [1, 2]), ([0.1] * 3, [0.1] * 7), ([], [])]
)
def test_significance_is_null_for_empty_or_zero_variance_cohorts(spark, first, second):
    mann_whitney_df = inference.mann_whitney(cohorts(spark, first, second), True)
    result = inference.with_cohens_d(mann_whitney_df).first()
    assert result.u == len(first) * len(second) / 2
    assert {result.z, result.p_value, result.significant, result.effect_label} == {None}


def test_effect_size_anova_and_confidence_interval_match_hand_computed_values(spark):
    moments_df = inference.compute_cohort_moments(cohorts(spark, [2, 4, 6], [1, 3, 5]))
    effect = inference.with_cohens_d(moments_df).first()
    assert (effect.cohens_d, effect.effect_label) == (0.5, "medium")

    def compute_moments(**groups):
        rows = [
            (name, float(value)) for name, values in groups.items() for value in values
        ]
        df = create_literal_table(spark, rows, "name string, x double").repartition(3)
        return inference.compute_group_moments(df, "name", "x")

    anova = inference.one_way_anova(
        compute_moments(a=[1, 2, 3], b=[2, 3, 4], c=[6, 7, 8])
    ).first()
    assert (anova.f_statistic, anova.p_value) == pytest.approx((21, 2**-9))
    assert anova.eta_squared == pytest.approx(0.875)
    constant = inference.one_way_anova(
        compute_moments(a=[0.1] * 7, b=[0.1] * 3)
    ).first()
    assert (
        constant.ss_between,
        constant.ss_within,
        constant.p_value,
        constant.eta_squared,
    ) == (0, 0, None, None)
    group_a, group_b = (
        inference.with_confidence_intervals(compute_moments(a=[9], b=range(1, 6)))
        .sort("name")
        .collect()
    )
    assert (group_b.ci_low, group_b.ci_high) == pytest.approx(
        (1.036757, 4.963243), abs=1e-6
    )
    assert (group_a.mean, group_a.std_error, group_a.ci_low) == (9, None, None)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 1, 0.1), (2, 3, 0.1), (4, 4, 0.1), (None, 9, 5.0), (7, None, 0.1)]
    df = create_literal_table(spark, rows, "a int, b int, c double").repartition(2)
    result_df = correlations(df, [("a", "b"), ("a", "c"), ("c", "c")])
    assert_same_rows(
        result_df, [("a", "b", 3, 13 / 14), ("a", "c", 4, None), ("c", "c", 5, 1.0)]
    )


@pytest.mark.parametrize(
    "values", [[0, 1, 2, 10], [3, 3], [x / 10 for x in range(10, 51)]]
)
def test_histogram_matches_numpy(spark, values):
    frequencies_df = create_literal_table(
        spark, Counter(map(float, values)).items(), "value double, n long"
    )
    counts, edges = (array.tolist() for array in np.histogram(values, 30))
    expected = zip(range(30), edges, edges[1:], counts)
    assert_same_rows(distributions.histogram(frequencies_df, 30), expected)


def test_small_groups_are_excluded_and_counted(spark):
    df = create_literal_table(
        spark, [(key,) for key in [*"aaabb", None, None, None]], "key string"
    )
    result = keep_large_groups(df, "key", 3, "size")
    assert to_sorted_rows(result.rows) == [("a", 3)] * 3
    assert (result.kept_groups, result.excluded_groups) == (1, 1)
    assert (result.kept_rows, result.excluded_rows) == (3, 5)
