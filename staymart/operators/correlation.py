"""Co-moments and Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staymart.functions.names import quoted, to_sql_literals
from staymart.functions.numeric import clip


def compute_pair_moments(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute moments for each column pair (`x`, `y`) in a single scan.

    Each row has the count `n`, `mean_x`, and the centred sums of squares and products `sxx`, `syy`
    and `sxy`. These sums are set to exactly 0 for a constant column, since merging partial
    aggregates would leave floating-point error.
    """
    xs, ys = zip(*pairs)
    numeric_df = df.select(
        *(col(quoted(name)).cast("double") for name in dict.fromkeys(xs + ys))
    )
    # An all-null row keeps every pair in the result for empty input without affecting the sums.
    numeric_df = numeric_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), True
    )
    # Unpivot the pairs, as hundreds of aggregate columns would be too wide for codegen.
    stack_args = ", ".join(
        f"{i}, {quoted(x)}, {quoted(y)}" for i, (x, y) in enumerate(zip(xs, ys))
    )
    return (
        numeric_df.selectExpr(f"stack({len(xs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr("pair", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b")
        .groupBy("pair")
        .agg(
            expr("count(a) AS n"),
            expr("avg(a) AS mean_x"),
            expr("if(min(a) < max(a), regr_sxx(b, a), 0) AS sxx"),
            expr("if(min(b) < max(b), regr_syy(b, a), 0) AS syy"),
            expr("if(min(a) < max(a) AND min(b) < max(b), regr_sxy(b, a), 0) AS sxy"),
        )
        .selectExpr(
            f"array({to_sql_literals(xs)})[pair] AS x",
            f"array({to_sql_literals(ys)})[pair] AS y",
            "* EXCEPT (pair)",
        )
    )


def correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return (`x`, `y`, `n`, `r`) per pair; `r` is null if a column is constant over its rows."""
    r = expr("if(x = y AND sxx > 0, 1D, try_divide(sxy, sqrt(sxx) * sqrt(syy)))")
    return compute_pair_moments(df, pairs).select(
        "x", "y", "n", clip(r, -1.0, 1.0).alias("r")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `correlations` for all ordered column pairs by mirroring the upper triangle."""
    upper_triangle = correlations(df, combinations_with_replacement(columns, 2))
    symmetric_pairs = "array_distinct(array(struct(x, y), struct(y AS x, x AS y)))"
    return upper_triangle.selectExpr(f"inline({symmetric_pairs})", "n", "r")
