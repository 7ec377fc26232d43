"""Histograms and density estimates from a frequency table with columns `value` and `n`."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    when,
)

from staymart.execution import shuffle_partitions
from staymart.operators.columns import create_literal_table
from staymart.operators.quantiles import mean

MIN_REPORTED_DENSITY = 1e-100


def histogram(frequencies: DataFrame, bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. A single distinct value is padded by 0.5 on each side.
    """
    spark = frequencies.sparkSession
    start, end = frequencies.agg(F.min("value"), F.max("value")).first()
    if start is None:
        return create_literal_table(
            spark, [], "bin int, lower_edge double, upper_edge double, n bigint"
        )
    start, end = (
        (start - 0.5, end + 0.5) if start == end else (float(start), float(end))
    )
    edges = lit([start + index * ((end - start) / bins) for index in range(bins)])

    # Compare against the edges instead of dividing by the bin width, so that boundary values
    # are binned consistently with the reported edges.
    bin_index = size(F.filter(edges, lambda edge: edge <= col("value"))) - 1
    all_bins = spark.range(0, bins, 1, 1).selectExpr("int(id) AS bin", "0L AS n")
    counts = frequencies.select(bin_index.alias("bin"), "n").unionByName(all_bins)
    return counts.groupBy("bin").agg(
        get(edges, "bin").alias("lower_edge"),
        coalesce(get(edges, expr("bin + 1")), lit(end)).alias("upper_edge"),
        F.sum("n").alias("n"),
    )


def density_curve(frequencies: DataFrame, points: int) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at evenly spaced points across the value range.

    Uses Scott's rule for the bandwidth. Returns no rows for fewer than two distinct values, as
    there is no variance.
    """
    value, weight = col("value"), col("n")
    n, avg, start, end = frequencies.agg(
        F.sum("n"), mean(), F.min(value), F.max(value)
    ).first()
    if start == end:
        return create_literal_table(
            frequencies.sparkSession, [], "point int, x double, density double"
        )
    sum_of_squares = frequencies.agg(F.sum(weight * (value - avg) ** 2)).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2

    x = col("point") * ((end - start) / (points - 1)) + start
    distance = (x - value) / bandwidth
    kernel = exp(distance * distance / -2) / (bandwidth * math.sqrt(math.tau))
    density = F.sum(weight * kernel) / n
    thresholded_density = when(density < MIN_REPORTED_DENSITY, 0.0).otherwise(density)
    return (
        frequencies.repartition(shuffle_partitions(frequencies.sparkSession), "value")
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .groupBy("point")
        .agg(thresholded_density.alias("density"))
        .select("point", x.alias("x"), "density")
    )
