"""Connected components of a graph represented as an edge list.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration roughly halves path lengths. Each step
is a per-node min aggregation and a lookup join, so adjacency lists are never collected.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    posexplode,
)

from staymart.operators.lookup import join_lookup
from staymart.sources.tables import write_table
from staymart.storage import create_scratch_folder


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (`high`, `low`) between nodes that share `keys`, using null-safe equality.

    Connecting each node to its key's smallest node gives the same components as all pairs would.
    """
    min_nodes = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("_greatest"))
        .filter("low < _greatest")
        .drop("_greatest")
    )
    joined = join_lookup(
        df.select(node_col, *keys), min_nodes, keys, how="inner", nulls_match=True
    )
    return joined.select(col(node_col).alias("high"), "low").filter("high > low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node in its component."""
    scratch_folder = create_scratch_folder(edges.sparkSession, "components")
    step_counter = count()

    def materialize_edges(df: DataFrame) -> DataFrame:
        # A checkpoint would keep Spark's size estimate, which every join squares. After a dozen
        # iterations, query planning would stall on numbers with millions of digits.
        return write_table(df.distinct(), scratch_folder, f"links-{next(step_counter)}")

    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize_edges(edges.filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialize_edges(_small_star(_large_star(edges)))
    nodes = edges.select(explode(array("high", "low")).alias("node"), "low")
    return nodes.withColumnRenamed("low", "component").distinct()


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
