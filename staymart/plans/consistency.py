"""Consistency checks within and across the exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    try_subtract,
    when,
)

from staymart.execution import checkpoint
from staymart.functions.numeric import total
from staymart.functions.parsing import strip_white_space
from staymart.operators.columns import get_existing_columns
from staymart.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from staymart.operators.foreign_keys import check_foreign_keys
from staymart.operators.lookup import join_lookup
from staymart.plans.cleaning import LISTING_DEDUP_KEY
from staymart.plans.enrichment import AREA
from staymart.plans.star import HOST_COLUMNS


def check_export_keys(
    listings: DataFrame,
    summary: DataFrame,
    reviews: DataFrame,
    calendar: DataFrame,
    neighbourhoods: DataFrame,
) -> DataFrame:
    """Check referential integrity by counting rows that reference an unknown listing or area."""
    listing_key_report = check_foreign_keys(
        listings.select("id"),
        {
            "listings_summary": summary.select("id"),
            "reviews": reviews.select("listing_id"),
            "listing_calendar": calendar.select("listing_id"),
        },
    )
    area_key_report = check_foreign_keys(
        neighbourhoods.select(strip_white_space("neighbourhood")),
        {"listings_detailed": listings.select(strip_white_space(AREA))},
    )
    return listing_key_report.unionByName(area_key_report)


def reconcile_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare the reported and actual distinct review counts of each listing in either table."""
    reported_counts = listings.groupBy(col("id").alias("listing_id")).agg(
        F.max("number_of_reviews").alias("claimed_reviews"),
        lit(True).alias("is_listed"),
    )
    actual_counts = reviews.groupBy("listing_id").agg(
        count_distinct("id").alias("delivered_reviews")
    )
    status = (
        when(isnull("is_listed"), "unknown_listing")
        .when(isnull("claimed_reviews"), "no_claim")
        .when(col("difference") == 0, "equal")
        .when(col("difference") < 0, "fewer")
        .otherwise("more")
    )
    return (
        reported_counts.join(actual_counts, "listing_id", "full")
        .fillna(0, "delivered_reviews")
        .withColumn("difference", try_subtract("delivered_reviews", "claimed_reviews"))
        .withColumn("status", status)
        .drop("is_listed")
    )


def count_host_conflicts(standardized: DataFrame) -> DataFrame:
    """For each host column, count the hosts with conflicting values and the listings they have.

    The host dimension keeps only one of the values for these hosts. Nulls are not conflicts.
    """
    host_cols = get_existing_columns(standardized, HOST_COLUMNS)
    conflict_entries = ", ".join(
        f"'{name}', min({name}) != max({name})" for name in host_cols
    )
    return (
        standardized.filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(count("*").alias("listings"), expr(f"map({conflict_entries}) AS verdicts"))
        .selectExpr("listings", "explode(verdicts) AS (column_name, differs)")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_hosts"),
            count_if("differs").alias("conflicting_hosts"),
            total("listings", col("differs")).alias("affected_listings"),
        )
    )


def find_duplicate_clusters(listings: DataFrame) -> DataFrame:
    """Return each listing id with the smallest id and the number of ids in its duplicate cluster.

    An id with several rows can match different ids through each row, so matching is transitive.
    """
    components = checkpoint(
        connected_components(
            build_edges_by_shared_key(listings, "id", LISTING_DEDUP_KEY)
        )
    )
    sizes = components.groupBy("component").count()
    clusters = join_lookup(components, sizes, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return (
        listings.select("id")
        .distinct()
        .join(clusters, "id", "left")
        .selectExpr(
            "id",
            "coalesce(component, id) AS cluster_id",
            "coalesce(count, 1) AS cluster_size",
        )
    )
