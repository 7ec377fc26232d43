"""Geospatial tables for mapping the locations and prices of raw listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull

from staymart.functions.geo import great_circle_km, valid_latitude, valid_longitude
from staymart.functions.parsing import parse_money
from staymart.operators.lookup import join_lookup
from staymart.operators.quantiles import (
    median,
    compute_group_medians,
    rank_distinct_values,
)
from staymart.plans.enrichment import AREA

_COORDINATE_COLUMNS = ("latitude", "longitude")
_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")


def has_coordinates() -> Column:
    return isnotnull("latitude") & isnotnull("longitude")


def has_valid_coordinates() -> Column:
    return valid_latitude() & valid_longitude()


def select_located_listings(listings: DataFrame) -> DataFrame:
    """Select location, price and rating for listings that have both coordinates, valid or not."""
    return listings.filter(has_coordinates()).select(
        "id",
        *_COORDINATE_COLUMNS,
        AREA,
        parse_money("price").alias("price"),
        "review_scores_rating",
    )


def coordinate_extent(listings: DataFrame) -> DataFrame:
    """Return the count and bounding box of listings with coordinates.

    An implausible bounding box indicates bad coordinates.
    """
    bounds = (
        f"{agg}({axis}) AS {agg}_{axis}"
        for axis in _COORDINATE_COLUMNS
        for agg in ("min", "max")
    )
    return select_located_listings(listings).selectExpr(
        "count(*) AS n_listings", *bounds
    )


def density_grid(listings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count listings in each non-empty cell of a latitude/longitude grid."""
    return (
        listings.filter(has_valid_coordinates())
        .groupBy(
            floor(col("latitude") * cells_per_degree).alias("cell_row"),
            floor(col("longitude") * cells_per_degree).alias("cell_column"),
        )
        .agg(count("*").alias("n_listings"))
    )


def area_median_prices(listings: DataFrame) -> DataFrame:
    """Compute the exact median price of listings with coordinates, per unnormalized area name."""
    listings_with_area = (
        select_located_listings(listings)
        .filter(isnotnull(AREA))
        .withColumnRenamed(AREA, "neighbourhood")
    )
    return compute_group_medians(
        listings_with_area, ["neighbourhood"], "price", "median_price"
    )


def boundary_price_map(features: DataFrame, listings: DataFrame) -> DataFrame:
    """Left-join median prices to boundary features by area name; unmatched features get null."""
    return join_lookup(
        features.drop("geometry_type"), area_median_prices(listings), ["neighbourhood"]
    )


def price_by_centre_distance(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the listing count and median price per 1 km ring around each city centre."""
    points = listings.filter(has_valid_coordinates()).select(
        "scrape_id", *_COORDINATE_COLUMNS, "price"
    )
    centres = cities.select("scrape_id", "city_key", *_CENTRE_COLUMNS)
    points_with_ring = join_lookup(
        points, centres, ["scrape_id"], how="inner"
    ).withColumn(
        "ring_km",
        floor(great_circle_km(_COORDINATE_COLUMNS, _CENTRE_COLUMNS)).cast("int"),
    )
    keys = ["city_key", "ring_km"]
    return (
        rank_distinct_values(points_with_ring, parse_money("price"), keys)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("n_listings"), median().alias("median_price"))
    )
