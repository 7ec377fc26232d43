"""The star schema: a fact row per listing, with dimensions for hosts, areas and room types.

Where the rows of one host or area disagree, the listing with the smallest id decides. Surrogate
ids follow the same order, so they depend on the data alone and a rerun gives the same ids.
"""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, when

from staymart.execution import Measured, run_concurrently, measure
from staymart.operators.columns import has_columns, get_existing_columns
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import first_per_key, nulls_last, with_row_number
from staymart.plans.enrichment import AREA

# The columns of each table after its key. Those that an export lacks are left out.
HOST_COLUMNS = (
    "host_name",
    "host_since",
    "host_tenure_years",
    "host_is_superhost",
    "host_identity_verified",
    "host_total_listings_count",
    "host_response_rate",
)
AREA_COLUMNS = (
    "neighbourhood_group_cleansed",
    "nbhd_median_price",
    "nbhd_listing_count",
    "nbhd_avg_review_score",
)
ROOM_COLUMNS = ("room_type", "property_type")
FACT_COLUMNS = (
    "host_id",
    "neighbourhood_id",
    "room_type_id",
    "price",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "availability_365",
    "price_per_bedroom",
    "review_frequency_derived",
    "latitude",
    "longitude",
    "validation_flags",
)


class Star(NamedTuple):
    """A dimension is None only if `build_star` was told to leave it out."""

    dim_host: DataFrame | None
    dim_neighbourhood: DataFrame | None
    dim_room_type: DataFrame | None
    fact_listing: DataFrame


def dim_host(enriched: DataFrame) -> DataFrame:
    """One row per host, null included. All its values come from one listing, never mixed."""
    return first_per_key(
        enriched, ["host_id"], ["id", *get_existing_columns(enriched, HOST_COLUMNS)]
    ).drop("id")


def dim_neighbourhood(enriched: DataFrame) -> DataFrame:
    """One row per area, null included, with its district and statistics.

    Listings that were only cleaned have no statistics. Their count is then taken on the way.
    """
    counts = {"nbhd_listing_count": when(isnotnull(AREA), count("*"))}
    missing = {} if has_columns(enriched, *counts) else counts
    firsts = first_per_key(
        enriched,
        [AREA],
        ["id", *get_existing_columns(enriched, AREA_COLUMNS)],
        **missing,
    )
    return _with_surrogate_id(firsts, [AREA], "neighbourhood_id")


def dim_room_type(enriched: DataFrame) -> DataFrame:
    """One row per room type and property type, null included; a single row without either."""
    keys = get_existing_columns(enriched, ROOM_COLUMNS)
    firsts = enriched.groupBy(*keys).agg(F.min("id").alias("id"))
    return _with_surrogate_id(firsts, keys, "room_type_id")


def _with_surrogate_id(firsts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return with_row_number(firsts, nulls_last("id", *keys), name).drop("id")


def fact_listing(
    enriched: DataFrame,
    areas: DataFrame | Measured | None,
    room_types: DataFrame | Measured | None,
) -> DataFrame:
    """One row per listing. Null matches null, so every row gets the id of each dimension given."""
    rows = enriched.select(
        *get_existing_columns(enriched, ("id", AREA, *ROOM_COLUMNS, *FACT_COLUMNS))
    )
    if room_types and (room_keys := get_existing_columns(rows, ROOM_COLUMNS)):
        rows = join_lookup(rows, room_types, room_keys, nulls_match=True)
    elif room_types:
        rows = rows.withColumn("room_type_id", expr("1L"))
    if areas:
        rows = join_lookup(rows, areas, [AREA], nulls_match=True)
    return rows.selectExpr(
        "id AS listing_id", *get_existing_columns(rows, FACT_COLUMNS)
    )


def build_star_schema(
    enriched: DataFrame, dimensions: Collection[str] = Star._fields
) -> Star:
    """The fact table and the named dimensions, for reports that need no stored warehouse."""

    def stored(dimension) -> Measured | None:
        return (
            measure(dimension(enriched)) if dimension.__name__ in dimensions else None
        )

    areas, room_types = run_concurrently(
        enriched.sparkSession,
        [partial(stored, dim_neighbourhood), partial(stored, dim_room_type)],
    )
    return Star(
        dim_host(enriched) if "dim_host" in dimensions else None,
        areas and areas.frame,
        room_types and room_types.frame,
        fact_listing(enriched, areas, room_types),
    )
