"""Cleaning and enrichment for multiple cities in one run.

The city is part of every key, so one query plan handles any number of cities, and a city with most
of the listings is distributed across the cluster like any other.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart import storage
from staymart.execution import run_concurrently, measure
from staymart.operators.columns import create_literal_table
from staymart.operators.lookup import join_lookup
from staymart.plans.enrichment import clean_and_enrich
from staymart.plans.stages import ENRICHED
from staymart.sources.datasets import UnknownDatasetError
from staymart.sources.tables import table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CitiesResult:
    """The stored listings of all cities, and this run's input row counts."""

    enriched: DataFrame
    rows_per_city: dict[str, int]
    rows_without_city: int


def run_cities(
    registry: DataFrame,
    listings: DataFrame,
    reviews: DataFrame,
    output: str,
    city_keys: Collection[str] | None = None,
) -> CitiesResult:
    """Enrich listings as of each city's scrape date and write them partitioned by city.

    `registry` is a small lookup table with the columns `city_key`, `scrape_id` and `data_date`,
    joined to the listings on `scrape_id`. Only the partitions of the selected cities are
    overwritten: those in `city_keys`, or all registered cities by default.
    """
    spark = listings.sparkSession
    cities = measure(
        registry.selectExpr("scrape_id", "city_key", "data_date AS _scrape_date")
    )
    registered_keys = {
        row.city_key for row in cities.frame.select("city_key").collect()
    }
    if unknown_keys := sorted(set(city_keys or ()) - registered_keys):
        raise UnknownDatasetError(f"No city has the key {unknown_keys[0]!r}.")
    selected_keys = sorted(registered_keys if city_keys is None else city_keys)

    listings_with_city = join_lookup(listings, cities, ["scrape_id"])
    selected_listings = listings_with_city.filter(col("city_key").isin(selected_keys))
    counts, enriched = run_concurrently(
        spark,
        [
            lambda: dict(listings_with_city.groupBy("city_key").count().collect()),
            lambda: clean_and_enrich(
                selected_listings, reviews, col("_scrape_date"), ["city_key"]
            ),
        ],
    )
    enriched = enriched.drop("_scrape_date")
    path = table_path(output, ENRICHED)
    writer = enriched.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="city_key")

    # Dynamic overwrite skips cities that no longer have listings, so clear their stale partitions.
    for partition in storage.list_child_names(spark, path, "city_key=*"):
        city = unquote(partition.removeprefix("city_key="))
        if city in selected_keys and city not in counts:
            empty_df = create_literal_table(
                spark, [], enriched.drop("city_key").schema.toDDL()
            )
            empty_df.write.parquet(f"{path}/{partition}", mode="overwrite")

    result = CitiesResult(
        spark.read.schema(enriched.schema).parquet(path),
        {city: counts.get(city, 0) for city in selected_keys},
        counts.get(None, 0),
    )
    level = logging.WARNING if result.rows_without_city else logging.INFO
    logger.log(
        level, "%d listing rows belong to no registered city.", result.rows_without_city
    )
    return result
