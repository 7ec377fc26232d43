"""Named data quality and warehouse queries over a folder of typed, uncleaned tables.

Queries that write results take an `output` folder. By default they use a new scratch folder under
`spark.checkpoint.dir`, which is deleted when the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from staymart.execution import run_concurrently
from staymart.functions.parsing import parse_bathrooms
from staymart.operators.columns import select_matching, union_with_label
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import nulls_last, get_top_rows
from staymart.plans import cleaning, consistency, enrichment, star
from staymart.plans.cities import run_cities
from staymart.plans.current_listings import CurrentListings
from staymart.plans.drill import simulate_restart
from staymart.plans.enrichment import AREA
from staymart.sources.tables import read_table, read_tables
from staymart.storage import create_scratch_folder

DEFAULT_SCRAPE_DATE = date(2025, 9, 26)

# Default query for `warehouse_sql`.
AREA_SUPPLY_SQL = """
    WITH last_load AS (
        SELECT max_by(row_count, run_timestamp) AS listings
        FROM pipeline_metadata WHERE table_name = 'fact_listing'
    ),
    per_area AS (
        SELECT neighbourhood_id, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
               count_if(validation_flags != '') AS n_flagged
        FROM fact_listing GROUP BY neighbourhood_id
    )
    SELECT neighbourhood_cleansed, n_listings, n_hosts, n_flagged, nbhd_median_price,
           100 * n_listings / (SELECT listings FROM last_load) AS supply_pct
    FROM per_area JOIN dim_neighbourhood USING (neighbourhood_id)
"""

_CLEANED_COLUMNS = (
    *(
        "id",
        "name",
        "host_id",
        "latitude",
        "longitude",
        "minimum_nights",
        "price",
        "bathrooms",
    ),
    *("host_since", "first_review", "last_review", "last_scraped"),
    *("room_type", "property_type", AREA),
    *("host_is_superhost", "host_identity_verified", "instant_bookable"),
    *("validation_flags", "is_id_duplicate", "is_fuzzy_duplicate"),
)
_ENRICHED_COLUMNS = (
    *("id", "price", AREA),
    *("listing_id", "review_count_raw", "first_review_date", "last_review_date"),
    *("host_tenure_years", "review_frequency_derived", "price_per_bedroom"),
    *("nbhd_median_price", "nbhd_listing_count", "nbhd_avg_review_score"),
)
_CITY_COLUMNS = (
    *("city_key", "id", "price", AREA),
    *("validation_flags", "is_id_duplicate", "is_fuzzy_duplicate"),
    *("review_count_raw", "host_tenure_years", "review_frequency_derived"),
    *("nbhd_median_price", "nbhd_listing_count"),
)


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings_detailed")


def _load_listings_with_derived_fields(
    spark: SparkSession, folder: str, scrape_date: date
) -> DataFrame:
    return enrichment.derive_fields(
        cleaning.clean_values(_read_listings(spark, folder)), scrape_date
    )


def _with_area_statistics(listings: DataFrame) -> DataFrame:
    return join_lookup(listings, enrichment.compute_area_statistics(listings), [AREA])


def _build_report_star_schema(
    spark: SparkSession, folder: str, dimension: str
) -> star.Star:
    """Build the fact table and the single dimension a report needs, skipping enrichment."""
    return star.build_star_schema(
        cleaning.clean_values(_read_listings(spark, folder)), [dimension]
    )


def listing_preview(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first `count` listings of the summary export in deterministic order."""
    columns = ("id", "name", "host_id", "neighbourhood", "room_type", "price")
    listings = read_table(spark, folder, "listings_summary").select(*columns)
    return get_top_rows(listings, nulls_last(*columns), count)


def host_and_score_columns(
    spark: SparkSession, folder: str, words: tuple[str, ...] = ("host", "review_scores")
) -> DataFrame:
    """Select the columns of the detailed export whose names contain any of `words`."""
    return select_matching(_read_listings(spark, folder), words)


def export_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity between the exports and count the orphans."""
    table_names = (
        "listings_detailed",
        "listings_summary",
        "reviews",
        "listing_calendar",
    )
    return consistency.check_export_keys(
        *read_tables(spark, folder, *table_names, "neighbourhoods")
    )


def review_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each listing's reported review count with the reviews table."""
    listings, reviews = read_tables(spark, folder, "listings_detailed", "reviews")
    return consistency.reconcile_review_counts(listings, reviews)


def duplicate_listing_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the ids of duplicate listings, following reposts transitively."""
    return consistency.find_duplicate_clusters(_read_listings(spark, folder))


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings that fail each validation rule or are duplicates."""
    return cleaning.summarize_flags(_read_listings(spark, folder))


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the price, date and boolean strings that fail to parse and become null in cleaning."""
    return cleaning.count_parse_failures(_read_listings(spark, folder))


def host_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hosts with conflicting values across listings, per host dimension column."""
    return consistency.count_host_conflicts(
        cleaning.standardize(_read_listings(spark, folder))
    )


def valid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that pass all validation rules."""
    valid_df = cleaning.filter_valid(
        cleaning.validate(cleaning.standardize(_read_listings(spark, folder)))
    )
    return valid_df.select(
        "id", "host_id", "price", "latitude", "longitude", "minimum_nights"
    )


def bathrooms_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's bathroom text, its parsed value and the backfilled bathroom count."""
    table_names = ("listings_detailed", "listing_updates")
    parsed = parse_bathrooms("bathrooms_text").alias("parsed_bathrooms")
    backfilled_dfs = (
        cleaning.backfill_bathrooms(table).select(
            "id", "bathrooms_text", parsed, "bathrooms"
        )
        for table in read_tables(spark, folder, *table_names)
    )
    return union_with_label(dict(zip(table_names, backfilled_dfs)), "table_name")


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the reviews into a count and a date range per listing."""
    return enrichment.summarize_reviews(read_table(spark, folder, "reviews"))


def area_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median price, listing count and mean rating per area."""
    return enrichment.compute_area_statistics(
        cleaning.standardize(_read_listings(spark, folder))
    )


def multi_city_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean and enrich every registered city, each with its own scrape date and statistics."""
    tables = read_tables(spark, folder, "city_registry", "listings_detailed", "reviews")
    result = run_cities(*tables, output or create_scratch_folder(spark, "cities"))
    return result.enriched.select(*_CITY_COLUMNS)


def dim_host(
    spark: SparkSession, folder: str, scrape_date: date = DEFAULT_SCRAPE_DATE
) -> DataFrame:
    """Build the host dimension from the first listing of each host."""
    return star.dim_host(_load_listings_with_derived_fields(spark, folder, scrape_date))


def dim_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Build the area dimension, with surrogate keys and each area's statistics."""
    listings = cleaning.standardize(_read_listings(spark, folder))
    return star.dim_neighbourhood(_with_area_statistics(listings))


def dim_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Build the room and property type dimension, with surrogate keys."""
    return star.dim_room_type(cleaning.standardize(_read_listings(spark, folder)))


def fact_listing(
    spark: SparkSession, folder: str, scrape_date: date = DEFAULT_SCRAPE_DATE
) -> DataFrame:
    """Build the fact table, with both surrogate keys resolved."""
    return star.build_star_schema(
        _load_listings_with_derived_fields(spark, folder, scrape_date)
    ).fact_listing


def warehouse_run_restart(
    spark: SparkSession, folder: str, scrape_date: date = DEFAULT_SCRAPE_DATE
) -> DataFrame:
    """Simulate recovery from an interrupted load and audit the resulting warehouse."""
    tables = read_tables(spark, folder, "listings_detailed", "reviews")
    audit = simulate_restart(*tables, scrape_date).audit()
    return audit.groupBy("table_name", "stored_rows").agg(
        F.count("*").alias("history_rows"),
        max_by("row_count", "load_no").alias("logged_rows"),
    )


def listing_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the listing updates into the current listings table.

    If the table does not exist in `output`, it is initialized with one row per exported listing.
    """
    listings, updates = read_tables(
        spark, folder, "listings_detailed", "listing_updates"
    )
    current = CurrentListings(spark, output or create_scratch_folder(spark, "upsert"))
    if not current.exists():
        current.start(listings)
    current.merge(updates)
    return current.read()
