"""Enrichment of cleaned listings with review summaries, derived fields and area statistics.

Ages are computed as of the scrape date rather than the current date, so reruns are reproducible.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, isnotnull, lit, try_divide

from staymart.execution import checkpoint, run_concurrently, measure
from staymart.functions.numeric import clip, round_half_even
from staymart.functions.parsing import parse_date
from staymart.operators.columns import has_columns, require_columns
from staymart.operators.lookup import LookupTable, join_lookups
from staymart.operators.quantiles import median, rank_distinct_values
from staymart.plans.cleaning import clean_values, duplicate_flags, materialize_key_rows

AREA = "neighbourhood_cleansed"
# The listing columns required to build the enriched table and the star schema.
REQUIRED_COLUMNS = ("id", "host_id", "price", AREA, "review_scores_rating")

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Return each listing's count of review ids and review date range. Supports streaming."""
    return (
        reviews.withColumn("date", parse_date("date"))
        .groupBy("listing_id")
        .agg(
            count("id").alias("review_count_raw"),
            F.min("date").alias("first_review_date"),
            F.max("date").alias("last_review_date"),
        )
        .filter("listing_id IS NOT NULL")
    )


def compute_area_statistics(cleaned: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute exact median price, listing count and mean rating per non-null area in one scan."""
    keys = [*scope, AREA]
    ranked = rank_distinct_values(
        cleaned.filter(isnotnull(AREA)),
        "price",
        keys,
        rating_sum=F.sum("review_scores_rating"),
        ratings=count("review_scores_rating"),
    )
    return ranked.groupBy(*keys).agg(
        median().alias("nbhd_median_price"),
        expr("sum(rows) AS nbhd_listing_count"),
        expr("try_divide(sum(rating_sum), sum(ratings)) AS nbhd_avg_review_score"),
    )


def derive_fields(cleaned: DataFrame, scrape_date: date | Column) -> DataFrame:
    """Add host tenure, reviews per month and price per bedroom, where their input columns exist."""
    days_since = partial(datediff, lit(scrape_date))
    fields = {}
    if has_columns(cleaned, "host_since"):
        fields["host_tenure_years"] = round_half_even(
            days_since("host_since") / DAYS_PER_YEAR, 2
        )
    if has_columns(cleaned, "first_review", "number_of_reviews"):
        # Clamp the age to at least one month so a recent first review does not inflate the rate.
        months = clip(days_since("first_review") / DAYS_PER_MONTH, lower=1.0)
        fields["review_frequency_derived"] = round_half_even(
            col("number_of_reviews") / months, 3
        )
    if has_columns(cleaned, "price", "bedrooms"):
        fields["price_per_bedroom"] = round_half_even(
            try_divide("price", "bedrooms"), 2
        )
    return cleaned.withColumns(fields)


def _build_lookup_tables(
    cleaned: DataFrame, reviews: DataFrame, scope: Sequence[str]
) -> list[LookupTable]:
    review_summary = summarize_reviews(reviews).withColumn("id", col("listing_id"))
    return run_concurrently(
        cleaned.sparkSession,
        [
            lambda: LookupTable(measure(review_summary), ["id"]),
            lambda: LookupTable(
                measure(compute_area_statistics(cleaned, scope)), [*scope, AREA]
            ),
        ],
    )


def _add_enrichment_columns(
    listings: DataFrame,
    key_rows: DataFrame,
    lookups: list[LookupTable],
    scrape_date: date | Column,
) -> DataFrame:
    """Join `lookups`, add derived fields, and move the last lookup's area statistics to the end."""
    enriched = derive_fields(join_lookups(listings, lookups, key_rows), scrape_date)
    return enriched.selectExpr(
        f"* EXCEPT ({', '.join(lookups[-1].added)})", *lookups[-1].added
    )


def enrich(
    cleaned: DataFrame,
    reviews: DataFrame,
    scrape_date: date | Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one enriched row per cleaned listing; review and area columns are null if unmatched."""
    require_columns(cleaned, REQUIRED_COLUMNS)
    lookups = _build_lookup_tables(cleaned, reviews, scope)
    key_rows = cleaned.select(*scope, "id", AREA)
    # Hot key detection is only needed for shuffle joins.
    if not all(lookup.table.fits_broadcast for lookup in lookups):
        key_rows = checkpoint(key_rows)
    return _add_enrichment_columns(cleaned, key_rows, lookups, scrape_date)


def clean_and_enrich(
    listings: DataFrame,
    reviews: DataFrame,
    scrape_date: date | Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Equivalent to `enrich(clean(listings), ...)`, for runs that don't store the cleaned table.

    The listings are scanned twice. The first scan checkpoints the few columns used for aggregates
    and hot key detection. The second reads the full rows, which are shuffled at most once.
    """
    require_columns(listings, REQUIRED_COLUMNS)
    key_rows = materialize_key_rows(listings, scope, *REQUIRED_COLUMNS)
    validated, duplicate_lookups, enrichment_lookups = run_concurrently(
        listings.sparkSession,
        [
            partial(clean_values, listings, scope, key_rows),
            partial(duplicate_flags, key_rows, scope),
            partial(_build_lookup_tables, key_rows, reviews, scope),
        ],
    )
    return _add_enrichment_columns(
        validated, key_rows, [*duplicate_lookups, *enrichment_lookups], scrape_date
    )
