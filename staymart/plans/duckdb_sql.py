"""DuckDB reference SQL for the quality and warehouse queries, reading the input tables by name."""

from staymart.functions.duckdb_sql import (
    bathrooms,
    day,
    flag,
    half_even,
    money,
    nan_to_null,
    strip_whitespace,
)

_AREA = "neighbourhood_cleansed"


def _build_validation_sql(table: str) -> str:
    return f"""
        SELECT *, concat(
            CASE WHEN price <= 0 THEN 'negative_or_zero_price;' END,
            CASE WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'invalid_latitude;' END,
            CASE WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'invalid_longitude;' END,
            CASE WHEN minimum_nights <= 0 THEN 'invalid_minimum_nights;' END
        ) AS validation_flags
        FROM (
            SELECT * REPLACE (
                {money("price")} AS price, {flag("host_is_superhost")} AS host_is_superhost,
                {nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
                {nan_to_null("bedrooms")} AS bedrooms, {nan_to_null("bathrooms")} AS bathrooms,
                {nan_to_null("review_scores_rating")} AS review_scores_rating,
                {strip_whitespace("room_type")} AS room_type, {strip_whitespace("property_type")} AS property_type,
                {strip_whitespace(_AREA)} AS {_AREA}
            ) FROM {table}
        )"""


VALIDATED_UPDATES = _build_validation_sql("listing_updates")

_DETAILED_LISTINGS = f"""(
    SELECT * REPLACE (
        {day("host_since")} AS host_since, {day("first_review")} AS first_review,
        {day("last_review")} AS last_review, {day("last_scraped")} AS last_scraped,
        {flag("host_identity_verified")} AS host_identity_verified,
        {flag("instant_bookable")} AS instant_bookable,
        {nan_to_null("host_total_listings_count")} AS host_total_listings_count
    ) FROM listings_detailed
)"""
_SINGLE_CITY_LISTINGS = f"(SELECT *, '' AS city_key, date '2025-09-26' AS data_date FROM {_DETAILED_LISTINGS})"
_MULTI_CITY_LISTINGS = f"{_DETAILED_LISTINGS} JOIN city_registry USING (scrape_id)"
_NARROW_LISTINGS = """(
    SELECT *, '' AS city_key, NULL::date AS data_date, NULL::date AS host_since,
           NULL::date AS first_review, NULL AS neighbourhood_group_cleansed
    FROM listing_updates
)"""

REVIEW_SUMMARY = f"""
    SELECT listing_id, count(id) AS review_count_raw,
           min({day("date")}) AS first_review_date, max({day("date")}) AS last_review_date
    FROM reviews GROUP BY listing_id"""


def _build_warehouse_ctes(listings: str = _SINGLE_CITY_LISTINGS) -> str:
    """Build a WITH clause with a CTE for every table from the cleaned listings to the fact table."""
    tenure = "(data_date - host_since) / 365.25::double"
    frequency = (
        "number_of_reviews / greatest((data_date - first_review) / 30.44::double, 1)"
    )
    return f"""
    WITH cleaned AS (
        SELECT * REPLACE (
                   CASE WHEN count(bathrooms) OVER (PARTITION BY city_key) > 0 THEN bathrooms
                        ELSE {bathrooms("bathrooms_text")} END AS bathrooms),
               count(*) OVER (PARTITION BY city_key, id) > 1 AS is_id_duplicate,
               count(*) OVER (PARTITION BY city_key, name, host_id, latitude, longitude) > 1
                   AS is_fuzzy_duplicate
        FROM ({_build_validation_sql(listings)})
    ), areas AS (
        SELECT city_key, {_AREA}, median(price) AS nbhd_median_price,
               count(*) AS nbhd_listing_count, avg(review_scores_rating) AS nbhd_avg_review_score
        FROM cleaned WHERE {_AREA} IS NOT NULL GROUP BY ALL
    ), enriched AS (
        SELECT *, {half_even(tenure, 2)} AS host_tenure_years,
               CASE WHEN first_review IS NOT NULL THEN {half_even(frequency, 3)} END
                   AS review_frequency_derived,
               {half_even("price / nullif(bedrooms, 0)", 2)} AS price_per_bedroom
        FROM cleaned LEFT JOIN areas USING (city_key, {_AREA})
        LEFT JOIN ({REVIEW_SUMMARY}) ON id = listing_id
    ), dim_host AS (
        SELECT host_id, host_name, host_since, host_tenure_years, host_is_superhost,
               host_identity_verified, host_total_listings_count, host_response_rate
        FROM enriched
        QUALIFY 1 = row_number() OVER (
            PARTITION BY host_id ORDER BY id, host_name, host_since, host_is_superhost,
            host_identity_verified, host_total_listings_count, host_response_rate)
    ), dim_neighbourhood AS (
        SELECT row_number() OVER (ORDER BY id, {_AREA}) AS neighbourhood_id, {_AREA},
               neighbourhood_group_cleansed, nbhd_median_price, nbhd_listing_count,
               nbhd_avg_review_score
        FROM (
            SELECT * FROM enriched QUALIFY 1 = row_number() OVER (
                PARTITION BY {_AREA} ORDER BY id, neighbourhood_group_cleansed)
        )
    ), dim_room_type AS (
        SELECT row_number() OVER (ORDER BY min(id), room_type, property_type) AS room_type_id,
               room_type, property_type
        FROM enriched GROUP BY room_type, property_type
    ), fact_listing AS (
        SELECT id AS listing_id, host_id, neighbourhood_id, room_type_id, price, accommodates,
               bedrooms, bathrooms, minimum_nights, number_of_reviews, review_scores_rating,
               availability_365, price_per_bedroom, review_frequency_derived, latitude, longitude,
               validation_flags
        FROM enriched e
        JOIN dim_neighbourhood a ON e.{_AREA} IS NOT DISTINCT FROM a.{_AREA}
        JOIN dim_room_type r ON e.room_type IS NOT DISTINCT FROM r.room_type
                            AND e.property_type IS NOT DISTINCT FROM r.property_type
    )"""


CLEAN_LISTINGS = f"""{_build_warehouse_ctes()}
    SELECT id, name, host_id, latitude, longitude, minimum_nights, price, bathrooms, host_since,
           first_review, last_review, last_scraped, room_type, property_type, {_AREA},
           host_is_superhost, host_identity_verified, instant_bookable, validation_flags,
           is_id_duplicate, is_fuzzy_duplicate
    FROM cleaned"""

VALID_LISTINGS = f"""{_build_warehouse_ctes()}
    SELECT id, host_id, price, latitude, longitude, minimum_nights
    FROM cleaned WHERE validation_flags = ''"""

FLAG_SUMMARY = f"""{_build_warehouse_ctes()}
    SELECT count(*) AS total_rows,
           count(*) FILTER (contains(validation_flags, 'price')) AS bad_price,
           count(*) FILTER (contains(validation_flags, 'latitude')) AS bad_latitude,
           count(*) FILTER (contains(validation_flags, 'longitude')) AS bad_longitude,
           count(*) FILTER (contains(validation_flags, 'nights')) AS bad_minimum_nights,
           count(*) FILTER (validation_flags != '') AS flagged_rows,
           count(*) FILTER (is_id_duplicate) AS id_duplicate_rows,
           count(*) FILTER (is_fuzzy_duplicate) AS fuzzy_duplicate_rows
    FROM cleaned"""

_PARSERS = {
    "price": money,
    **dict.fromkeys(["host_since", "first_review", "last_review", "last_scraped"], day),
    **dict.fromkeys(
        ["host_is_superhost", "host_identity_verified", "instant_bookable"], flag
    ),
}

CLEANING_LOSSES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS text, count(*) AS n_rows FROM listings_detailed
        WHERE {name} IS NOT NULL AND {parse(name)} IS NULL GROUP BY {name}"""
    for name, parse in _PARSERS.items()
)

HOST_CONFLICTS = f"""{_build_warehouse_ctes()}
    SELECT column_name, count(*) AS n_hosts, count(*) FILTER (variants > 1) AS conflicting_hosts,
           coalesce(sum(listings) FILTER (variants > 1), 0)::bigint AS affected_listings
    FROM (
        SELECT count(*) AS listings, count(DISTINCT COLUMNS([
            'host_name', 'host_since', 'host_is_superhost', 'host_identity_verified',
            'host_total_listings_count', 'host_response_rate']))
        FROM cleaned WHERE host_id IS NOT NULL GROUP BY host_id
    ) UNPIVOT (variants FOR column_name IN (COLUMNS(* EXCLUDE (listings)))) GROUP BY ALL"""

AREA_STATISTICS = f"{_build_warehouse_ctes()} SELECT * EXCLUDE (city_key) FROM areas"

ENRICH_LISTINGS = f"""{_build_warehouse_ctes()}
    SELECT id, price, {_AREA}, listing_id, review_count_raw, first_review_date, last_review_date,
           host_tenure_years, review_frequency_derived, price_per_bedroom, nbhd_median_price,
           nbhd_listing_count, nbhd_avg_review_score
    FROM enriched"""

RUN_WITHOUT_REVIEWS = f"""
    SELECT * REPLACE (NULL::bigint AS listing_id, NULL::bigint AS review_count_raw,
                      NULL::date AS first_review_date, NULL::date AS last_review_date)
    FROM ({ENRICH_LISTINGS})"""

MULTI_CITY_RUN = f"""{_build_warehouse_ctes(_MULTI_CITY_LISTINGS)}
    SELECT city_key, id, price, {_AREA}, validation_flags, is_id_duplicate, is_fuzzy_duplicate,
           review_count_raw, host_tenure_years, review_frequency_derived, nbhd_median_price,
           nbhd_listing_count
    FROM enriched"""

DIM_HOST = f"{_build_warehouse_ctes()} SELECT * FROM dim_host"
DIM_NEIGHBOURHOOD = f"{_build_warehouse_ctes()} SELECT * FROM dim_neighbourhood"
DIM_ROOM_TYPE = f"{_build_warehouse_ctes()} SELECT * FROM dim_room_type"
FACT_LISTING = f"{_build_warehouse_ctes()} SELECT * FROM fact_listing"

NARROW_EXPORT_RUN = f"""{_build_warehouse_ctes(_NARROW_LISTINGS)}
    SELECT * EXCLUDE (review_frequency_derived) FROM fact_listing"""

LISTING_DETAILS = f"""{_build_warehouse_ctes()}
    SELECT fact_listing.*, host_name, host_is_superhost, host_tenure_years, host_response_rate,
           {_AREA}, nbhd_median_price, nbhd_listing_count, room_type, property_type
    FROM fact_listing LEFT JOIN dim_host USING (host_id)
    JOIN dim_neighbourhood USING (neighbourhood_id) JOIN dim_room_type USING (room_type_id)"""

_AVG_PRICE = "round(avg(price) * 100) / 100 AS avg_price"

AVG_PRICE_BY_NEIGHBOURHOOD = f"""{_build_warehouse_ctes()}
    SELECT (row_number() OVER (ORDER BY avg_price DESC, {_AREA}))::int AS position, *
    FROM (SELECT {_AREA}, nbhd_listing_count, {_AVG_PRICE} FROM enriched GROUP BY ALL)
    QUALIFY position <= 10"""

SUPERHOST_PRICE_PREMIUM = f"""{_build_warehouse_ctes()}
    SELECT host_is_superhost, {_AVG_PRICE}, count(*) AS n_listings
    FROM fact_listing JOIN dim_host USING (host_id) GROUP BY ALL"""

ROOM_TYPE_DISTRIBUTION = f"""{_build_warehouse_ctes()}
    SELECT (row_number() OVER (ORDER BY n_listings DESC, room_type))::int AS position, *
    FROM (SELECT room_type, count(*) AS n_listings, {_AVG_PRICE} FROM cleaned GROUP BY ALL)"""

STAR_MARKET_SUMMARY = f"""
    SELECT {_AREA}, room_type, host_is_superhost, count(*) AS n_listings,
           count(DISTINCT host_id) AS n_hosts, avg(price) AS avg_price,
           avg(review_scores_rating) AS avg_rating, nbhd_median_price
    FROM ({LISTING_DETAILS}) WHERE validation_flags = '' AND host_id IS NOT NULL GROUP BY ALL"""


def _build_column_profile_sql(table: str, source: str | None = None) -> str:
    """Build a query that returns one row per column of a table, with its type and counts."""
    source = source or table
    when_not_nan = (
        "CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::text NOT LIKE '%nan'"
    )
    return f"""
        SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::int AS position,
               replace(lower(column_type), 'varchar', 'string') AS dtype, non_null_count, n_unique,
               (SELECT count(*) FROM {source}) AS table_rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS distinct_rows,
               (count(*) OVER ())::int AS table_columns
        FROM (DESCRIBE SELECT * FROM {source})
        POSITIONAL JOIN (
            UNPIVOT (SELECT count({when_not_nan} THEN COLUMNS(*) END) FROM {source})
            ON COLUMNS(*) INTO NAME counted VALUE non_null_count)
        POSITIONAL JOIN (
            UNPIVOT (SELECT count(DISTINCT {when_not_nan} THEN COLUMNS(*) END) FROM {source})
            ON COLUMNS(*) INTO NAME compared VALUE n_unique)"""


_NULL_PCT = half_even("(table_rows - non_null_count) / table_rows * 100", 2)

RAW_QUALITY_REPORT = f"""
    SELECT table_name, column_name, dtype, table_rows - non_null_count AS null_count,
           {_NULL_PCT} AS null_pct, n_unique, table_rows,
           table_rows - distinct_rows AS table_duplicate_rows
    FROM ({_build_column_profile_sql("listings_summary")} UNION ALL {_build_column_profile_sql("listings_detailed")}
          UNION ALL {_build_column_profile_sql("neighbourhoods")}
          UNION ALL {_build_column_profile_sql("reviews", "(SELECT * EXCLUDE (reviewer_name) FROM reviews)")})
    WHERE table_rows > 0"""

TABLE_OVERVIEW = f"""
    SELECT * EXCLUDE (n_unique, distinct_rows)
    FROM ({_build_column_profile_sql("listings_summary")} UNION ALL {_build_column_profile_sql("listings_detailed")}
          UNION ALL {_build_column_profile_sql("reviews")} UNION ALL {_build_column_profile_sql("listing_calendar")})"""

NULL_RANKING = f"""
    SELECT (row_number() OVER (ORDER BY null_percentage DESC, column_name))::int AS position, *
    FROM (
        SELECT column_name, table_rows - non_null_count AS null_count,
               {_NULL_PCT} AS null_percentage
        FROM ({_build_column_profile_sql("listings_summary")}) WHERE null_count > 0
    )"""

LISTING_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY id, name, host_id, neighbourhood, room_type, price))::int
               AS position, *
    FROM (SELECT id, name, host_id, neighbourhood, room_type, {nan_to_null("price")} AS price
          FROM listings_summary)
    QUALIFY position <= 5"""

BATHROOMS_BACKFILL = f"""
    SELECT table_name, id, bathrooms_text, {bathrooms("bathrooms_text")} AS parsed_bathrooms,
           CASE WHEN count({nan_to_null("bathrooms")}) OVER (PARTITION BY table_name) = 0
                THEN parsed_bathrooms ELSE {nan_to_null("bathrooms")} END AS bathrooms
    FROM (SELECT 'listings_detailed' AS table_name, * FROM listings_detailed
          UNION ALL BY NAME SELECT 'listing_updates' AS table_name, * FROM listing_updates)"""


def _build_foreign_key_check_sql(
    child_table: str,
    foreign_key: str,
    parent_keys: str = "SELECT id FROM listings_detailed",
) -> str:
    return f"""
        SELECT '{child_table}' AS child_table, count(is_child) AS child_rows,
               count(is_child) FILTER (used IS NULL) AS null_key_rows,
               count(used) FILTER (known IS NULL) AS orphan_rows,
               count(DISTINCT used) FILTER (known IS NULL) AS orphan_keys,
               count(known) FILTER (used IS NULL) AS unused_parent_keys
        FROM (SELECT {foreign_key} AS used, true AS is_child FROM {child_table})
        FULL JOIN (SELECT DISTINCT * FROM ({parent_keys})) parent(known) ON used = known"""


_AREA_NAMES = f"SELECT {strip_whitespace('neighbourhood')} FROM neighbourhoods"

EXPORT_KEY_CHECK = f"""
    {_build_foreign_key_check_sql("listings_summary", "id")} UNION ALL {_build_foreign_key_check_sql("reviews", "listing_id")}
    UNION ALL {_build_foreign_key_check_sql("listing_calendar", "listing_id")}
    UNION ALL {_build_foreign_key_check_sql("listings_detailed", strip_whitespace(_AREA), _AREA_NAMES)}"""

REVIEW_COUNT_RECONCILIATION = """
    SELECT coalesce(id, listing_id) AS listing_id, claimed_reviews,
           coalesce(delivered, 0) AS delivered_reviews,
           delivered_reviews - claimed_reviews AS difference,
           CASE WHEN id IS NULL THEN 'unknown_listing' WHEN claimed_reviews IS NULL THEN 'no_claim'
                WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'fewer' ELSE 'more'
           END AS status
    FROM (SELECT id, max(number_of_reviews) AS claimed_reviews FROM listings_detailed GROUP BY id)
    FULL JOIN (SELECT listing_id, count(DISTINCT id) AS delivered FROM reviews GROUP BY listing_id)
    ON id = listing_id"""

LATEST_UPDATES = f"""
    SELECT * FROM ({VALIDATED_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, update_id DESC) = 1"""

LISTING_UPSERT = f"""{_build_warehouse_ctes()}
    SELECT id, host_id, {_AREA}, room_type, price, minimum_nights, update_id,
           CASE WHEN id IN (SELECT id FROM cleaned) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM ({LATEST_UPDATES})
    UNION ALL
    SELECT id, host_id, {_AREA}, room_type, price, minimum_nights, NULL, 'kept'
    FROM cleaned WHERE id NOT IN (SELECT id FROM listing_updates)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY last_scraped DESC, host_id, {_AREA}, room_type, price, minimum_nights)"""
