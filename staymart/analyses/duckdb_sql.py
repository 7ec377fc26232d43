"""DuckDB SQL equivalents of the market analyses, referencing the input tables by name."""

from staymart.functions.duckdb_sql import (
    day,
    flag,
    half_even,
    incomplete_beta,
    money,
    normal_tail,
    nan_to_null,
    strip_whitespace,
)

_SUMMARY = f"(SELECT * REPLACE ({nan_to_null('price')} AS price) FROM listings_summary)"
_LISTINGS = f"""(
    SELECT * REPLACE (
        {money("price")} AS price, {nan_to_null("review_scores_rating")} AS review_scores_rating,
        {nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
        {nan_to_null("bedrooms")} AS bedrooms
    ) FROM listings_detailed
)"""
_CALENDAR = f"""(
    SELECT listing_id, {day("date")} AS night, {flag("available")} AS is_free,
           {money("price")} AS amount
    FROM listing_calendar WHERE night IS NOT NULL
)"""


def _position_sql(order_by: str, dtype: str = "int") -> str:
    return f"(row_number() OVER (ORDER BY {order_by}))::{dtype} AS position"


PRICE_QUANTILES = f"""
    SELECT count(price) AS n, median(price) AS median_price,
           quantile_cont(price, 0.95) AS p95_price, quantile_cont(price, 0.99) AS p99_price,
           max(price) AS max_price
    FROM {_SUMMARY}"""

PRICE_OUTLIER_TRIM = f"""
    SELECT id, price, (SELECT p99_price FROM ({PRICE_QUANTILES})) AS price_cap
    FROM {_SUMMARY} WHERE price <= price_cap"""

_PRICE_VARIANTS = f"""
    SELECT 'all' AS variant, price AS value FROM {_SUMMARY} WHERE price IS NOT NULL
    UNION ALL SELECT 'trimmed', price FROM ({PRICE_OUTLIER_TRIM})"""


def _histogram_sql(samples: str, bins: int) -> str:
    return f"""
    WITH samples AS ({samples}), ranges AS (
        SELECT variant, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
               min(value) - margin AS low, max(value) + margin AS high
        FROM samples GROUP BY variant
    ), edges AS (
        SELECT variant, bin::int AS bin, low + bin * ((high - low) / {bins}) AS lower_edge, high
        FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges)
    )
    SELECT variant, bin, lower_edge, coalesce(next_edge, high) AS upper_edge,
           (SELECT count(*) FROM samples s
            WHERE s.variant = e.variant AND value >= lower_edge
              AND value < coalesce(next_edge, 'inf')) AS n
    FROM (SELECT *, lead(lower_edge) OVER (PARTITION BY variant ORDER BY bin) AS next_edge
          FROM edges) e"""


PRICE_HISTOGRAM = _histogram_sql(_PRICE_VARIANTS, 50)

PRICE_DENSITY_CURVE = f"""
    WITH variants AS (
        SELECT variant, list(value) AS prices, min(value) AS low, max(value) AS high,
               stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM ({_PRICE_VARIANTS}) GROUP BY variant HAVING low < high
    ), curve AS (
        SELECT variant, point::int AS point, low + point * ((high - low) / 199) AS x,
               list_avg([exp(-pow((x - p) / h, 2) / 2) FOR p IN prices]) / h / sqrt(2 * pi()) AS y
        FROM (SELECT *, unnest(range(200)) AS point FROM variants)
    )
    SELECT variant, point, x, CASE WHEN y < 1e-100 THEN 0 ELSE y END AS density FROM curve"""

MEDIAN_PRICE_BY_ROOM_TYPE = f"""
    SELECT {_position_sql("median(price) DESC, room_type")}, room_type, median(price) AS median_price
    FROM {_SUMMARY} WHERE room_type IS NOT NULL GROUP BY room_type"""

_RATINGS = f"""
    SELECT '' AS variant, review_scores_rating AS value FROM {_LISTINGS} WHERE value IS NOT NULL"""

RATING_SUMMARY = f"""
    SELECT count(*) AS n, median(value) AS median_rating, avg(value) AS mean_rating,
           100 * avg((value >= 4.5)::int) AS pct_at_least_4_5,
           100 * avg((value >= 4.8)::int) AS pct_at_least_4_8
    FROM ({_RATINGS})"""

RATING_HISTOGRAM = f"SELECT * EXCLUDE (variant) FROM ({_histogram_sql(_RATINGS, 30)})"

MONTHLY_REVIEW_DEMAND = f"""
    SELECT area AS neighbourhood_cleansed, date_trunc('month', {day("date")})::date AS month_start,
           count(DISTINCT id) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers,
           count(DISTINCT listing_id) AS n_listings
    FROM reviews LEFT JOIN (
        SELECT id AS listing_id, min({strip_whitespace("neighbourhood_cleansed")}) AS area
        FROM listings_detailed GROUP BY id
    ) USING (listing_id)
    WHERE id IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL"""

HOST_PORTFOLIO = """
    SELECT host_id, any_value(host_name ORDER BY id, host_name) AS host_name,
           count(*) AS total_listings,
           any_value(host_is_superhost ORDER BY id, host_is_superhost) AS is_superhost,
           CASE WHEN count(*) > 20 THEN 'Large (20+)' WHEN count(*) > 5 THEN 'Medium (6-20)'
                WHEN count(*) > 1 THEN 'Small (2-5)' ELSE 'Single (1)' END AS host_type
    FROM listings_detailed WHERE host_id IS NOT NULL GROUP BY host_id"""

HOST_SEGMENTS = f"""
    SELECT host_type, count(*) AS n_hosts, sum(total_listings)::bigint AS n_listings
    FROM ({HOST_PORTFOLIO}) GROUP BY host_type"""

SUPPLY_CONCENTRATION = f"""
    SELECT count(*) AS total_hosts, count(*) FILTER (total_listings = 1) AS single_hosts,
           count(*) FILTER (total_listings > 1) AS multi_hosts,
           100 * single_hosts / nullif(total_hosts, 0) AS single_host_pct,
           count(*) FILTER (total_listings > 20) AS large_hosts,
           100 * large_hosts / nullif(total_hosts, 0) AS large_host_pct,
           coalesce(sum(total_listings) FILTER (total_listings > 20), 0)::bigint AS large_listings,
           100 * large_listings / (SELECT nullif(count(*), 0) FROM listings_detailed)
               AS large_listing_pct
    FROM ({HOST_PORTFOLIO})"""

LOCATED_LISTINGS = f"""
    SELECT id, latitude, longitude, neighbourhood_cleansed, price, review_scores_rating
    FROM {_LISTINGS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

COORDINATE_EXTENT = f"""
    SELECT count(*) AS n_listings, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
           min(longitude) AS min_longitude, max(longitude) AS max_longitude
    FROM ({LOCATED_LISTINGS})"""

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"

LISTING_DENSITY_GRID = f"""
    SELECT floor(latitude * 100)::bigint AS cell_row, floor(longitude * 100)::bigint AS cell_column,
           count(*) AS n_listings
    FROM {_LISTINGS} WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL"""

AREA_MEDIAN_PRICES = f"""
    SELECT neighbourhood_cleansed AS neighbourhood, median(price) AS median_price
    FROM ({LOCATED_LISTINGS}) WHERE neighbourhood IS NOT NULL GROUP BY ALL"""

TOP_AREAS_BY_MEDIAN_PRICE = f"""
    SELECT {_position_sql("median_price DESC, neighbourhood")}, *
    FROM ({AREA_MEDIAN_PRICES}) QUALIFY position <= 5"""

PRICE_BY_CENTRE_DISTANCE = f"""
    SELECT city_key, floor(6371 * acos(least(greatest(
               sin(radians(latitude)) * sin(radians(centre_latitude))
               + cos(radians(latitude)) * cos(radians(centre_latitude))
               * cos(radians(longitude - centre_longitude)), -1), 1)))::int AS ring_km,
           count(*) AS n_listings, median(price) AS median_price
    FROM {_LISTINGS} JOIN city_registry USING (scrape_id) WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL"""

AREA_LISTING_COUNTS = f"""
    SELECT {_position_sql("count(*) DESC, neighbourhood", "bigint")}, neighbourhood,
           count(*) AS n_listings
    FROM listings_summary WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood"""

AREA_SIZE_FILTER = f"""
    SELECT id, neighbourhood, price, count(*) OVER (PARTITION BY neighbourhood) AS area_rows
    FROM {_SUMMARY} WHERE neighbourhood IS NOT NULL QUALIFY area_rows >= 30"""

CALENDAR_COVERAGE = f"""
    SELECT count(*) AS total_rows, count(*) - count(price) AS price_null_count,
           100 * avg((price IS NULL)::int) AS price_null_pct,
           100 * avg((adjusted_price IS NULL)::int) AS adjusted_price_null_pct,
           count(*) FILTER (available = 't') AS available_t,
           count(*) FILTER (available = 'f') AS available_f,
           count(available) - available_t - available_f AS available_other,
           count(*) - count(available) AS available_null, count(amount) AS priced_rows,
           min(amount) AS min_price, avg(amount) AS mean_price, max(amount) AS max_price
    FROM (SELECT *, {money("price")} AS amount FROM listing_calendar)"""

CALENDAR_OCCUPANCY_REVENUE = f"""
    SELECT listing_id, count(*) AS nights, count(*) FILTER (booked) AS booked_nights,
           avg(booked::int) AS occupancy, count(rate) FILTER (booked) AS priced_booked_nights,
           CASE WHEN booked_nights = 0 THEN 0 ELSE sum(rate) FILTER (booked) END AS revenue
    FROM (
        SELECT listing_id, NOT bool_and(is_free) AS booked, max(amount) FILTER (amount > 0) AS rate
        FROM {_CALENDAR} WHERE is_free IS NOT NULL GROUP BY listing_id, night
    ) GROUP BY listing_id"""

SEASONAL_PRICE_TREND = f"""
    SELECT date_trunc('month', night)::date AS month_start, count(*) AS n_rows,
           avg((NOT is_free)::int) AS unavailable_share, count(amount) AS priced_rows,
           avg(amount) AS mean_price, median(amount) AS median_price
    FROM {_CALENDAR} GROUP BY ALL"""


def _cohorts_sql(relation: str, value_expr: str, first_cohort_condition: str) -> str:
    return f"""(
        SELECT {value_expr} AS value, {first_cohort_condition} AS in_first FROM {relation}
        WHERE value IS NOT NULL AND in_first IS NOT NULL)"""


_IS_ENTIRE_HOME = (
    "CASE room_type WHEN 'Entire home/apt' THEN true WHEN 'Private room' THEN false END"
)
_ROOM_COHORTS = _cohorts_sql(_SUMMARY, "price", _IS_ENTIRE_HOME)
_HOST_COHORTS = _cohorts_sql(
    _LISTINGS, "review_scores_rating", flag("host_is_superhost")
)
_REVIEW_COHORTS = _cohorts_sql(_SUMMARY, "price", "number_of_reviews > 10")
_NIGHT_COHORTS = _cohorts_sql(_CALENDAR, "amount", "isodow(night) >= 6")
_SIGNIFICANCE_COLUMNS = """
    CASE WHEN p < 1e-12 THEN 0 WHEN p > 1 THEN 1 ELSE p END AS p_value, p < 0.05 AS significant"""


def _mann_whitney_sql(cohorts: str, num_tails: int) -> str:
    """Build the Mann-Whitney query, deriving U from the first cohort's sum of average ranks."""
    u_expr = "greatest(u, n1 * n2 - u)" if num_tails == 2 else "u"
    return f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY value) AS tied,
               rank() OVER (ORDER BY value) + (tied - 1) / 2 AS place
        FROM {cohorts}
    ), sums AS (
        SELECT count(*) FILTER (in_first) AS n1, count(*) FILTER (NOT in_first) AS n2,
               median(value) FILTER (in_first) AS median1,
               median(value) FILTER (NOT in_first) AS median2,
               coalesce(sum(place) FILTER (in_first), 0) - n1 * (n1 + 1) / 2 AS u,
               n1 * n2 * var_samp(place) / count(*) AS spread
        FROM ranked
    ), scored AS (
        SELECT *, ({u_expr} - n1 * n2 / 2 - 0.5) / sqrt(nullif(spread, 0)) AS z FROM sums
    )
    SELECT n1, n2, median1, median2, u, z, {_SIGNIFICANCE_COLUMNS}
    FROM (SELECT *, {num_tails} * {normal_tail("z")} AS p FROM scored)"""


ENTIRE_HOME_PRICE_TEST = _mann_whitney_sql(_ROOM_COHORTS, 1)
SUPERHOST_RATING_TEST = _mann_whitney_sql(_HOST_COHORTS, 1)
REVIEW_COUNT_PRICE_TEST = _mann_whitney_sql(_REVIEW_COHORTS, 2)
WEEKEND_PRICE_TEST = _mann_whitney_sql(_NIGHT_COHORTS, 2)


def _effect_label_sql(size: str, small: float, medium: float, large: float) -> str:
    return f"""CASE WHEN {size} >= {large} THEN 'large' WHEN {size} >= {medium} THEN 'medium'
        WHEN {size} >= {small} THEN 'small' WHEN {size} >= 0 THEN 'negligible'
        END AS effect_label"""


def _effect_size_sql(hypothesis: str, cohorts: str) -> str:
    return f"""
    SELECT '{hypothesis}' AS hypothesis, n1, n2, mean1, mean2,
           (mean1 - mean2) / nullif(sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)), 0)
               AS cohens_d,
           {_effect_label_sql("abs(cohens_d)", 0.2, 0.5, 0.8)}
    FROM (
        SELECT count(*) FILTER (in_first) AS n1, count(*) FILTER (NOT in_first) AS n2,
               avg(value) FILTER (in_first) AS mean1, avg(value) FILTER (NOT in_first) AS mean2,
               var_samp(value) FILTER (in_first) AS v1, var_samp(value) FILTER (NOT in_first) AS v2
        FROM {cohorts}
    )"""


COHORT_EFFECT_SIZES = f"""
    {_effect_size_sql("H1", _ROOM_COHORTS)} UNION ALL {_effect_size_sql("H2", _HOST_COHORTS)}
    UNION ALL {_effect_size_sql("H3", _REVIEW_COHORTS)}"""

_F_TAIL = incomplete_beta(
    "(1 - eta_squared)", "(df_within / 2)", "(df_between / 2)", 500_000
)

AREA_PRICE_ANOVA = f"""
    WITH sums AS (
        SELECT count(DISTINCT neighbourhood) AS n_groups, count(*) AS n_prices,
               sum(pow(area_mean - market_mean, 2)) AS ss_between,
               sum(pow(price - area_mean, 2)) AS ss_within
        FROM (
            SELECT *, avg(price) OVER (PARTITION BY neighbourhood) AS area_mean,
                   avg(price) OVER () AS market_mean
            FROM ({AREA_SIZE_FILTER}) WHERE price IS NOT NULL
        )
    ), ratios AS (
        SELECT *, nullif(n_groups - 1, 0) AS df_between, n_prices - n_groups AS df_within,
               ss_between / df_between * df_within / nullif(ss_within, 0) AS f_statistic,
               ss_between / nullif(ss_between + ss_within, 0) AS eta_squared
        FROM sums
    )
    SELECT n_groups, n_prices, ss_between, ss_within, f_statistic, {_SIGNIFICANCE_COLUMNS}, eta_squared,
           {_effect_label_sql("eta_squared", 0.01, 0.06, 0.14)}
    FROM (SELECT *, CASE WHEN f_statistic = 0 THEN 1 WHEN f_statistic > 0 THEN {_F_TAIL} END AS p
          FROM ratios)"""


def _test_result_sql(hypothesis: str, test_sql: str, cohorts: str) -> str:
    return f"""
    SELECT hypothesis, t.n1 + t.n2 AS n, u AS statistic, p_value, significant,
           cohens_d AS effect_size, effect_label
    FROM ({test_sql}) t POSITIONAL JOIN ({_effect_size_sql(hypothesis, cohorts)})"""


HYPOTHESIS_TEST_REPORT = f"""
    {_test_result_sql("H1", ENTIRE_HOME_PRICE_TEST, _ROOM_COHORTS)}
    UNION ALL {_test_result_sql("H2", SUPERHOST_RATING_TEST, _HOST_COHORTS)}
    UNION ALL {_test_result_sql("H3", REVIEW_COUNT_PRICE_TEST, _REVIEW_COHORTS)}
    UNION ALL {_test_result_sql("H5", WEEKEND_PRICE_TEST, _NIGHT_COHORTS)}
    UNION ALL SELECT 'H4', n_prices, f_statistic, p_value, significant, eta_squared, effect_label
    FROM ({AREA_PRICE_ANOVA})"""


def _price_intervals_sql(group_col: str, limit_clause: str = "") -> str:
    """Build the 95% confidence interval query, finding the Student's t critical value by bisection."""
    coverage = incomplete_beta(
        "(t * t / (n - 1 + t * t))", "0.5", "((n - 1) / 2)", 8000
    )
    return f"""
    WITH RECURSIVE moments AS (
        SELECT {group_col}, count(*) AS n_listings, count(price) AS n, avg(price) AS mean_price,
               stddev_samp(price) / sqrt(n) AS std_error
        FROM {_SUMMARY} WHERE {group_col} IS NOT NULL GROUP BY {group_col}
        ORDER BY n_listings DESC, {group_col} {limit_clause}
    ), search AS (
        SELECT DISTINCT n, 8::double AS t, 4::double AS step FROM moments WHERE n > 1
        UNION ALL
        SELECT n, t + CASE WHEN {coverage} < 0.95 THEN step ELSE -step END, step / 2
        FROM search WHERE step > 1e-13
    )
    SELECT moments.*, mean_price - t * std_error AS ci_low, mean_price + t * std_error AS ci_high
    FROM moments LEFT JOIN (SELECT n, t FROM search WHERE step <= 1e-13) USING (n)"""


PRICE_INTERVAL_BY_ROOM_TYPE = f"""
    SELECT * EXCLUDE (n_listings) FROM ({_price_intervals_sql("room_type")})"""

PRICE_INTERVAL_TOP_AREAS = _price_intervals_sql("neighbourhood", "LIMIT 5")

CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED (
        SELECT * FROM (
            SELECT row_number() OVER () AS listing, price, accommodates::double AS accommodates,
                   bedrooms, number_of_reviews, review_scores_rating, availability_365,
                   minimum_nights
            FROM (SELECT * FROM {_LISTINGS} UNION ALL BY NAME SELECT NULL AS id)
        ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (listing))))
    )
    SELECT a.measure AS x, b.measure AS y, count(a.value + b.value) AS n,
           {nan_to_null("corr(a.value, b.value)")} AS r
    FROM cells a JOIN cells b USING (listing) GROUP BY x, y"""

PRICE_CORRELATES = f"""
    SELECT {_position_sql("abs(m.r) DESC, y")}, y AS feature, {half_even("m.r", 3)} AS r
    FROM ({CORRELATION_MATRIX}) m WHERE x = 'price' AND y != 'price'"""

MARKET_OVERVIEW_REPORT = f"""
    SELECT * FROM (
        SELECT median_price AS price_median, p95_price AS price_p95, p99_price AS price_p99,
               q.max_price AS price_max, (SELECT count(*) FROM listings_detailed) AS listings,
               n_listings AS located_listings, total_hosts AS hosts, single_host_pct,
               large_listing_pct AS large_host_listing_pct, median_rating AS rating_median,
               mean_rating AS rating_mean, pct_at_least_4_8 AS top_rating_pct,
               total_rows AS calendar_rows, price_null_pct AS calendar_price_null_pct
        FROM ({PRICE_QUANTILES}) q POSITIONAL JOIN ({COORDINATE_EXTENT})
        POSITIONAL JOIN ({SUPPLY_CONCENTRATION}) POSITIONAL JOIN ({RATING_SUMMARY})
        POSITIONAL JOIN ({CALENDAR_COVERAGE})
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))"""
