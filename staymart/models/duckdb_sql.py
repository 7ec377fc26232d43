"""DuckDB SQL for the training set and its summary, referencing the source tables by name."""

from staymart.functions.duckdb_sql import money, nan_to_null

MODEL_FEATURES = f"""
    WITH priced AS (
        SELECT id, accommodates, {nan_to_null("bedrooms")} AS bedrooms, minimum_nights,
               number_of_reviews, availability_365, {money("price")} AS price, room_type
        FROM listings_detailed
    )
    SELECT * EXCLUDE (price, room_type),
           (dense_rank() OVER (ORDER BY room_type) - 1)::int AS room_type_enc, price, room_type
    FROM (SELECT * FROM priced WHERE COLUMNS(*) IS NOT NULL)
    WHERE price > 0 AND price <= (SELECT quantile_cont(price, 0.99) FROM priced)"""

TARGET_SUMMARY = f"""
    SELECT count(*) AS n_rows, 6 AS n_features, avg(price) AS mean_price,
           median(price) AS median_price, stddev_samp(price) AS std_price
    FROM ({MODEL_FEATURES})"""
