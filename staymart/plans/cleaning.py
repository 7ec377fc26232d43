"""Listing cleaning. Invalid rows are flagged, never dropped, so each analysis can filter as needed.

A step is skipped if its input column is missing, and unknown columns pass through. `scope` lists
grouping columns, such as the city, that split the rows into independently processed datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from staymart.execution import checkpoint
from staymart.functions.geo import valid_latitude, valid_longitude
from staymart.functions.numeric import total
from staymart.functions.parsing import (
    parse_bathrooms,
    parse_date,
    parse_flag,
    parse_money,
    strip_white_space,
)
from staymart.operators.columns import (
    has_columns,
    nan_to_null,
    get_existing_columns,
    union_all,
)
from staymart.operators.duplicates import duplicate_tables, repeated_keys
from staymart.operators.lookup import LookupTable, join_lookup, join_lookups

# The parser that standardizes each string column of a listing.
_PARSERS = {
    "price": parse_money,
    "host_since": parse_date,
    "first_review": parse_date,
    "last_review": parse_date,
    "last_scraped": parse_date,
    "room_type": strip_white_space,
    "property_type": strip_white_space,
    "neighbourhood_cleansed": strip_white_space,
    "host_is_superhost": parse_flag,
    "host_identity_verified": parse_flag,
    "instant_bookable": parse_flag,
}

# Rows that match on these columns are duplicate listings, even if their ids differ.
LISTING_DEDUP_KEY = ("name", "host_id", "latitude", "longitude")

# Maps each validation flag to its count column in `summarize_flags`.
_FLAG_COUNTS = {
    "negative_or_zero_price": "bad_price",
    "invalid_latitude": "bad_latitude",
    "invalid_longitude": "bad_longitude",
    "invalid_minimum_nights": "bad_minimum_nights",
}


def standardize(listings: DataFrame) -> DataFrame:
    """Parse prices, dates and flags, and trim categories. Stateless, so it supports streaming."""
    string_cols = [
        name
        for name, dtype in listings.dtypes
        if name in _PARSERS and dtype == "string"
    ]
    return nan_to_null(listings).withColumns(
        {name: _PARSERS[name](name) for name in string_cols}
    )


def _build_violation_conditions(listings: DataFrame) -> dict[str, Column]:
    """Return each flag's condition. Null coordinates fail; null prices and minimum nights pass."""
    conditions = {}
    if has_columns(listings, "price"):
        conditions["negative_or_zero_price"] = col("price") <= 0
    if has_columns(listings, "latitude", "longitude"):
        conditions["invalid_latitude"] = isnull("latitude") | ~valid_latitude()
        conditions["invalid_longitude"] = isnull("longitude") | ~valid_longitude()
    if has_columns(listings, "minimum_nights"):
        conditions["invalid_minimum_nights"] = col("minimum_nights") <= 0
    return conditions


def validate(standardized: DataFrame) -> DataFrame:
    """Add `validation_flags`: each failed rule's name plus a semicolon; empty for a valid row."""
    flags = (
        when(violated, f"{flag};")
        for flag, violated in _build_violation_conditions(standardized).items()
    )
    return standardized.withColumn("validation_flags", concat_ws("", *flags))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule. Duplicates are not considered invalid."""
    return validated.filter("validation_flags = ''")


def backfill_bathrooms(
    listings: DataFrame, scope: Sequence[str] = (), key_rows: DataFrame | None = None
) -> DataFrame:
    """Backfill `bathrooms` from `bathrooms_text` in datasets where it is missing or entirely null.

    If the source provides any counts, nulls are kept so that source and parsed values never mix.
    """
    if not has_columns(listings, "bathrooms_text"):
        return listings
    parsed = parse_bathrooms("bathrooms_text")
    if not has_columns(listings, "bathrooms"):
        return listings.withColumn("bathrooms", parsed)
    non_null_rows = (key_rows or listings).filter("bathrooms IS NOT NULL")
    if scope:
        scopes_with_counts = non_null_rows.select(
            *scope, lit(True).alias("_has_counts")
        ).distinct()
        listings = join_lookup(listings, scopes_with_counts, scope, nulls_match=True)
        has_counts = col("_has_counts")
    else:
        has_counts = non_null_rows.exists()
    bathrooms = when(has_counts, col("bathrooms")).otherwise(parsed)
    return listings.withColumn("bathrooms", bathrooms).drop("_has_counts")


def materialize_key_rows(
    listings: DataFrame, scope: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Standardize and checkpoint the few columns that cross-row operations need."""
    columns = dict.fromkeys(
        [*scope, "id", *LISTING_DEDUP_KEY, "bathrooms", *extra_cols]
    )
    return checkpoint(
        standardize(listings.select(*get_existing_columns(listings, columns)))
    )


def clean_values(
    listings: DataFrame, scope: Sequence[str] = (), key_rows: DataFrame | None = None
) -> DataFrame:
    """Apply every step of `clean` except duplicate flagging, the only one that shuffles."""
    return validate(backfill_bathrooms(standardize(listings), scope, key_rows))


def duplicate_flags(
    listings: DataFrame, scope: Sequence[str] = ()
) -> list[LookupTable]:
    """Build lookup tables that flag all rows sharing an id or a `LISTING_DEDUP_KEY`."""
    keys = {
        "is_id_duplicate": ["id"],
        "is_fuzzy_duplicate": get_existing_columns(listings, LISTING_DEDUP_KEY),
    }
    return duplicate_tables(
        listings, {flag: [*scope, *key] for flag, key in keys.items() if key}
    )


def clean(listings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Standardize every listing and add its validation flags and two duplicate flags."""
    key_rows = materialize_key_rows(listings, scope)
    validated = clean_values(listings, scope, key_rows)
    cleaned = join_lookups(validated, duplicate_flags(key_rows, scope), key_rows)
    if has_columns(cleaned, "is_fuzzy_duplicate"):
        return cleaned
    return cleaned.withColumn("is_fuzzy_duplicate", lit(False))


def build_flag_aggregates() -> list[Column]:
    """Return aggregates that count the total, flagged and duplicate rows in cleaned listings."""
    return [
        expr("count(*) AS total_rows"),
        expr("count_if(validation_flags != '') AS flagged_rows"),
        expr("count_if(is_id_duplicate) AS id_duplicate_rows"),
        expr("count_if(is_fuzzy_duplicate) AS fuzzy_duplicate_rows"),
    ]


def summarize_flags(listings: DataFrame) -> DataFrame:
    """Return one row with the counts of rule violations and duplicates in the raw listings.

    Duplicates are counted from their group sizes, which avoids a join back to the listings.
    """
    validated = validate(standardize(listings))
    conditions = _build_violation_conditions(validated)
    counts = union_all(
        [
            validated.agg(
                count("*").alias("total_rows"),
                *(
                    count_if(violated).alias(_FLAG_COUNTS[flag])
                    for flag, violated in conditions.items()
                ),
                expr("count_if(validation_flags != '') AS flagged_rows"),
            ),
            repeated_keys(validated, ["id"]).agg(
                F.sum("count").alias("id_duplicate_rows")
            ),
            repeated_keys(validated, LISTING_DEDUP_KEY).agg(
                F.sum("count").alias("fuzzy_duplicate_rows")
            ),
        ]
    )
    return counts.agg(*(total(name).alias(name) for name in counts.columns))


def count_parse_failures(listings: DataFrame) -> DataFrame:
    """Count the non-null raw values that parse to null, grouped by column and value.

    Cleaning never raises on a malformed value, so this report is what reveals export format drift.
    """
    failures = {
        name: when(_PARSERS[name](name).isNull(), col(name))
        for name in get_existing_columns(listings, _PARSERS)
        if _PARSERS[name] is not strip_white_space
    }
    stack_args = ", ".join(f"'{name}', {name}" for name in failures)
    return (
        listings.withColumns(failures)
        .selectExpr(f"stack({len(failures)}, {stack_args}) AS (column_name, text)")
        .filter("text IS NOT NULL")
        .groupBy("column_name", "text")
        .agg(count("*").alias("n_rows"))
    )
