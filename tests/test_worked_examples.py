"""Tests against hand-calculated results for a synthetic dataset of six listings."""

from datetime import date

import pytest

from staymart.analyses.demand import monthly_review_demand
from staymart.models.features import NUMERIC_FEATURES, build_training_set
from staymart.operators.columns import create_literal_table
from staymart.plans.cleaning import backfill_bathrooms, validate
from staymart.plans.enrichment import AREA, derive_fields
from tests.support import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Listings 1 and 2 are duplicates. Host 10 is a superhost on its first listing only.
LISTINGS = make_records(
    f"""id name host_id host_name host_is_superhost {AREA} room_type price latitude longitude
        minimum_nights number_of_reviews review_scores_rating""",
    (1, "Loft", 10, None, "t", "Quay", "Home", "$100.00", 1.0, 2.0, 1, 2, 5.0),
    (2, "Loft", 10, "Kim", "f", " Quay ", "Home", "$1,000.00", 1.0, 2.0, 2, 3, 4.0),
    (3, "Den", 10, "Kim", "f", "Quay", "Room", "$0.00", 91.0, 2.0, 0, 0, None),
    (4, "Barn", 20, "Lee", "f", "Hill", "Home", "on request", 3.0, 4.0, 1, None, 3.0),
    (5, "Hut", None, None, "t", "Hill", "Room", "$500.00", 3.0, None, 1, 0, None),
    (5, "Tent", 30, "Max", "T", None, None, "$50.00", 5.0, 6.0, None, 0, 2.0),
)
REVIEWS = make_records(
    "listing_id id reviewer_id date",
    (1, 100, 7, "2025-01-05"),
    (1, 100, 7, "2025-01-05"),
    (1, 101, 8, "2025-02-01"),
    (2, 102, 7, "2025-01-31"),
    (3, 103, 9, "2025-02-30"),
    (9, 104, 7, "2025-01-02"),
)
CALENDAR = make_records(
    "listing_id date available price",
    (1, "2025-01-01", "f", "$100.00"),
    (1, "2025-01-01", "t", "$120.00"),
    (1, "2025-01-02", "t", "$200.00"),
    (1, "2025-02-01", "f", None),
    (2, "2025-02-01", "f", "free"),
    (2, "2025-02-02", "T", "$60.00"),
    (3, "2025-02-01", "t", None),
    (None, "never", None, None),
)


@pytest.mark.parametrize(
    ("areas", "expected"),
    [
        (
            [
                (1, "Quay"),
                (2, " Quay"),
                (2, "Weir"),
                (3, " "),
                (4, None),
                (None, "Hill"),
            ],
            [
                ("Quay", JANUARY, 2, 2, 2),
                ("Quay", FEBRUARY, 1, 0, 1),
                ("", JANUARY, 1, 1, 1),
                (None, JANUARY, 2, 1, 2),
                (None, FEBRUARY, 1, 0, 0),
            ],
        ),
        ([], [(None, JANUARY, 3, 2, 5), (None, FEBRUARY, 2, 0, 1)]),
    ],
)
def test_review_demand_with_nulls_and_duplicate_ids(
    spark, either_plan, areas, expected
):
    # Synthetic data: review ID 1 is duplicated across listings, reviewers and months.
    rows = [
        (1, 1, 1, "2025-01-05"),
        (1, 1, 1, "2025-01-05"),
        (2, 1, 2, "2025-01-06"),
        (2, 2, None, "2025-01-07"),
        (1, 1, None, "2025-02-01"),
        (3, 1, 1, "2025-01-05"),
        (4, 1, 1, "2025-01-05"),
        (9, 3, 1, "2025-01-05"),
        (None, 4, None, "2025-02-01"),
        (1, None, 8, "2025-01-05"),
        (1, 5, 8, "2025-02-30"),
        (1, 6, 8, None),
    ]
    reviews = create_literal_table(
        spark, rows, "listing_id long, id long, reviewer_id long, date string"
    )
    listings = create_literal_table(spark, areas, f"id long, {AREA} string")
    assert_same_rows(monthly_review_demand(reviews, listings), expected)
    assert monthly_review_demand(reviews.limit(0), listings).isEmpty()


@pytest.mark.parametrize(
    ("given", "kept"), [([None, None], [1, 2]), ([3.0, None], [3, None])]
)
def test_bathrooms_are_backfilled_only_when_all_are_null(spark, given, kept):
    rows = zip(["1 bath", "2 baths"], given)
    listings = create_literal_table(
        spark, rows, "bathrooms_text string, bathrooms double"
    )
    assert [row.bathrooms for row in backfill_bathrooms(listings).collect()] == kept


def test_derived_fields(spark):
    schema = "host_since date, first_review date, number_of_reviews int, price int, bedrooms int"
    rows = [
        (date(2020, 9, 26), date(2025, 9, 16), 12, 1000, 3),
        (date(2026, 9, 26), date(2024, 9, 26), 12, 1, 8),
        (None, None, 12, 1000, 0),
    ]
    derived = derive_fields(
        create_literal_table(spark, rows, schema), date(2025, 9, 26)
    ).collect()
    assert [row[-3:] for row in derived] == [
        (5, 12, 333.33),
        (-1, 1.001, 0.12),
        (None, None, None),
    ]


def test_validation_flags(spark):
    schema = "price double, latitude double, longitude double, minimum_nights int"
    listings = create_literal_table(
        spark, [(0, None, 181, 0), (None, 90, -180, None)], schema
    )
    assert [row.validation_flags for row in validate(listings).collect()] == [
        "negative_or_zero_price;invalid_latitude;invalid_longitude;invalid_minimum_nights;",
        "",
    ]


def test_room_types_are_label_encoded_in_alphabetical_order(spark):
    expected_codes = {
        "Shared room": 3,
        "Entire home/apt": 0,
        "Private room": 2,
        "Hotel room": 1,
    }
    listings = create_literal_table(
        spark, enumerate(expected_codes), "id bigint, room_type string"
    )
    listings = listings.selectExpr(
        "*", "'$5' AS price", *(f"1 AS {name}" for name in NUMERIC_FEATURES)
    )
    training_df = build_training_set(listings, carry=["room_type"]).rows
    assert (
        dict(training_df.select("room_type", "room_type_enc").collect())
        == expected_codes
    )
