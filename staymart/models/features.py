"""Build the training set for the price models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sqrt

from staymart.analyses.prices import TRIM_QUANTILE
from staymart.execution import Measured, measure
from staymart.functions.numeric import total
from staymart.functions.parsing import parse_money
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import with_row_number
from staymart.operators.quantiles import (
    mean,
    median,
    rank_distinct_values,
    trim_above_quantile,
    variance,
)
from staymart.operators.sampling import with_fold

NUMERIC_FEATURES = (
    "accommodates",
    "bedrooms",
    "minimum_nights",
    "number_of_reviews",
    "availability_365",
)
FEATURES = (*NUMERIC_FEATURES, "room_type_enc")
TRAINING_COLUMNS = ("id", *FEATURES, "price")

NUM_FOLDS = 5
SEED = 42


@dataclass(frozen=True)
class TrainingSet:
    """The training rows and the room type encoding, which must also be applied to new listings."""

    rows: DataFrame
    room_codes: Measured


def _filter_usable_listings(listings: DataFrame) -> DataFrame:
    """Keep the listings with no missing features and a plausible price.

    The top percentile of prices is trimmed so that a few outliers don't dominate the squared error.
    """
    parsed = listings.withColumn("price", parse_money("price"))
    trimmed = trim_above_quantile(parsed, "price", TRIM_QUANTILE).filter("price > 0")
    return trimmed.dropna(subset=[*NUMERIC_FEATURES, "room_type"])


def build_training_set(listings: DataFrame, carry: Sequence[str] = ()) -> TrainingSet:
    """Select the `TRAINING_COLUMNS` and the passthrough columns in `carry` from the usable raw listings.

    Room types are ordinal-encoded from 0 in sorted order, and the models treat the code as numeric.
    """
    usable_listings = _filter_usable_listings(listings)
    room_types = usable_listings.select("room_type").distinct()
    room_codes = measure(
        with_row_number(room_types, ["room_type"], "room_type_enc", "int", start=0)
    )
    training_df = join_lookup(usable_listings, room_codes, ["room_type"]).select(
        *TRAINING_COLUMNS, *carry
    )
    return TrainingSet(training_df, room_codes)


def summarize_target(listings: DataFrame) -> DataFrame:
    """Return one row with the training set size and the price mean, median and standard deviation."""
    return rank_distinct_values(_filter_usable_listings(listings), "price").agg(
        total("n").alias("n_rows"),
        lit(len(FEATURES)).alias("n_features"),
        mean().alias("mean_price"),
        median().alias("median_price"),
        sqrt(variance()).alias("std_price"),
    )


def assign_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each training row a `fold` by seeded shuffle. Passthrough columns don't affect it."""
    return with_fold(df, num_folds, seed, TRAINING_COLUMNS)
