"""Correlations between price and other numeric columns of raw listings, including outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.functions.numeric import round_half_even
from staymart.functions.parsing import parse_money
from staymart.operators.correlation import correlation_matrix, correlations
from staymart.operators.ordering import get_top_rows

MEASURES = (
    "accommodates",
    "bedrooms",
    "number_of_reviews",
    "review_scores_rating",
    "availability_365",
    "minimum_nights",
)


def _select_measures(listings: DataFrame) -> DataFrame:
    return listings.select(parse_money("price").alias("price"), *MEASURES)


def compute_correlation_matrix(listings: DataFrame) -> DataFrame:
    """Compute pairwise correlations across price and the `MEASURES` columns."""
    return correlation_matrix(_select_measures(listings), ["price", *MEASURES])


def rank_price_correlations(listings: DataFrame) -> DataFrame:
    """Rank the `MEASURES` columns by absolute correlation with price."""
    pairs = correlations(
        _select_measures(listings), [("price", measure) for measure in MEASURES]
    )
    order_by = [F.abs("r").desc_nulls_last(), "feature"]
    ranked = get_top_rows(
        pairs.selectExpr("y AS feature", "r"), order_by, len(MEASURES)
    )
    return ranked.withColumn("r", round_half_even(col("r"), 3))
