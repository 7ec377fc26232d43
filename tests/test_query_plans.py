"""Tests for the physical plan properties that queries need to scale to 1000x the data."""

import re

import pytest
from pyspark.sql.functions import udf

from staymart.catalogue import QUERIES
from staymart.plans.cleaning import clean
from staymart.plans.enrichment import clean_and_enrich
from staymart.plans.queries import DEFAULT_SCRAPE_DATE
from staymart.sources.tables import read_tables
from tests.support import CLUSTER_PLAN_CONF, get_executed_plan, settings


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("review_summary", {"listing_id", "id", "date"}),
        ("host_segments", {"host_id"}),
        ("coordinate_extent", {"latitude", "longitude"}),
        ("approx_area_price_quantiles", {"neighbourhood_cleansed", "price"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_market, name, columns):
    plan = get_executed_plan(QUERIES[name](spark, sample_market))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_sample_pushes_down_filters_and_avoids_global_sort(spark, sample_market):
    plan = get_executed_plan(QUERIES["review_price_sample"](spark, sample_market))
    assert (
        "GreaterThan(number_of_reviews,0)" in plan and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("located_listings", "IsNotNull(longitude)"),
        ("coordinate_extent", "IsNotNull(longitude)"),
        ("listing_density_grid", "GreaterThanOrEqual(latitude,-90.0)"),
    ],
)
def test_coordinate_filters_are_pushed_down(spark, sample_market, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, sample_market))


@pytest.mark.parametrize(
    "name", ["dim_host", "host_portfolio", "calendar_occupancy_revenue"]
)
def test_partial_aggregation_precedes_shuffle(spark, sample_market, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_market))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
    assert "Window" not in plan


def test_review_demand_partitions_narrow_rows_by_value(
    spark, sample_market, either_plan
):
    plan = get_executed_plan(QUERIES["monthly_review_demand"](spark, sample_market))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*month_start.*?)\)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        ["area_id", "month_start"],
        ["area_id", "month_start", "kind", "value"],
    ]


@pytest.mark.parametrize(
    ("limits", "shuffled_joins"), [({}, 0), (CLUSTER_PLAN_CONF, 1)]
)
def test_enrichment_shuffles_listings_at_most_once(
    spark, sample_market, limits, shuffled_joins
):
    listings_df, reviews_df = read_tables(
        spark, sample_market, "listings_detailed", "reviews"
    )
    with settings(spark, limits):
        plan = get_executed_plan(
            clean_and_enrich(listings_df, reviews_df, DEFAULT_SCRAPE_DATE)
        )
    assert len(re.findall("ShuffledHashJoin|SortMergeJoin", plan)) == shuffled_joins
    assert not re.search("Cartesian|NestedLoop|Python|Window", plan)


@pytest.mark.parametrize("stage", ["clean", "enrich"])
def test_raw_listings_are_scanned_twice(spark, sample_market, either_plan, stage):
    listings_df, reviews_df = read_tables(
        spark, sample_market, "listings_detailed", "reviews"
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    instrumented_df = listings_df.filter(count_row_udf())
    if stage == "clean":
        result_df = clean(instrumented_df)
    else:
        result_df = clean_and_enrich(instrumented_df, reviews_df, DEFAULT_SCRAPE_DATE)
    result_df.write.format("noop").mode("append").save()
    assert rows_read.value == 2 * listings_df.count()
