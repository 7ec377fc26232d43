"""Analyses of the raw nightly calendar. Some cities' calendar exports contain no prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, trunc

from staymart.functions.numeric import percent
from staymart.functions.parsing import parse_money
from staymart.operators.profiling import describe
from staymart.operators.quantiles import mean, median, rank_distinct_values
from staymart.sources.exports import parse_calendar


def summarize_coverage(calendar: DataFrame) -> DataFrame:
    """Return a one-row data quality summary of row count, availability flags and prices."""
    row_count = count("*")
    null_price_count = count_if(isnull("price"))
    return calendar.withColumn("amount", parse_money("price")).agg(
        row_count.alias("total_rows"),
        null_price_count.alias("price_null_count"),
        percent(null_price_count, row_count).alias("price_null_pct"),
        percent(count_if(isnull("adjusted_price")), row_count).alias(
            "adjusted_price_null_pct"
        ),
        expr("count_if(available = 't') AS available_t"),
        expr("count_if(available = 'f') AS available_f"),
        expr("count_if(available NOT IN ('t', 'f')) AS available_other"),
        expr("count_if(available IS NULL) AS available_null"),
        count("amount").alias("priced_rows"),
        F.min("amount").alias("min_price"),
        avg("amount").alias("mean_price"),
        F.max("amount").alias("max_price"),
    )


def describe_calendar(calendar: DataFrame) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for calendar prices and stay limits."""
    return describe(parse_calendar(calendar).drop("listing_id"))


def occupancy_and_revenue(calendar: DataFrame) -> DataFrame:
    """Estimate each listing's occupancy rate and revenue from its unavailable nights.

    Both are upper estimates, since host-blocked nights are indistinguishable from bookings. Rows
    are deduplicated by listing and date. Missing prices are not imputed, so revenue can be null.
    """
    nights = (
        parse_calendar(calendar.filter("available IN ('t', 'f')"))
        .filter("date IS NOT NULL")
        .groupBy("listing_id", "date")
        .agg(expr("bool_or(NOT available) AS booked"), F.max("price").alias("price"))
        .withColumn("earned", expr("if(booked AND price > 0, price, NULL)"))
    )
    return nights.groupBy("listing_id").agg(
        expr("count(*) AS nights"),
        expr("count_if(booked) AS booked_nights"),
        expr("count_if(booked) / count(*) AS occupancy"),
        expr("count(earned) AS priced_booked_nights"),
        expr("if(count_if(booked) > 0, sum(earned), 0) AS revenue"),
    )


def seasonal_trend(calendar: DataFrame) -> DataFrame:
    """Compute the share of unavailable nights and the mean and exact median price per month."""
    calendar_with_month = parse_calendar(calendar).withColumn(
        "month_start", trunc("date", "month")
    )
    ranked = rank_distinct_values(
        calendar_with_month,
        "price",
        ["month_start"],
        unavailable=count_if(~col("available")),
        flagged=count("available"),
    )
    return (
        ranked.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("n_rows"),
            expr("try_divide(sum(unavailable), sum(flagged)) AS unavailable_share"),
            F.sum("n").alias("priced_rows"),
            mean().alias("mean_price"),
            median().alias("median_price"),
        )
    )
