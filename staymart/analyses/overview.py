"""Exploratory market report that writes chart tables and headline metrics from the raw exports."""

from pyspark.sql import DataFrame

from staymart.analyses import geography, hosts, nights
from staymart.analyses.demand import RatingDistribution
from staymart.analyses.prices import PriceDistribution, median_price_ranking
from staymart.execution import run_concurrently
from staymart.operators.columns import union_all
from staymart.sources.tables import write_table


def _unpivot_metrics(df: DataFrame, **metric_exprs: str) -> DataFrame:
    """Unpivot the named columns or aggregates of a one-row result into (`metric`, `value`) rows."""
    map_entries = ", ".join(
        f"'{metric}', double({expr})" for metric, expr in metric_exprs.items()
    )
    return df.selectExpr(f"map({map_entries}) AS cells").selectExpr(
        "explode(cells) AS (metric, value)"
    )


def write_market_overview(
    summary: DataFrame, listings: DataFrame, calendar: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite five chart tables and `headline_figures` in `output_dir`, and return the metrics."""

    def build_price_section() -> DataFrame:
        prices = PriceDistribution(summary)
        write_table(prices.histogram(), output_dir, "price_histogram")
        return _unpivot_metrics(
            prices.quantiles(),
            price_median="median_price",
            price_p95="p95_price",
            price_p99="p99_price",
            price_max="max_price",
        )

    def build_rating_section() -> DataFrame:
        ratings = RatingDistribution(listings)
        write_table(ratings.histogram(), output_dir, "rating_histogram")
        return _unpivot_metrics(
            ratings.summary(),
            rating_median="median_rating",
            rating_mean="mean_rating",
            top_rating_pct="pct_at_least_4_8",
        )

    def write_room_type_prices() -> None:
        write_table(
            median_price_ranking(summary, "room_type"),
            output_dir,
            "median_price_by_room_type",
        )

    price_metrics, rating_metrics, *_ = run_concurrently(
        summary.sparkSession,
        [
            build_price_section,
            build_rating_section,
            write_room_type_prices,
            lambda: write_table(
                geography.density_grid(listings), output_dir, "listing_density_grid"
            ),
            lambda: write_table(
                hosts.host_segments(listings), output_dir, "host_segments"
            ),
        ],
    )
    metrics = [
        price_metrics,
        rating_metrics,
        _unpivot_metrics(
            listings, listings="count(*)", located_listings="count(latitude, longitude)"
        ),
        _unpivot_metrics(
            hosts.supply_concentration(listings),
            hosts="total_hosts",
            single_host_pct="single_host_pct",
            large_host_listing_pct="large_listing_pct",
        ),
        _unpivot_metrics(
            nights.summarize_coverage(calendar),
            calendar_rows="total_rows",
            calendar_price_null_pct="price_null_pct",
        ),
    ]
    return write_table(union_all(metrics), output_dir, "headline_figures")
