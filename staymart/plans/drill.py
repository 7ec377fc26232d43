"""A recovery drill to show on a cluster's own storage that an interrupted load is safe to rerun."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from staymart.execution import Measured
from staymart.plans.stages import Stages
from staymart.plans.warehouse import Warehouse
from staymart.storage import create_scratch_folder

logger = logging.getLogger(__name__)


class _FailBeforeFactWrite(Warehouse):
    def replace(self, name: str, df: DataFrame) -> Measured:
        if name == "fact_listing":
            raise InterruptedError(
                "stopped after the dimensions and before the fact table"
            )
        return super().replace(name, df)


def simulate_restart(
    listings: DataFrame, reviews: DataFrame, scrape_date: date
) -> Warehouse:
    """Interrupt a load between the dimension and fact writes, rerun it, and return the warehouse.

    The drill runs in a new scratch folder, so it cannot affect a live warehouse.
    """
    spark = listings.sparkSession
    failing_run = Stages(spark, create_scratch_folder(spark, "drill"))
    failing_run.warehouse = _FailBeforeFactWrite(spark, failing_run.warehouse.folder)
    try:
        failing_run.build(listings, reviews, scrape_date)
    except InterruptedError as error:
        logger.error("The drill's first run failed: %s. Starting it again.", error)
    restarted_run = Stages(spark, failing_run.output)
    restarted_run.build(listings, reviews, scrape_date)
    return restarted_run.warehouse
