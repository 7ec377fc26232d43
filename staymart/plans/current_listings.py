"""The current listings table: one row per id, loaded from an export and maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit, unix_date

from staymart.operators.ordering import first_per_key, latest_per_key
from staymart.plans.cleaning import standardize
from staymart.sources.keyed_table import KeyedTable

_VALUE_COLUMNS = (
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
    "price",
    "minimum_nights",
)
# The sort key that determines the latest update. Arrival time is ignored.
UPDATE_ORDER = ("scraped_at", "update_id")


def _merge(versions: DataFrame) -> DataFrame:
    """Return each id's latest version. Updates supersede export rows, which have no `update_id`."""
    in_export = bool_or(col("outcome") != "inserted")
    latest = latest_per_key(versions, ["id"], UPDATE_ORDER, exported=in_export)
    outcome = expr("if(exported AND outcome = 'inserted', 'updated', outcome)")
    return latest.withColumn("outcome", outcome).drop("exported")


class CurrentListings:
    """The latest row per listing. `outcome` is `kept` (from the export), `updated` or `inserted`."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = KeyedTable(spark, f"{output}/current_listings", _merge)

    def exists(self) -> bool:
        return self._table.exists()

    def start(self, listings: DataFrame) -> None:
        """Overwrite the table with the most recently scraped row of each id in an export."""
        with_age = standardize(listings).withColumn("_age", -unix_date("last_scraped"))
        self._table.replace(
            first_per_key(with_age, ["id"], ["_age", *_VALUE_COLUMNS]).selectExpr(
                "id",
                *_VALUE_COLUMNS,
                "timestamp(NULL) AS scraped_at",
                "bigint(NULL) AS update_id",
                "'kept' AS outcome",
            )
        )

    def merge(self, updates: DataFrame, compact: bool = False) -> None:
        """Upsert updates. Idempotent and order-independent, both within and across calls.

        Only the changes are written until they double the cost of reading the table. With
        `compact`, the whole table is rewritten immediately, which is useful before many reads.
        """
        changes = standardize(updates).select("id", *_VALUE_COLUMNS, *UPDATE_ORDER)
        self._table.upsert(changes.withColumn("outcome", lit("inserted")), compact)

    def read(self) -> DataFrame:
        return self._table.read().drop("scraped_at")
