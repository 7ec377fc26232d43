"""Named queries that parse the raw documents in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.execution import repartition_scan
from staymart.sources.csv_documents import parse_csv_documents
from staymart.sources.tables import read_table
