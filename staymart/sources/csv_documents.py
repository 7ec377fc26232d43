"""Parsing of CSV files stored in a table, with the full text of one file per row.

Each file's columns are resolved from its own header using only Spark expressions, so a million
files with different layouts still take a single scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    expr,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
)
from pyspark.sql.types import StructType

from staymart.execution import shuffle_partitions
from staymart.functions.names import quoted, to_sql_literals
from staymart.sources.csv_files import typed_columns

# A field is zero or more quoted segments (a doubled quote ends one and starts the next), then
# unquoted text. Possessive quantifiers avoid backtracking and deep recursion on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),')"


def _build_unquote_sql(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_csv_documents(
    documents: DataFrame, text_column: str, schema: str, large_file_bytes: int = 2**22
) -> DataFrame:
    """Parse the CSV in `text_column` into one row per record.

    The result has the other columns of `documents`, followed by exactly the columns of `schema`.
    Columns missing from a file or a short record are null; unknown columns and empty lines are
    ignored. Records of files larger than `large_file_bytes` are repartitioned across all tasks
    before parsing; the others are not shuffled.
    """
    passthrough_columns = [
        quoted(name) for name in documents.columns if name != text_column
    ]
    field_names = StructType.fromDDL(schema).names
    header_sql = f"transform({_fields('get(records, 0)')}, field -> {_build_unquote_sql('field')})"
    positions_sql = f"transform(array({to_sql_literals(field_names)}), n -> int(array_position(header, n)) - 1)"
    records = regexp_extract_all(
        ltrim(quoted(text_column), lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN)
    )

    def explode_records(files_df: DataFrame) -> DataFrame:
        return (
            files_df.select(
                *passthrough_columns, array_remove(records, "").alias("records")
            )
            .withColumn("header", expr(header_sql))
            .withColumn("places", expr(positions_sql))
            .selectExpr(
                *passthrough_columns,
                "places",
                "explode(slice(records, 2, size(records))) AS record",
            )
        )

    is_large = octet_length(quoted(text_column)) > large_file_bytes
    repartitioned_df = explode_records(documents.filter(is_large)).repartition(
        shuffle_partitions(documents.sparkSession)
    )
    field_exprs = (
        f"{_build_unquote_sql(f'get(fields, places[{index}])')} AS {quoted(name)}"
        for index, name in enumerate(field_names)
    )
    return (
        explode_records(documents.filter(~is_large))
        .unionByName(repartitioned_df)
        .withColumn("fields", expr(_fields("record")))
        .selectExpr(*passthrough_columns, *field_exprs)
        .withColumns(typed_columns(field_names, schema))
    )
