"""Schema-aware projection and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from staymart.functions.names import quoted


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, in the requested order."""
    existing = set(df.columns)
    return [name for name in columns if name in existing]


def has_columns(df: DataFrame, *columns: str) -> bool:
    return set(columns) <= set(df.columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}.")


def select_matching(df: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Select columns whose name contains any keyword (case-insensitive), in schema order."""
    keywords = [kw.lower() for kw in keywords]
    return df.select(
        *(
            quoted(name)
            for name in df.columns
            if any(kw in name.lower() for kw in keywords)
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN sorts above every number and propagates through sums."""
    replacements = {
        name: expr(f"nanvl({quoted(name)}, NULL)")
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    return df.withColumns(replacements) if replacements else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of model output or metadata, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
