"""Quoting and escaping for column names, which can contain any character in raw exports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format `values` as a comma-separated list of escaped SQL string literals."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in values
    )


def as_column(column: ColumnOrName) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column
