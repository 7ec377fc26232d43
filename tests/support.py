"""Shared test helpers for comparing results, overriding Spark config and inspecting plans."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staymart.execution import BROADCAST_LIMIT, ROWS_PER_TASK

# Disable small-table optimizations so that operators use their cluster-scale plans.
CLUSTER_PLAN_CONF = {BROADCAST_LIMIT: "-1", ROWS_PER_TASK: "0"}

Rows = DataFrame | pa.Table | Iterable[Sequence]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row: Sequence) -> tuple:
    """Compare floats last and at reduced precision so rounding error does not affect the order."""
    exact_key = [repr(value) for value in row if not isinstance(value, float)]
    float_key = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_key, float_key


def to_sorted_rows(rows: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows match in any order, including duplicates. Compare schemas if both have one."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
