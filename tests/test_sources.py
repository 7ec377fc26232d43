"""Tests for readers and persisted tables. All file contents, valid or malformed, are synthetic."""

import csv
import gzip
import io
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from staymart.functions.json import parse_json_strings
from staymart.functions.parsing import NULL_MARKERS
from staymart.operators.columns import create_literal_table
from staymart.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "id bigint, name string, price double"
# Small enough that Spark would split a file and place Arrow batch boundaries inside quoted fields.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


def replace_null_markers(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if value in NULL_MARKERS else value for value in row) for row in rows
    ]


def to_csv(rows: list[tuple], line_terminator: str, column_order=(0, 1, 2)) -> str:
    buffer = io.StringIO()
    lines = [("id", "name", "price"), *rows]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [row[i] for i in column_order] for row in lines
    )
    return buffer.getvalue()


def test_parse_json_strings_extracts_only_strings_from_valid_arrays(spark):
    texts = [
        '["Pool",1,null,"\\u00e9"]',
        '[1,{"a":2}]',
        '["Pool"],"x":1',
        '{"a":"b"}',
        None,
    ]
    df = create_literal_table(spark, zip(texts), "text string").select(
        parse_json_strings("text")
    )
    assert [row[0] for row in df.collect()] == [["Pool", "é"], [], None, None, None]


@pytest.fixture
def highest(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    return KeyedTable(spark, f"{tmp_path}/table", merge)


def make_key_value_df(spark, *rows):
    return create_literal_table(spark, rows, "key int, value int")


def test_upserts_append_then_compact_and_are_idempotent(spark, highest):
    assert not highest.exists()
    expected = {}
    for step in range(6):
        updates = [(step % 3, step), (9, -step)]
        highest.upsert(make_key_value_df(spark, *updates, *updates))
        expected |= {step % 3: step, 9: 0}
        assert_same_rows(highest.read(), expected.items())
    assert len(highest.superseded()) == 1
    highest.upsert(make_key_value_df(spark, (0, 0)), compact=True)
    assert_same_rows(highest.read(), expected.items())


def test_failed_compaction_leaves_table_unchanged(spark, highest):
    highest.upsert(make_key_value_df(spark, (1, 1)))
    failing_df = spark.range(3).selectExpr(
        "int(id) AS key", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        highest.upsert(failing_df, compact=True)
    assert to_sorted_rows(highest.read()) == [(1, 1)]
    highest.upsert(make_key_value_df(spark, (2, 2)), compact=True)
    assert to_sorted_rows(highest.read()) == [(1, 1), (2, 2)]
