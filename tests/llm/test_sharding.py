from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from staymart.llm import sharding
from staymart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_PLAN_CONF, get_executed_plan, to_sorted_rows, settings

DOCUMENTS_PER_SOURCE = {"hot": 2000, "books": 701, "code": 333, None: 95, "tiny": 3}
ROWS = [
    (n, "", None, source)
    for n, source in enumerate(Counter(DOCUMENTS_PER_SOURCE).elements())
]


def assert_shards_contiguous_and_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_and_sliding_windows_are_stratified_by_source(spark, either_plan):
    rows = (
        assign_shards(make_documents_df(spark, ROWS), 7)
        .orderBy("shard", "slot")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    assert_shards_contiguous_and_balanced(rows, 7)
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for subset in [
        *shards,
        *(rows[start : start + 50] for start in range(0, len(rows), 37)),
    ]:
        source_counts = Counter(row.source for row in subset)
        assert all(
            abs(source_counts[s] - len(subset) * size / len(ROWS)) < 3
            for s, size in DOCUMENTS_PER_SOURCE.items()
        )
    hot_ids = [row.doc_id for row in rows if row.source == "hot"]
    assert 0.4 < sum(a < b for a, b in zip(hot_ids, hot_ids[1:])) / len(hot_ids) < 0.6


def test_duplicate_rows_are_assigned_to_different_shards(spark):
    rows = assign_shards(make_documents_df(spark, ROWS[:500] * 2), 16).collect()
    assert len({(row.doc_id, row.shard) for row in rows}) == 1000


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = make_documents_df(spark, ROWS)
    baseline = to_sorted_rows(assign_shards(df, 4))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_sorted_rows(assign_shards(df.repartition(5), 4)) == baseline
    assert to_sorted_rows(assign_shards(df, 4, seed=1)) != baseline


def test_hot_source_and_many_small_sources_do_not_skew_partitions(
    spark, fixed_partitions
):
    df = spark.range(9000).selectExpr("id AS doc_id", "if(id < 4500, -1, id) AS source")
    sharded_df = assign_shards(df, 2)
    partition_sizes = Counter(
        row[0] for row in sharded_df.select(spark_partition_id(), "slot").collect()
    )
    assert max(partition_sizes.values()) < 9000 / 4
    assert "Python" not in get_executed_plan(sharded_df)


@pytest.mark.parametrize("text", ["string(id)", "if(id < 3000, 'same', string(id))"])
def test_hot_key_is_ranked_across_partitions_with_same_result(
    spark, fixed_partitions, monkeypatch, text
):
    columns = (
        "if(id < 3000, NULL, id) AS doc_id",
        "id div 5000 AS source",
        f"{text} AS text",
    )
    df = spark.range(9000).selectExpr(*columns)
    expected = to_sorted_rows(assign_shards(df, 5))

    original_rank, rank_results = sharding._rank, []
    monkeypatch.setattr(
        sharding,
        "_rank",
        lambda input_df: rank_results.append(original_rank(input_df))
        or rank_results[0],
    )
    with settings(spark, CLUSTER_PLAN_CONF):
        assert to_sorted_rows(assign_shards(df, 5)) == expected
        ranked_rows = rank_results[0][0].select(spark_partition_id(), "rank").collect()
    assert max(Counter(partition_id for partition_id, _ in ranked_rows).values()) < 3000


def test_write_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "shard", "rank", "total"
    )
    write_shards(assign_shards(df, 16), f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_sorted_rows(
        stored_df.select("doc_id", "text", "lang", "source")
    ) == to_sorted_rows(make_edge_case_rows())
    assert_shards_contiguous_and_balanced(stored_df.collect(), 16)
    assert_conflicting_columns_preserved(stored_df.collect())
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []
