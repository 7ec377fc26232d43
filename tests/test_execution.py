"""Tests for DataFrame size measurement, checkpointing and concurrent actions."""

from types import SimpleNamespace

import pytest

from staymart import execution, storage
from tests.support import get_executed_plan, settings


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10485760b", 10 * 2**20), ("64MB", 2**26), ("1g", 2**30), ("-1", -1)],
)
def test_broadcast_limit_reads_session_config(spark, setting, limit):
    with settings(spark, {execution.BROADCAST_LIMIT: setting}):
        assert execution.broadcast_limit(spark) == limit


def test_measure_reports_row_count_and_string_bytes(spark):
    measured = execution.measure(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    )
    assert measured.rows == measured.frame.count() == 10
    assert 10_000 < measured.bytes < 11_000
    assert execution.measure(spark.range(0)).bytes == 0


def test_measure_does_not_block_on_missing_observation(spark):
    # This `store` callback never executes the observed plan, so no metrics are reported.
    assert (
        execution.measure(spark.range(10), store=lambda _: spark.range(10)).rows == 10
    )


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first_path, second_path = (
        storage.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path and storage.exists(spark, first_path)
    assert first_path.startswith(
        spark.conf.get(storage.CHECKPOINT_DIR_KEY, storage.get_checkpoint_folder(spark))
    )


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        spark.range(0, 1000, 1, num_files).write.parquet(f"{tmp_path}/{num_files}")
        plan = get_executed_plan(
            execution.repartition_scan(spark.read.parquet(f"{tmp_path}/{num_files}"))
        )
        assert ("Exchange" in plan) == (num_files < num_cores)


def test_run_concurrently_preserves_order_and_completes_actions_before_raising(spark):
    assert execution.run_concurrently(
        spark, [spark.range(n).count for n in range(4)]
    ) == [0, 1, 2, 3]
    finished = []
    actions = [lambda: 1 / 0, lambda: finished.append(spark.range(9).count())]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, actions)
    assert finished == [9]
