"""File utilities for any file system Spark is configured for: local, HDFS or object store."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists, or matches any file or folder as a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in `folder` that match a glob pattern; empty if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def get_storage_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under `folder` and their total size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic even on an object store."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder that `spark.checkpoint.dir` names.

    A local session without that setting gets a temporary folder. On a cluster the other machines
    could not see such a folder, so there a missing setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_root is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        context.setCheckpointDir(
            checkpoint_root or tempfile.mkdtemp(prefix="staymart-")
        )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder for temporary output, deleted when the application exits."""
    checkpoint_root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_folder(
        spark
    )
    folder = f"{checkpoint_root}/staymart-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
