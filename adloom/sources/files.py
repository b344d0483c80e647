"""Hadoop FileSystem helpers for uniform access to local paths, HDFS and object stores."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from adloom.runtime import get_checkpoint_dir

BATCH_ID = "batch_id"
# Marks a directory as a snapshot table, where only the latest batch is read.
SNAPSHOT_MARKER = "_snapshots"
_SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, joining it in the JVM to avoid a Py4J call per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Return an empty list if the path does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    return [entry.rpartition("/")[2] for entry in _java_array_to_strings(spark, paths)]


def get_batch_path(table_path: str, batch_id: int) -> str:
    """Return the partition path for a batch."""
    return f"{table_path}/{BATCH_ID}={batch_id}"


def batch_ids(spark: SparkSession, table_path: str) -> list[int]:
    """Return a table's committed batch IDs in ascending order."""
    name_parts = (name.partition("=") for name in list_names(spark, table_path))
    ids = sorted(int(value) for key, _, value in name_parts if key == BATCH_ID)
    if ids and not is_file(
        spark, f"{get_batch_path(table_path, ids[-1])}/{_SUCCESS_MARKER}"
    ):
        ids.pop()
    return ids


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Create the ``_SUCCESS`` marker that Spark uses to indicate a committed write."""
    filesystem, marker_path = _resolve_hadoop_path(
        spark, f"{directory}/{_SUCCESS_MARKER}"
    )
    filesystem.create(marker_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to an unused path on the same filesystem."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def generate_unique_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/adloom-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables and delete it on exit."""
    path = generate_unique_path(spark, parent)
    make_folder(spark, path)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def list_input_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files, normalized to Hadoop's path format."""
    return [
        unquote(uri).replace(":///", ":/", 1)
        for uri in _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())
    ]
