"""Folder-based table storage for job input and output."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.text import quoted
from adloom.runtime import run_concurrently
from adloom.sources import files
from adloom.sources.csv_tables import read_csv, write_csv
from adloom.sources.literals import empty_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Warehouse:
    """Tables stored as ``<root>/<name>.parquet`` or ``<root>/<name>.csv``, each a file or a folder.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``. Concurrent writes to the same
    table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            files.generate_unique_path(spark) if root is None else str(root).rstrip("/")
        )

    def area(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at a subfolder, with its own table namespace."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def path(self, name: str, file_format: str = "parquet") -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}.{file_format}"

    def exists(self, name: str, file_format: str = "parquet") -> bool:
        """Return whether the table exists, ignoring temporary files from incomplete writes."""
        return bool(self._data_names(self.path(name, file_format)))

    def find(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist. All CSV columns are read as strings."""
        if self.exists(name):
            return self._read_parquet(self.path(name))
        if self.exists(name, "csv"):
            return read_csv(self.spark, self.path(name, "csv"))
        return None

    def read(self, name: str) -> DataFrame:
        """Read the table, raising :class:`MissingTableError` if it does not exist."""
        df = self.find(name)
        if df is None:
            raise MissingTableError(f"No table {name} in {self.root}")
        return df

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist."""
        if not self.exists(name):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stream(self, name: str, schema: str | None = None, **options) -> DataFrame:
        """Stream a Parquet table's existing and new files, passing ``options`` to the file source."""
        path = self.path(name)
        if files.is_file(self.spark, path):
            # The streaming file source requires a folder or a glob, so express a single file as a glob.
            path = f"{self.root}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(schema or self.read(name).schema)
            .options(**options)
            .parquet(path)
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's schema and data, and return the stored table."""
        self._overwrite(name, rows, partition_by, "static")
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*map(quoted, rows.columns))
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwrite(name, rows, partition_by, "dynamic")

    def replace_split(
        self, rows: DataFrame, column: str, if_null: str, otherwise: str
    ) -> DataFrame:
        """Overwrite two tables in a single pass over ``rows``, and return the ``if_null`` table.

        Rows where ``column`` is null are written to ``if_null`` without that column. The remaining
        rows are written to ``otherwise``, partitioned by ``column``.
        """
        with self.partitioned(rows, column) as folder:
            null_partition = f"{column}={_NULL_PARTITION}"
            non_null_partitions = [
                entry for entry in self._data_names(folder) if entry != null_partition
            ]
            self._install(
                if_null,
                rows.drop(column),
                f"{folder}/{null_partition}",
                self._data_names(f"{folder}/{null_partition}"),
            )
            self._install(
                otherwise,
                rows,
                folder,
                non_null_partitions,
                [column] if non_null_partitions else (),
            )
        return self.spark.read.schema(rows.drop(column).schema).parquet(
            self.path(if_null)
        )

    def replace_each(
        self, rows: DataFrame, column: str, table_names: Sequence[str]
    ) -> None:
        """Overwrite tables that share a schema in a single pass. ``column`` holds each row's target table name."""

        def commit_table(name: str, folder: str) -> None:
            self._install(name, rows.drop(column), folder, self._data_names(folder))

        with self.partitioned(rows, column) as staging_root:
            run_concurrently(
                self.spark,
                (
                    partial(commit_table, name, f"{staging_root}/{column}={name}")
                    for name in table_names
                ),
            )

    def add_files(self, name: str, rows: DataFrame, prefix: str) -> None:
        """Append rows to an unpartitioned table as files named with ``prefix``. Each appears only once fully written."""
        if any("=" in entry for entry in self._data_names(self.path(name))):
            raise ValueError(
                f"{self.path(name)} is partitioned or written by a stream, so it cannot take single files"
            )
        with files.scratch_folder(self.spark, self.root) as folder:
            rows.write.parquet(folder, mode="append")
            self._move_in(name, folder, self._data_names(folder), prefix)

    def export_csv(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named CSV table."""
        write_csv(rows, self.path(name, "csv"))

    @contextmanager
    def partitioned(self, rows: DataFrame, column: str) -> Iterator[str]:
        """Stage ``rows`` in a temporary folder under the root, partitioned by ``column``, and yield its path."""
        with files.scratch_folder(self.spark, self.root) as folder:
            rows.write.partitionBy(column).parquet(folder, mode="append")
            yield folder

    def _data_names(self, path: str) -> list[str]:
        return [
            entry
            for entry in files.list_names(self.spark, path)
            if not entry.startswith(("_", "."))
        ]

    def _install(
        self,
        name: str,
        schema_df: DataFrame,
        folder: str,
        entries: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace a table's contents with staged files."""
        if entries and not self.exists(name):
            files.make_folder(self.spark, self.path(name))
        else:
            self._overwrite(
                name,
                empty_table(self.spark, schema_df.schema.toNullable().toDDL()),
                partition_by,
                "static",
            )
        self._move_in(name, folder, entries)

    def _move_in(
        self, name: str, folder: str, entries: Sequence[str], prefix: str = ""
    ) -> None:
        for entry in entries:
            files.move(
                self.spark, f"{folder}/{entry}", f"{self.path(name)}/{prefix}{entry}"
            )

    def _read_parquet(self, path: str) -> DataFrame:
        """Read a Parquet table. If it is written in batches, read only complete ones, using the latest batch's schema."""
        batch_paths = [
            files.get_batch_path(path, batch_id)
            for batch_id in files.batch_ids(self.spark, path)
        ]
        latest_df = self.spark.read.parquet(batch_paths[-1] if batch_paths else path)
        if len(batch_paths) < 2 or files.SNAPSHOT_MARKER in files.list_names(
            self.spark, path
        ):
            return latest_df
        return self.spark.read.schema(latest_df.schema).parquet(*batch_paths)

    def _overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        writer = rows.write.option(
            "partitionOverwriteMode", overwrite_mode
        ).partitionBy(*partition_by)
        writer.parquet(self.path(name), mode="overwrite")
