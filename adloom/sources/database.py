"""Read and write relational database tables over JDBC."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from adloom.runtime import is_local

JDBC_URL_KEY = "spark.adloom.jdbc.url"
_DEFAULT_OPTIONS = {
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    ``options`` are passed to Spark's JDBC data source, for example ``user`` and ``password``.
    ``connections`` is the maximum number of concurrent database connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(
        self, table: str, rows: DataFrame, keep_definition: bool = False
    ) -> None:
        """Overwrite the table. ``keep_definition`` truncates it instead of dropping it, preserving indexes and grants."""
        rows.write.jdbc(
            self.url,
            table,
            "overwrite",
            self._properties(truncate=str(keep_definition).lower()),
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table, using one transaction per task."""
        rows.write.jdbc(self.url, table, "append", self._properties())

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: tuple[str, int, int] | None = None,
    ) -> DataFrame:
        """Read a table. ``split_by`` specifies a numeric partition column and its bounds for a parallel read."""
        partition_options = dict(
            zip(
                ("partitionColumn", "lowerBound", "upperBound"),
                map(str, split_by or ()),
            )
        )
        return spark.read.jdbc(
            self.url, table, properties=self._properties(**partition_options)
        )

    def query(
        self,
        spark: SparkSession,
        sql: str,
        split_by: tuple[str, int, int] | None = None,
    ) -> DataFrame:
        """Push a SQL query down to the database and read its result."""
        return self.read(spark, f"({sql}) query_result", split_by)

    def _properties(self, **overrides: str) -> dict[str, str]:
        return {
            **_DEFAULT_OPTIONS,
            "numPartitions": str(self.connections),
            **self.options,
            **overrides,
        }


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database specified in the session configuration, or None if unset."""
    url = spark.conf.get(JDBC_URL_KEY, None)
    return Database(url) if url else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary embedded Derby database that is deleted on exit. Requires a local Spark session."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {JDBC_URL_KEY}"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with tempfile.TemporaryDirectory(prefix="adloom-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/database"
        try:
            yield Database(f"{url};create=true", connections=2)
        finally:
            # Derby signals a successful shutdown by throwing an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
