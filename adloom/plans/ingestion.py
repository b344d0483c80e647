"""Jobs that read uploaded CSV files."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import full_rules, upload_scans
from adloom.operators.migrations import add_column
from adloom.operators.raw_tables import replace_raw_tables, replace_typed_tables
from adloom.sources.feeds import AUDIO, ID_COLUMNS, FeedSpec
from adloom.sources.uploads import read_uploads
from adloom.sources.warehouse import Warehouse


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each CSV upload into the raw table matching its file name and report each file's outcome.

    Files with the same name load into one table with the union of their columns. A malformed file is
    skipped without failing the load.
    """
    return replace_raw_tables(
        read_uploads(Warehouse(spark, data_dir)), Warehouse(spark, out_dir)
    )


def ingest_typed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Load uploads into raw tables with inferred schemas, keeping IDs as strings; return control totals."""
    return replace_typed_tables(
        read_uploads(Warehouse(spark, data_dir)), Warehouse(spark, out_dir), id_columns
    )


def preview_uploads(spark: SparkSession, data_dir: str, records: int = 5) -> DataFrame:
    """Preview the header and first records of each CSV upload for inspection before a load."""
    return upload_scans.preview_records(
        read_uploads(Warehouse(spark, data_dir)), records
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the platforms' CSV uploads into typed rows, counting non-numeric metric values."""
    return upload_scans.read_typed_records(read_uploads(Warehouse(spark, data_dir)))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload, for loading files with an unknown schema."""
    return upload_scans.infer_column_types(read_uploads(Warehouse(spark, data_dir)))


def resolve_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the table to standardize for each upload folder and platform: cleaned, raw or none."""
    return upload_scans.feed_sources(read_uploads(Warehouse(spark, data_dir)))


def conform_custom_feed(
    spark: SparkSession, data_dir: str, spec: FeedSpec = AUDIO
) -> DataFrame:
    """Conform the uploads of the source described by ``spec``, without quarantine or currency conversion."""
    feed = upload_scans.read_uploaded_feed(
        read_uploads(Warehouse(spark, data_dir)), spec
    )
    return full_rules.conform([feed]).drop("reason")


def migrate_add_video_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the unified exports that predate ``video_views``, add that column, and append the newer exports.

    Existing rows default to 0 without being rewritten; explicit nulls in newer rows are preserved.
    """
    exports = upload_scans.read_unified_exports(
        read_uploads(Warehouse(spark, data_dir))
    )
    path = Warehouse(spark, out_dir).path("unified_exports")
    # Warehouses share the session catalog, so include a hash of the path to keep the table name unique.
    table = f"unified_exports_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    exports.filter("is_old").drop("video_views").write.saveAsTable(
        table, "parquet", "overwrite", path=path
    )
    add_column(spark, table, "video_views", "bigint", default_sql="0")
    exports.filter("NOT is_old").write.saveAsTable(table, "parquet", "append")
    return spark.table(table).select(
        "file_path", "ad_id", "platform", "impressions", "video_views", "is_old"
    )
