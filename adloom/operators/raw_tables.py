"""Ingest uploaded CSV files into raw tables of string columns, one table per file name."""

import hashlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.csv_text import common_type
from adloom.functions.text import quoted
from adloom.operators.scans import union_all
from adloom.operators.upload_scans import infer_types_per_part
from adloom.runtime import run_concurrently
from adloom.sources.csv_tables import cast_columns
from adloom.sources.files import BATCH_ID, scratch_folder
from adloom.sources.literals import empty_table
from adloom.sources.uploads import (
    filter_first_parts,
    filter_loadable,
    parse_uploads,
    explode_records,
)
from adloom.sources.warehouse import Warehouse

# Raw tables use a separate directory so that an upload cannot overwrite a warehouse table.
RAW_AREA = "raw"
INGEST_REPORT = "ingest_report"
# Holds each row's target table in a multi-table write. No stored column uses this name.
TABLE_COLUMN = BATCH_ID
_CONTROL_TOTAL_TYPES = {
    **dict.fromkeys(("table_name", "column_name", "data_type"), "string"),
    **dict.fromkeys(("row_count", "value_count"), "bigint"),
    **dict.fromkeys(("smallest", "largest", "total"), "double"),
}
_CONTROL_TOTALS_SCHEMA = ", ".join(map(" ".join, _CONTROL_TOTAL_TYPES.items()))


def replace_raw_tables(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each raw table that has a loadable file, and return the load outcome of every CSV file."""
    raw_area = warehouse.area(RAW_AREA)
    with staged_uploads(uploads) as staged:
        report = file_outcomes(staged).drop("landed_at", "stored_as")
        if staged.isEmpty():
            return report.limit(0)

        def overwrite_tables(headers: tuple[str, ...], tables: list[str]) -> None:
            column_mapping = resolve_column_names(headers)
            if len(tables) == 1:
                raw_area.replace(
                    tables[0], select_table_rows(staged, tables[0], column_mapping)
                )
            else:
                raw_area.replace_each(
                    select_multi_table_rows(staged, tables, column_mapping),
                    TABLE_COLUMN,
                    tables,
                )

        tables_by_schema: dict[tuple[str, ...], list[str]] = {}
        for table, headers in collect_header_names(staged).items():
            tables_by_schema.setdefault(tuple(headers), []).append(table)
        writes = [
            partial(overwrite_tables, headers, tables)
            for headers, tables in tables_by_schema.items()
        ]
        return run_concurrently(
            warehouse.spark,
            [*writes, partial(warehouse.replace, INGEST_REPORT, report)],
        )[-1]


def replace_typed_tables(
    uploads: DataFrame, warehouse: Warehouse, id_columns: Collection[str]
) -> DataFrame:
    """Overwrite each raw table using an inferred schema, and return control totals for the written data.

    Each column gets the common type of its values across the table's files, or ``double`` if it is empty.
    ``id_columns`` remain strings to preserve leading zeros.
    """
    spark = warehouse.spark
    raw_area = warehouse.area(RAW_AREA)
    inferred_type = F.replace(
        common_type("inferred_type"), F.lit("empty"), F.lit("double")
    )
    data_type = (
        F.when(F.col("column_name").isin(list(id_columns)), "string")
        .otherwise(inferred_type)
        .alias("kind")
    )
    with staged_uploads(uploads) as staged:
        types_by_column = infer_types_per_part(
            staged, "stored_as", "table_name"
        ).groupBy("stored_as", "table_name", "column_name")
        column_metadata = types_by_column.agg(
            data_type, F.avg("position").alias("place")
        ).collect()
        schemas: dict[tuple[str, str], dict[str, str]] = {}
        for column in sorted(
            column_metadata, key=lambda column: (column.place, column.column_name)
        ):
            schemas.setdefault((column.stored_as, column.table_name), {})[
                column.column_name
            ] = column.kind

        def overwrite_table(
            stored_as: str, table_name: str, column_types: Mapping[str, str]
        ) -> DataFrame:
            column_mapping = resolve_column_names(column_types)
            df = cast_columns(
                select_table_rows(staged, stored_as, column_mapping),
                {column_mapping[name]: column_types[name] for name in column_types},
            )
            return _compute_control_totals(
                raw_area.replace(stored_as, df), table_name, list(column_mapping)
            )

        totals = run_concurrently(
            spark,
            [
                partial(overwrite_table, *table_key, column_types)
                for table_key, column_types in schemas.items()
            ],
        )
    return union_all([empty_table(spark, _CONTROL_TOTALS_SCHEMA), *totals])


@contextmanager
def staged_uploads(uploads: DataFrame) -> Iterator[DataFrame]:
    """Stage the parsed CSV files for the duration of the context, partitioned by table to allow partition pruning."""
    spark = uploads.sparkSession
    parsed = (
        parse_uploads(uploads)
        .drop("folder", "file_name")
        .withColumn("stored_as", _path_safe_table_name())
    )
    with scratch_folder(spark) as staging_dir:
        yield Warehouse(spark, staging_dir).replace(
            "parsed_uploads", parsed, partition_by=["stored_as"]
        )


def file_outcomes(staged: DataFrame) -> DataFrame:
    """Return the load status, row count and any error for each file."""
    is_loaded = F.isnull("error")
    row_count = F.when(is_loaded, F.col("file_records"))
    outcome_columns = (is_loaded.alias("loaded"), row_count.alias("row_count"), "error")
    return filter_first_parts(staged).select(
        "file_path", "table_name", *outcome_columns, "landed_at", "stored_as"
    )


def collect_header_names(staged: DataFrame) -> dict[str, list[str]]:
    """Return each table's distinct header names, ordered by average position. Only schemas reach the driver."""
    headers = filter_loadable(staged).select(
        "stored_as", F.posexplode("header").alias("place", "name")
    )
    schemas: dict[str, list[str]] = {}
    column_metadata = (
        headers.groupBy("stored_as", "name")
        .agg(F.avg("place").alias("place"))
        .collect()
    )
    for column in sorted(
        column_metadata, key=lambda column: (column.place, column.name)
    ):
        schemas.setdefault(column.stored_as, []).append(column.name)
    return schemas


def resolve_column_names(
    headers: Iterable[str], existing_mapping: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each header name to its stored column name, extending ``existing_mapping``.

    A name gets a hash suffix if it is empty, reserved, or differs from another only in case, which
    Spark rejects as a duplicate column. Among new names, the lowercase spelling takes precedence.
    """
    column_mapping = dict(existing_mapping or {})
    new_names = [name for name in headers if name not in column_mapping]
    used_names = {
        "",
        BATCH_ID,
        *(stored_name.lower() for stored_name in column_mapping.values()),
    }
    resolved = {}
    for name in sorted(new_names, key=lambda name: name != name.lower()):
        suffix = (
            f"_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
            if name.lower() in used_names
            else ""
        )
        resolved[name] = name + suffix
        used_names.add(resolved[name].lower())
    return column_mapping | {name: resolved[name] for name in new_names}


def select_table_rows(
    staged: DataFrame, table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the records from one table's loadable files, filling missing columns with null."""
    return explode_records(
        staged.filter(F.col("stored_as") == table),
        {stored_name: header for header, stored_name in column_mapping.items()},
    )


def select_multi_table_rows(
    staged: DataFrame, tables: list[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Like :func:`select_table_rows`, for tables that share a schema. ``TABLE_COLUMN`` holds each row's table."""
    files = staged.filter(F.col("stored_as").isin(tables)).withColumn(
        TABLE_COLUMN, F.col("stored_as")
    )
    return explode_records(
        files,
        {stored_name: header for header, stored_name in column_mapping.items()},
        keep=[TABLE_COLUMN],
    )


def _compute_control_totals(
    df: DataFrame, table_name: str, headers: list[str]
) -> DataFrame:
    """Compute the row count, non-null count, min, max and sum per column. Strings are measured by length."""

    def build_column_stats(header: str, stored_name: str, data_type: str) -> Column:
        value_sql = (
            f"double(length({quoted(stored_name)}))"
            if data_type == "string"
            else f"double({quoted(stored_name)})"
        )
        stats = F.expr(
            f"struct(count(*), count({value_sql}), min({value_sql}), max({value_sql}), sum({value_sql}))"
        )
        return F.struct(
            F.lit(header).alias("name"),
            F.lit(data_type).alias("kind"),
            stats.alias("figures"),
        )

    column_stats = df.agg(
        F.array(
            *(
                build_column_stats(header, *column)
                for header, column in zip(headers, df.dtypes)
            )
        ).alias("all")
    )
    return (
        column_stats.select(F.inline("all"))
        .select(F.lit(table_name), "name", "kind", "figures.*")
        .toDF(*_CONTROL_TOTAL_TYPES)
    )


def _path_safe_table_name() -> Column:
    """Return the table name if it is path-safe, otherwise a sanitized name with a hash suffix for uniqueness."""
    name = F.col("table_name")
    slug = F.substring(F.regexp_replace(name, "[^a-z0-9]+", "_"), 1, 60)
    sanitized_name = F.concat_ws(
        "-", F.lit("table"), slug, F.substring(F.sha2(name, 256), 1, 16)
    )
    return F.when(name.rlike(r"^[a-z][a-z0-9_]{0,99}\z"), name).otherwise(
        sanitized_name
    )
