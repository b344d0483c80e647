"""Streaming versions of the batch loads: raw tables, the unified table and a copy of the star schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import UNKNOWN_DEVICE, is_quarantine_code
from adloom.functions.numbers import total
from adloom.functions.payloads import is_object_field
from adloom.functions.text import quoted
from adloom.operators import full_rules, raw_tables
from adloom.operators.events import (
    filter_non_null,
    parse_status_events,
    with_event_time,
)
from adloom.operators.scans import union_all
from adloom.operators.star import Star
from adloom.runtime import cached, materialize, run_concurrently
from adloom.schemas import ADS_QUARANTINE, ARRIVAL_ORDER, UNIFIED_ADS, UNIFIED_SCHEMA
from adloom.sources.batch_tables import BatchTable, CumulativeTable, KeyedTable
from adloom.sources.literals import create_literal_df
from adloom.sources.uploads import find_empty_files, split_large_files
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import MicroBatchConsumer


class FileIngestion(MicroBatchConsumer):
    """Appends each incoming CSV file to its raw table once and logs the outcome of every file.

    New header columns are added to the table's schema and tracked in ``raw_columns``, so reading a table
    does not require scanning its files' schemas. Set ``folder`` to the watched directory when streaming
    actual files rather than rows from a table. Tables with the same columns are written in one Spark job.
    """

    name = "ingested_files"
    LOG_SCHEMA = (
        "file_path string, table_name string, stored_as string, landed_at timestamp_ntz, loaded boolean, "
        "row_count bigint, error string"
    )
    COLUMN_SCHEMA = "stored_as string, place int, name string, stored_name string"

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse)
        self.folder = folder
        self.log = BatchTable(warehouse, self.name, self.LOG_SCHEMA)
        self.columns = BatchTable(warehouse, "raw_columns", self.COLUMN_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        existing_layouts = self._layouts(before=batch_id)
        uploads = (
            batch_df
            if self.folder is None
            else self._folder_uploads(batch_df, batch_id)
        )
        with raw_tables.staged_uploads(uploads) as staged_df:
            tables_by_layout, added_columns = {}, []
            for table, header_names in raw_tables.collect_header_names(
                staged_df
            ).items():
                layout = raw_tables.resolve_column_names(
                    header_names, existing_layouts.get(table)
                )
                tables_by_layout.setdefault(tuple(layout.items()), []).append(table)
                columns = [
                    (table, position, *column)
                    for position, column in enumerate(layout.items())
                ]
                added_columns += columns[len(existing_layouts.get(table, ())) :]
            write_tasks = [
                partial(self._append, staged_df, tables, dict(layout), batch_id)
                for layout, tables in tables_by_layout.items()
            ]
            if added_columns:
                column_metadata = dict(
                    zip(
                        ("stored_as", "place", "name", "stored_name"),
                        zip(*added_columns),
                    )
                )
                write_tasks.append(
                    partial(
                        self.columns.write,
                        create_literal_df(spark, **column_metadata),
                        batch_id,
                    )
                )
            run_concurrently(spark, write_tasks)
            self.log.write(raw_tables.file_outcomes(staged_df), batch_id)

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its latest schema."""
        return self._table(name, self._layouts()[name]).read()

    def result(self) -> DataFrame:
        is_loaded = F.col("loaded")
        table_stats = (
            self.log.read()
            .groupBy("table_name", "stored_as")
            .agg(
                F.count_if(is_loaded).alias("files_loaded"),
                F.count_if(~is_loaded).alias("files_broken"),
                total("row_count").alias("row_count"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )
        column_counts = (
            self.columns.read()
            .groupBy("stored_as")
            .agg(F.count("*").cast("int").alias("column_count"))
        )
        return (
            table_stats.join(column_counts, "stored_as", "left")
            .fillna({"column_count": 0})
            .select(
                "table_name",
                "files_loaded",
                "files_broken",
                "row_count",
                "column_count",
                "last_landed_at",
            )
        )

    def _folder_uploads(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Add new empty files, for which the stream emits no rows, to the batch and split large files into chunks."""
        empty_files = find_empty_files(self.warehouse.spark, self.folder)
        if not empty_files.isEmpty():
            logged_failures = self.log.read(before=batch_id).filter("NOT loaded")
            files = files.unionByName(
                empty_files.join(logged_failures, "file_path", "left_anti")
            )
        return split_large_files(files)

    def _append(
        self,
        staged_df: DataFrame,
        tables: list[str],
        layout: Mapping[str, str],
        batch_id: int,
    ) -> None:
        if len(tables) == 1:
            self._table(tables[0], layout).write(
                raw_tables.select_table_rows(staged_df, tables[0], layout), batch_id
            )
            return

        def commit_partition(staging_dir: str, table: str) -> None:
            self._table(table, layout).adopt(
                f"{staging_dir}/{raw_tables.TABLE_COLUMN}={table}", batch_id
            )

        multi_table_df = raw_tables.select_multi_table_rows(staged_df, tables, layout)
        with self.warehouse.partitioned(
            multi_table_df, raw_tables.TABLE_COLUMN
        ) as folder:
            run_concurrently(
                self.warehouse.spark,
                (partial(commit_partition, folder, table) for table in tables),
            )

    def _table(self, name: str, layout: Mapping[str, str]) -> BatchTable:
        schema = ", ".join(f"{quoted(column)} string" for column in layout.values())
        return BatchTable(self.warehouse.area(raw_tables.RAW_AREA), name, schema)

    def _layouts(self, before: int | None = None) -> dict[str, dict[str, str]]:
        layouts: dict[str, dict[str, str]] = {}
        for table, _, name, stored_name in sorted(self.columns.read(before).collect()):
            layouts.setdefault(table, {})[name] = stored_name
        return layouts


class FeedStandardizer(MicroBatchConsumer):
    """Reads a conformed stream once, appending accepted rows to the unified table in USD and quarantining the rest."""

    name = "standardized_feeds"

    def __init__(self, warehouse: Warehouse, exchange_rates: DataFrame):
        super().__init__(warehouse)
        self.quotes = exchange_rates
        self.unified = BatchTable(warehouse, UNIFIED_ADS, UNIFIED_SCHEMA)
        self.quarantine = BatchTable(
            warehouse, ADS_QUARANTINE, f"{UNIFIED_SCHEMA}, reason string"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return full_rules.convert_accepted_to_usd(source, self.quotes)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.unified.write(full_rules.filter_accepted(batch_df), batch_id)
            self.quarantine.write(full_rules.quarantined(batch_df), batch_id)

    def result(self) -> DataFrame:
        tables = {
            UNIFIED_ADS: self.unified.read(),
            ADS_QUARANTINE: self.quarantine.read(),
        }
        return union_all(
            [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()],
            True,
        )


class FactUpsert(MicroBatchConsumer):
    """Upserts status messages into a copy of the star schema, keeping the last to arrive per ad, time and device."""

    name = "fact_ad_latest"
    KEY = ("platform", "ad_id", "timestamp_utc", "device_type")
    VALUES = ("impressions", "clicks", "spend", "currency", "video_views")
    SCHEMA = (
        "platform_id bigint, ad_id string, time_id bigint, device_id bigint, versions bigint, "
        "latest struct<arrived_at timestamp_ntz, msg_partition int, msg_offset bigint, impressions bigint, "
        "clicks bigint, spend decimal(18,6), currency string, video_views bigint>"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        # The copy needs its own dimension tables because a table supports only one writer at a time.
        live_star = Star(warehouse.area("live_star"), storage=CumulativeTable)
        self.dimensions = (live_star.platform, live_star.time, live_star.device)
        keys = ("ad_id", *(dimension.key for dimension in self.dimensions))
        self.facts = KeyedTable(
            live_star.warehouse,
            self.name,
            self.SCHEMA,
            keys,
            {"versions": F.sum, "latest": F.max},
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            with_event_time(
                filter_non_null(parse_status_events(source), "ad_id", "platform")
            )
            .filter(
                is_object_field("payload", "full_record")
                & ~is_quarantine_code("status")
            )
            .withColumnRenamed("event_time", "timestamp_utc")
            .fillna({"device_type": UNKNOWN_DEVICE})
            .select(
                *self.KEY,
                F.lit(1).alias("versions"),
                F.struct(*ARRIVAL_ORDER, *self.VALUES).alias("latest"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = materialize(batch_df)
        run_concurrently(
            self.warehouse.spark,
            (partial(dimension.extend, messages) for dimension in self.dimensions),
        )
        for dimension in self.dimensions:
            messages = messages.join(dimension.lookup(), dimension.source)
        self.facts.accumulate([messages], batch_id)

    def result(self) -> DataFrame:
        facts = self.facts.read()
        for dimension in self.dimensions:
            facts = facts.join(dimension.lookup(), dimension.key)
        return facts.select(
            *self.KEY, *(f"latest.{name}" for name in self.VALUES), "versions"
        )
