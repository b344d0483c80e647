"""Merge new unified rows into history tables by partition overwrite or upsert, and archive old facts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import UNKNOWN_DEVICE
from adloom.functions.numbers import sum_money, sum_columns, usd_spend
from adloom.functions.times import instant_to_utc, is_before
from adloom.runtime import repartition_for_write, repartition_for_aggregation
from adloom.schemas import (
    AD_KEY,
    COUNT_COLUMNS,
    MONEY_TOTAL_TYPE,
    UNIFIED_COLUMNS,
    UNIFIED_SCHEMA,
)
from adloom.sources.batch_tables import BatchTable, KeyedTable, SnapshotTable
from adloom.sources.warehouse import Warehouse


class DailyHistory:
    """Unified rows, partitioned by UTC day and platform so that a load overwrites only the affected partitions.

    A load is logged only on completion. An interrupted load can safely be rerun.
    """

    NAME = "ad_history"
    PARTITION = ("day", "platform")

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.log = BatchTable(
            warehouse, f"{self.NAME}_loads", "finished_at timestamp_ntz"
        )

    def exists(self) -> bool:
        """Return whether any load has completed."""
        return bool(self.log.batch_ids())

    def read(self) -> DataFrame:
        """Return the stored rows, each with its ``day`` and the ID of the ``load`` that wrote it."""
        return self.warehouse.read_or_empty(
            self.NAME, f"{UNIFIED_SCHEMA}, day date, load int"
        )

    def replace_days(self, unified: DataFrame) -> int:
        """Overwrite the partitions present in ``unified``, skipping null timestamps, and return the load ID."""
        load_id = max(self.log.batch_ids(), default=0) + 1
        timestamped = unified.filter(F.isnotnull("timestamp_utc"))
        dated = timestamped.withColumns(
            {"day": F.to_date("timestamp_utc"), "load": F.lit(load_id)}
        )
        self.warehouse.replace_partitions(
            self.NAME, repartition_for_write(dated, *self.PARTITION), self.PARTITION
        )
        finished_at = instant_to_utc(F.current_timestamp()).alias("finished_at")
        self.log.write(
            self.warehouse.spark.range(1, numPartitions=1).select(finished_at), load_id
        )
        return load_id


class HourlyFacts:
    """A fact table with one row per ad, timestamp and device. Restated reports replace existing rows.

    Merges only append files, so an interrupted merge cannot lose existing data.
    """

    KEY = ("platform", "ad_id", "timestamp_utc", "device_type")
    SCHEMA = (
        "platform string, ad_id string, timestamp_utc timestamp_ntz, device_type string, impressions bigint, "
        "clicks bigint, video_views bigint, spend_usd decimal(28,6), first_load int, last_load int"
    )

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse,
            "hourly_facts",
            self.SCHEMA,
            self.KEY,
            combine={"first_load": F.min},
        )

    def exists(self) -> bool:
        """Return whether any merge has completed."""
        return self.table.last_batch_id() is not None

    def read(self) -> DataFrame:
        """Return the facts, each with the IDs of the first and last loads that wrote it."""
        return self.table.read()

    def merge(self, unified: DataFrame) -> int:
        """Deduplicate rows, sum them by key, upsert the totals and return the load ID."""
        load_id = (self.table.last_batch_id() or 0) + 1
        timestamped = unified.filter(F.isnotnull("timestamp_utc")).select(
            *UNIFIED_COLUMNS
        )
        # device_type changes between the two aggregations, so partition without it to let them share one shuffle.
        hourly = (
            repartition_for_aggregation(
                timestamped, [*AD_KEY, "timestamp_utc"], aggregations=2
            )
            .distinct()
            .fillna({"device_type": UNKNOWN_DEVICE})
            .groupBy(*self.KEY)
            .agg(
                *sum_columns(*COUNT_COLUMNS), sum_money(usd_spend()).alias("spend_usd")
            )
        )
        self.table.upsert(
            hourly.withColumns(
                {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
            ),
            load_id,
        )
        return load_id


class TieredFacts:
    """Recent facts at hourly grain, with older facts rolled up to daily grain.

    Archiving appends a batch to the daily table and then writes a new hourly snapshot. The batch becomes
    visible only once that snapshot is committed, so a failure at any point neither loses nor double-counts data.
    """

    KEY = ("period_start", "platform", "ad_id", "device_type", "currency")
    MEASURES = ("facts", *COUNT_COLUMNS, "spend")
    DAILY_SCHEMA = (
        "period_start timestamp_ntz, platform string, ad_id string, device_type string, currency string, "
        f"facts bigint, impressions bigint, clicks bigint, video_views bigint, spend {MONEY_TOTAL_TYPE}"
    )

    def __init__(self, warehouse: Warehouse):
        self.hourly = SnapshotTable(warehouse, "facts_by_hour", UNIFIED_SCHEMA)
        aggregations = dict.fromkeys(self.MEASURES, F.try_sum)
        self.daily = KeyedTable(
            warehouse,
            "facts_by_day",
            self.DAILY_SCHEMA,
            self.KEY,
            aggregations,
            sort_by="period_start",
        )

    def exists(self) -> bool:
        """Return whether the hourly table has been written."""
        return bool(self.hourly.batch_ids())

    def start_from(self, unified: DataFrame) -> None:
        """Write the rows with a non-null timestamp as the initial hourly snapshot."""
        self.hourly.write(unified.filter(F.isnotnull("timestamp_utc")), 0)

    def archive(self, cutoff: date) -> None:
        """Roll up facts before ``cutoff`` into the daily table and remove them from the hourly table."""
        facts = self.hourly.read()
        version = self._next_version()
        is_before_cutoff = is_before("timestamp_utc", cutoff)
        if not facts.filter(is_before_cutoff).isEmpty():
            day_start = F.to_date("timestamp_utc").cast("timestamp_ntz")
            self.daily.accumulate(
                [
                    facts.filter(is_before_cutoff).withColumns(
                        {"period_start": day_start, "facts": F.lit(1)}
                    )
                ],
                version,
            )
            self.hourly.write(facts.filter(~is_before_cutoff), version)

    def read(self) -> DataFrame:
        """Union the daily and hourly tables, with a ``grain`` column to distinguish them."""
        daily = self.daily.read(before=self._next_version())
        hourly = self.hourly.read().withColumns(
            {"period_start": F.col("timestamp_utc"), "facts": F.lit(1)}
        )
        daily_with_grain = daily.select(
            F.lit("day").alias("grain"), *self.KEY, *self.MEASURES
        )
        return daily_with_grain.union(
            hourly.select(F.lit("hour"), *self.KEY, *self.MEASURES)
        )

    def _next_version(self) -> int:
        return max(self.hourly.batch_ids(), default=-1) + 1
