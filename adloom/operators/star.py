"""The star schema: five dimensions, the fact table and the serving view over them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.functions.times import instant_to_utc
from adloom.operators.dimensions import AccountDimension, Dimension, TimeDimension
from adloom.operators.scans import with_row_ids
from adloom.runtime import (
    broadcast_if_files_small,
    fixed_file_splits,
    materialize,
    run_concurrently,
)
from adloom.schemas import STAGED_ADS, UNIFIED_COLUMNS
from adloom.sources import files
from adloom.sources.batch_tables import BatchTable
from adloom.sources.warehouse import MissingTableError, Warehouse

FACT_TABLE = "fact_ad_performance"
SERVING_VIEW = "fact_denorm"
FACT_SCHEMA = (
    "fact_id bigint, ad_id string, platform_id bigint, time_id bigint, account_id bigint, status_id bigint, "
    "device_id bigint, impressions bigint, clicks bigint, spend decimal(18,6), currency_code string, "
    "video_views bigint, pipeline_status string, ingested_at timestamp_ntz"
)


class Star:
    """The star schema in a warehouse. Its tables are created by the first load.

    Dimensions are written before the facts are joined to them, so their actual size is known.
    They are broadcast while they are small, which avoids shuffling the facts during a load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sunday_first: bool = False,
        storage: type[BatchTable] = BatchTable,
    ):
        make_dimension = partial(Dimension, warehouse, storage=storage)
        self.warehouse = warehouse
        self.platform = make_dimension(
            "dim_platform", "platform_id", "platform_name", "platform"
        )
        self.status = make_dimension(
            "dim_ad_status", "status_id", "lifecycle_status", "ad_lifecycle_status"
        )
        self.device = make_dimension(
            "dim_device", "device_id", "device_type", "device_type"
        )
        self.time = TimeDimension(warehouse, sunday_first, storage)
        self.account = AccountDimension(warehouse)

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Star":
        """Open a previously loaded star schema and register ``fact_denorm`` as a temporary view."""
        star = cls(warehouse)
        if not star.exists():
            raise MissingTableError(f"No table {FACT_TABLE} in {warehouse.root}")
        star.serving_view().createOrReplaceTempView(SERVING_VIEW)
        return star

    def exists(self) -> bool:
        """Return whether the fact table has been written, even if it is empty."""
        has_success_marker = files.is_file(
            self.warehouse.spark, f"{self.warehouse.path(FACT_TABLE)}/_SUCCESS"
        )
        return has_success_marker or self.warehouse.exists(FACT_TABLE)

    def load(
        self, unified: DataFrame, as_stored: bool = False, allow_empty: bool = False
    ) -> None:
        """Extend the dimensions, overwrite the facts with the rows that have a timestamp, and register the view.

        Fact IDs are derived from row positions in files. Pass ``as_stored`` if ``unified`` is read directly
        from a stored table; otherwise it is written to a temporary table first. Empty input is a no-op unless
        ``allow_empty`` is set, in which case it truncates the fact table.
        """
        spark = self.warehouse.spark
        if not as_stored:
            with files.scratch_folder(spark) as temp_dir:
                self.load(
                    Warehouse(spark, temp_dir).replace("rows", unified),
                    True,
                    allow_empty,
                )
        elif allow_empty or not unified.isEmpty():
            with fixed_file_splits(spark):
                assign_ids = partial(
                    with_row_ids,
                    unified.filter(F.isnotnull("timestamp_utc")),
                    "fact_id",
                )
                extend_dims = partial(self._extend_dimensions, unified)
                rows_with_ids, *_ = run_concurrently(
                    spark, [assign_ids, extend_dims, self.account.ensure_default]
                )
                facts = self._keyed(rows_with_ids).sortWithinPartitions(
                    "platform_id", "time_id"
                )
                self.warehouse.replace(FACT_TABLE, facts, partition_by=["platform_id"])
            self.serving_view().createOrReplaceTempView(SERVING_VIEW)

    def facts(self) -> DataFrame:
        """Read the fact table, or return an empty DataFrame before the first load."""
        return self.warehouse.read_or_empty(FACT_TABLE, FACT_SCHEMA)

    def joined(self) -> DataFrame:
        """Return the facts with surrogate keys, dimension values under their unified names, and date parts."""
        return (
            self.facts()
            .join(self.platform.lookup(), "platform_id")
            .join(broadcast_if_files_small(self.time.read()), "time_id")
            .join(self.status.lookup(), "status_id", "left")
            .join(self.device.lookup(), "device_id", "left")
            .withColumnRenamed("currency_code", "currency")
        )

    def serving_view(self) -> DataFrame:
        """Return the facts as unified rows, queryable as ``fact_denorm`` after :meth:`load` or :meth:`open`."""
        return self.joined().select(*UNIFIED_COLUMNS)

    def _extend_dimensions(self, unified: DataFrame) -> None:
        """Find the distinct time and label dimension members in one pass and insert the new ones."""
        label_dims = (self.platform, self.status, self.device)
        label_cols = [dim.source for dim in label_dims]
        members = materialize(
            unified.groupingSets(
                [[self.time.source], label_cols], self.time.source, *label_cols
            ).count()
        )
        run_concurrently(
            self.warehouse.spark,
            (partial(dim.extend, members) for dim in (self.time, *label_dims)),
        )

    def _keyed(self, rows_with_ids: DataFrame) -> DataFrame:
        return (
            rows_with_ids.join(self.platform.lookup(), "platform")
            .join(self.time.lookup(), "timestamp_utc")
            .join(self.status.lookup(), "ad_lifecycle_status", "left")
            .join(self.device.lookup(), "device_type", "left")
            .withColumns(
                {
                    "account_id": F.lit(AccountDimension.DEFAULT_KEY).cast("bigint"),
                    "currency_code": F.col("currency"),
                    "ingested_at": instant_to_utc(F.current_timestamp()),
                }
            )
            .select(StructType.fromDDL(FACT_SCHEMA).names)
        )


def read_facts(source: Warehouse) -> DataFrame:
    """Read unified rows from the staging table, falling back to the star schema if that table is missing."""
    staged = source.find(STAGED_ADS)
    if staged is None and not Star(source).exists():
        raise MissingTableError(
            f"Neither {STAGED_ADS} nor {FACT_TABLE} is in {source.root}"
        )
    return Star.open(source).serving_view() if staged is None else staged
