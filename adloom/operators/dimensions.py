"""Insert-only dimensions whose surrogate keys never change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import UNKNOWN_ID
from adloom.functions.times import calendar_parts
from adloom.operators.scans import hash_block, with_preceding_aggregates
from adloom.runtime import broadcast_if_files_small, materialize
from adloom.sources.batch_tables import BatchTable
from adloom.sources.files import BATCH_ID
from adloom.sources.literals import create_literal_df
from adloom.sources.warehouse import Warehouse


class Dimension:
    """A dimension of string labels, populated from the ``source`` column of unified rows.

    Each load writes its new members as a single batch, so an interrupted load leaves the
    dimension unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        member: str,
        source: str,
        schema: str | None = None,
        storage: type[BatchTable] = BatchTable,
    ):
        self.table = storage(
            warehouse, name, schema or f"{key} bigint, {member} string"
        )
        self.key = key
        self.member = member
        self.source = source

    def read(self) -> DataFrame:
        """Return all members with their surrogate keys."""
        return self.table.read()

    def read_with_loads(self) -> DataFrame:
        """Return all members, each with the ID of the load that inserted it as ``first_load``."""
        return self.table.read_batches(self.table.batch_ids()).withColumnRenamed(
            BATCH_ID, "first_load"
        )

    def lookup(self) -> DataFrame:
        """Return a lookup of surrogate key and member (aliased to ``source``), joinable on either column."""
        return broadcast_if_files_small(
            self.read().select(self.key, F.col(self.member).alias(self.source))
        )

    def next_load(self) -> int:
        """Return the lowest load ID that can insert new members."""
        return max(self.table.batch_ids(), default=0) + 1

    def extend(self, df: DataFrame, load_id: int | None = None) -> None:
        """Insert the new non-null values in ``df``, assigning surrogate keys above the current maximum."""
        existing = self.read()
        next_load_id = self.next_load()
        incoming = df.select(F.col(self.source).alias(self.member)).dropna().distinct()
        new_members = materialize(incoming.join(existing, self.member, "left_anti"))
        if new_members.isEmpty():
            return
        if load_id is not None and load_id < next_load_id:
            raise ValueError(
                f"Load {load_id} has new members, but {self.table.path} is already at load {next_load_id - 1}"
            )
        max_key = existing.agg(F.greatest(F.max(self.key), F.lit(0)).alias(self.key))
        numbered = with_preceding_aggregates(
            new_members,
            [],
            self._block(),
            [self.member],
            {self.key: (F.sum, F.lit(1))},
            max_key,
        )
        members = numbered.withColumns(
            {self.key: F.col(self.key) + 1, **self._attributes()}
        )
        self.table.write(members, next_load_id if load_id is None else load_id)

    def _block(self) -> Column:
        return hash_block(self.member)

    def _attributes(self) -> dict[str, Column]:
        return {}


class TimeDimension(Dimension):
    """A dimension of observed timestamps and their calendar attributes. Keys are chronological within a load."""

    SCHEMA = "time_id bigint, timestamp_utc timestamp_ntz, year int, month int, day int, hour int, day_of_week int"

    def __init__(
        self,
        warehouse: Warehouse,
        sunday_first: bool = False,
        storage: type[BatchTable] = BatchTable,
    ):
        super().__init__(
            warehouse,
            "dim_time",
            "time_id",
            "timestamp_utc",
            "timestamp_utc",
            self.SCHEMA,
            storage,
        )
        self.sunday_first = sunday_first

    def start_from(self, members: DataFrame | None) -> None:
        """Seed this dimension from an existing time dimension as load 0, unless it is already populated."""
        if members is not None and not self.table.batch_ids():
            self.table.write(members, 0)

    def _block(self) -> Column:
        return F.to_date(self.member)

    def _attributes(self) -> dict[str, Column]:
        return calendar_parts(self.member, self.sunday_first)


class AccountDimension(Dimension):
    """The account dimension. Feeds carry no account data, so every fact references one default member."""

    SCHEMA = "account_id bigint, source_account_id string, account_name string"
    DEFAULT_KEY = 1

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            "dim_account",
            "account_id",
            "source_account_id",
            "source_account_id",
            self.SCHEMA,
        )

    def ensure_default(self) -> None:
        """Insert the default member as load 1 if the dimension is empty."""
        if not self.table.batch_ids():
            default_member = create_literal_df(
                self.table.spark,
                account_id=[self.DEFAULT_KEY],
                source_account_id=[UNKNOWN_ID],
                account_name=["Default Account"],
            )
            self.table.write(default_member, 1)

    def _attributes(self) -> dict[str, Column]:
        return {"account_name": F.lit(None).cast("string")}
