"""Stateful consumers that depend on arrival order: lifecycle changes and budget alerts.

A per-key stateful function would route all messages for a hot ad through one task. These consumers use block-wise
prefix scans instead, seeded from a state table. Each step reads state only for the ads or days in its input.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import USD
from adloom.operators.events import (
    get_state_updates,
    recency_sort_key,
    filter_non_null,
    parse_status_events,
    with_event_time,
)
from adloom.operators.scans import (
    RANGE_BLOCK,
    with_range_block,
    with_preceding_aggregates,
)
from adloom.runtime import materialize
from adloom.schemas import ARRIVAL_ORDER
from adloom.sources.batch_tables import BatchTable, KeyedTable, build_pushdown_filter
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import OrderedConsumer


class LifecycleChanges(OrderedConsumer):
    """Records state transitions per ad id, ignoring stale updates whose event time precedes one already seen."""

    name = "lifecycle_changes"
    SCHEMA = (
        "ad_id string, change_no bigint, from_status string, to_status string, event_time timestamp_ntz, "
        "msg_partition int, msg_offset bigint"
    )
    STATE_SCHEMA = (
        "ad_id string, changes bigint, accepted struct<event_time timestamp_ntz, arrived_at timestamp_ntz, "
        "msg_partition int, msg_offset bigint, lifecycle_status string>"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.changes = BatchTable(warehouse, self.name, self.SCHEMA)
        agg_funcs = {"changes": F.max, "accepted": F.max}
        self.state = KeyedTable(
            self.state_area,
            "state",
            self.STATE_SCHEMA,
            ["ad_id"],
            agg_funcs,
            sort_by="ad_id",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return get_state_updates(source)

    def write_step(self, step_df: DataFrame, step_id: int) -> None:
        events = with_range_block(step_df, "ad_id", *ARRIVAL_ORDER)
        previous_state = self.state.read(
            before=step_id, only=events, where=build_pushdown_filter(step_df, "ad_id")
        )

        def apply_prefix_scan(df: DataFrame, **measures) -> DataFrame:
            return with_preceding_aggregates(
                df,
                ["ad_id"],
                F.col(RANGE_BLOCK),
                ARRIVAL_ORDER,
                measures,
                previous_state,
            )

        # The last accepted update is the most recent of all preceding updates, even when stale ones are included.
        last_accepted = F.col("accepted")
        is_fresh = F.col("event_time") >= last_accepted.event_time
        is_change = is_fresh & (
            F.col("lifecycle_status") != last_accepted.lifecycle_status
        )
        changes = materialize(
            apply_prefix_scan(events, accepted=(F.max, recency_sort_key())).filter(
                last_accepted.isNull() | is_change
            )
        )
        numbered_changes = apply_prefix_scan(
            changes, changes=(F.sum, F.lit(1))
        ).withColumns(
            {
                "change_no": F.coalesce("changes", F.lit(0)) + 1,
                "from_status": last_accepted.lifecycle_status,
                "to_status": F.col("lifecycle_status"),
            }
        )
        written_changes = self.changes.write(numbered_changes, step_id)
        self.state.accumulate(
            [
                events.select("ad_id", recency_sort_key().alias("accepted")),
                written_changes.withColumnRenamed("change_no", "changes"),
            ],
            step_id,
        )

    def result(self) -> DataFrame:
        return self.changes.read()


class BudgetAlerts(OrderedConsumer):
    """Emits one alert per ad and event day, when cumulative USD spend first reaches the budget."""

    name = "budget_alerts"
    KEY = ("platform", "ad_id", "day")
    KEY_SCHEMA = "platform string, ad_id string, day date"

    def __init__(self, warehouse: Warehouse, budget: Decimal):
        super().__init__(warehouse)
        self.budget = budget
        alert_schema = f"{self.KEY_SCHEMA}, spend_so_far decimal(28,6), events_so_far bigint, alerted_at timestamp_ntz"
        self.alerts = BatchTable(warehouse, self.name, alert_schema)
        state_schema = (
            f"{self.KEY_SCHEMA}, spent decimal(28,6), events bigint, alerted boolean"
        )
        agg_funcs = {"spent": F.sum, "events": F.sum, "alerted": F.max}
        self.state = KeyedTable(
            self.state_area, "state", state_schema, self.KEY, agg_funcs, sort_by="day"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        usd_events = parse_status_events(source).filter(F.col("currency") == USD)
        events = with_event_time(
            filter_non_null(usd_events, "platform", "ad_id", "spend")
        )
        return events.select(
            "platform",
            "ad_id",
            F.to_date("event_time").alias("day"),
            *ARRIVAL_ORDER,
            "spend",
        )

    def write_step(self, step_df: DataFrame, step_id: int) -> None:
        events = with_range_block(step_df, *self.KEY, *ARRIVAL_ORDER)
        state_deltas = {
            "spent": F.col("spend"),
            "events": F.lit(1),
            "alerted": F.lit(False),
        }
        measures = {
            name: (self.state.combine[name], value)
            for name, value in state_deltas.items()
        }
        previous_state = self.state.read(
            before=step_id, only=events, where=build_pushdown_filter(step_df, "day")
        )
        running_totals = with_preceding_aggregates(
            events,
            self.KEY,
            F.col(RANGE_BLOCK),
            ARRIVAL_ORDER,
            measures,
            previous_state,
        )
        alert_fields = F.struct(
            (F.coalesce("events", F.lit(0)) + 1).alias("events_so_far"),
            (F.coalesce("spent", F.lit(0)) + F.col("spend")).alias("spend_so_far"),
            F.col("arrived_at").alias("alerted_at"),
        )
        alert_candidates = running_totals.filter(
            (alert_fields.spend_so_far >= self.budget)
            & ~F.col("alerted").eqNullSafe(True)
        )
        new_alerts = (
            alert_candidates.groupBy(*self.KEY)
            .agg(F.min(alert_fields).alias("first"))
            .select(*self.KEY, "first.*")
        )
        written_alerts = self.alerts.write(new_alerts, step_id)
        self.state.accumulate(
            [
                events.withColumns(state_deltas),
                written_alerts.withColumn("alerted", F.lit(True)),
            ],
            step_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
