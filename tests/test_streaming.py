"""Test streaming consumers across batch boundaries, restarts and retries. Malformed messages are synthetic."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adloom import Warehouse, catalog
from adloom.schemas import (
    ARRIVAL_ORDER,
    CSV_FILES,
    FX_QUOTES,
    MESSAGE_SCHEMA,
    STATUS_TOPIC,
    TOPIC_MESSAGES,
    UPLOAD_SCHEMA,
)
from adloom.sources.feeds import ALL_SPECS
from adloom.sources.topics import FileBroker
from adloom.streaming import jobs
from adloom.streaming.hygiene import Deduplicator
from adloom.streaming.loads import FileIngestion
from adloom.streaming.metrics import QuarantineAlerts
from adloom.streaming.monitor import StatusCounters
from adloom.streaming.relay import StatusRelay, make_push_sink
from tests.support import (
    make_lifecycle_message,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_message,
    run_sql,
    collect_tuples,
)

ORDER_INDEPENDENT_JOBS = (
    "decode_status_events",
    "classify_events",
    "monitor_status_stream",
    "recent_events",
    "relay_status_stream",
    "stream_hourly_metrics",
    "stream_quarantine_alerts",
    "stream_lateness",
    "stream_current_lifecycle",
    "stream_topic_reconciliation",
    "stream_delivery_sessions",
    "stream_dead_letters",
    "stream_fact_upsert",
)
ORDER_DEPENDENT_JOBS = (
    "stream_lifecycle_changes",
    "stream_budget_alerts",
    "stream_dedup_events",
)


class ReplayHarness:
    """Replay input to a streaming job in chunks, restarting the job for each chunk."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.source = folder / "source"
        self.target = folder / "target"

    def arrive(self, table: str, rows: pa.Table) -> None:
        table_dir = self.source / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_arriving"
        pq.write_table(rows, staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def run(self, job, **options):
        return job(self.spark, str(self.source), str(self.target), **options)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
        for commits_dir in self.target.glob("consumers/*/checkpoint/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def through(
        self,
        job,
        *chunks,
        table: str = TOPIC_MESSAGES,
        schema: str = MESSAGE_SCHEMA,
        **options,
    ):
        for chunk in chunks:
            self.forget_last_commit()
            self.arrive(
                table,
                (
                    chunk
                    if isinstance(chunk, pa.Table)
                    else make_arrow_table(schema, chunk)
                ),
            )
            result_df = self.run(job, **options)
        return result_df


@pytest.fixture
def replay(spark, tmp_path) -> ReplayHarness:
    return ReplayHarness(spark, tmp_path)


def split_in_half(table: pa.Table) -> list[pa.Table]:
    return [table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2)]


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS)
def test_restarts_and_retries_do_not_change_the_result(
    replay, many_partitions, medium_dir, name
):
    messages = pq.read_table(f"{medium_dir}/{TOPIC_MESSAGES}.parquet")
    chunks = split_in_half(
        messages.sort_by([(column, "ascending") for column in ARRIVAL_ORDER])
    )
    result_df = replay.through(
        catalog.discover_jobs()[name],
        *(reversed(chunks) if name in ORDER_INDEPENDENT_JOBS else chunks),
    )
    assert_matches_sql(result_df, name, medium_dir)


def test_backlog_results_are_preserved_across_batches_and_compaction(
    spark, replay, warehouse, medium_dir
):
    for chunk in (
        pq.read_table(f"{medium_dir}/{TOPIC_MESSAGES}.parquet")
        .combine_chunks()
        .to_batches(1300)
    ):
        replay.arrive(TOPIC_MESSAGES, pa.table(chunk))
    broker = FileBroker(
        Warehouse(spark, str(replay.source)), options={"maxFilesPerTrigger": "1"}
    )
    consumer = QuarantineAlerts(warehouse)
    consumer.table.compact_every = 3
    windows_df = consumer.catch_up(broker.subscribe([STATUS_TOPIC]))
    assert (
        consumer.table.tiers[1].batch_ids() == [2]
        and consumer.table.last_batch_id() == 4
    )
    assert_matches_sql(windows_df, "stream_quarantine_alerts", medium_dir)
    assert_same_rows(
        collect_tuples(warehouse.read(consumer.ALERT_TABLE)),
        collect_tuples(windows_df.filter("alert")),
    )


def test_feed_rows_are_appended_exactly_once_across_restart(replay, small_dir):
    replay.arrive(FX_QUOTES, pq.read_table(f"{small_dir}/{FX_QUOTES}.parquet"))
    for chunk_index in (0, 1):
        replay.forget_last_commit()
        for spec in ALL_SPECS:
            replay.arrive(
                spec.raw_table,
                split_in_half(pq.read_table(f"{small_dir}/{spec.raw_table}.parquet"))[
                    chunk_index
                ],
            )
        result_df = replay.run(jobs.stream_standardize_feeds)
    assert_matches_sql(result_df, "stream_standardize_feeds", small_dir)


def test_file_ingestion_appends_exactly_once_with_schema_evolution(spark, replay):
    first_batch = [("1/t.csv", at(1), "a,b\n1,2"), ("1/u.csv", at(1), None)]
    second_batch = [
        ("2/t.csv", at(2), "B,a,batch_id\n3,4,5"),
        ("3/t.csv", at(3), "a,b\n1,2"),
    ]
    result_df = replay.through(
        jobs.stream_ingest_files,
        first_batch,
        second_batch,
        table=CSV_FILES,
        schema=UPLOAD_SCHEMA,
    )
    assert_same_rows(
        collect_tuples(result_df), [("t", 3, 0, 3, 4, at(3)), ("u", 0, 1, 0, 0, at(1))]
    )
    stored_df = FileIngestion(Warehouse(spark, str(replay.target))).table("t")
    assert_same_rows(
        collect_tuples(stored_df),
        [("1", "2", None, None), ("1", "2", None, None), ("4", None, "3", "5")],
    )


def test_running_consumer_updates_result_as_messages_arrive(spark, replay, warehouse):
    counters = StatusCounters(warehouse)
    broker = FileBroker(Warehouse(spark, str(replay.source)))
    broker.create()
    query = counters.start(broker.subscribe([STATUS_TOPIC]), "100 milliseconds")
    try:
        assert collect_tuples(counters.result()) == [(0, 0, 0, 0, 0, 0)]
        statuses = ["QRN", *["error"] * 15]
        replay.arrive(
            TOPIC_MESSAGES,
            make_arrow_table(
                MESSAGE_SCHEMA,
                [
                    make_message(n, {"status": status})
                    for n, status in enumerate(statuses)
                ],
            ),
        )
        query.processAllAvailable()
        assert collect_tuples(counters.result()) == [
            (16, 15, 1, Decimal("93.8"), Decimal("6.2"), 0)
        ]
    finally:
        query.stop()


def test_malformed_messages_do_not_count_toward_window_size(replay):
    messages = [
        make_message(n, {"ad_id": str(n)} if n < 30 or n == 400 else "{oops")
        for n in range(500)
    ]
    recent_rows = collect_tuples(
        replay.through(jobs.recent_events, messages), "position", "ad_id"
    )
    assert recent_rows == list(enumerate(map(str, [400, *range(29, 10, -1)]), start=1))


def test_relay_starts_from_latest_and_skips_failed_messages(spark, replay, tmp_path):
    push_log_path = tmp_path / "pushed"

    def push(channel: str, event: str, payload: str) -> None:
        if payload == '"refused"':
            raise ConnectionError(payload)
        with push_log_path.open("a") as log:
            log.write(f"{channel} {event} {payload}\n")

    sink = make_push_sink(lambda: push)
    new_messages = [
        make_message(n, value)
        for n, value in enumerate(
            ["null", "{'a': 1}", '"refused"', "[ NaN ]", b"\xff"], start=1
        )
    ]
    sent_df = replay.through(
        jobs.relay_status_stream,
        [make_message(0, "42")],
        new_messages,
        sink=sink,
        first_start=None,
    )
    assert sorted(collect_tuples(sent_df, "msg_offset", "payload")) == [
        (1, "null"),
        (4, "[ NaN ]"),
    ]
    assert sorted(push_log_path.read_text().splitlines()) == [
        f"pipeline-updates new-status {payload}" for payload in ("[ NaN ]", "null")
    ]
    assert sorted(
        collect_tuples(
            StatusRelay(Warehouse(spark, str(replay.target))).skipped.read(),
            "msg_offset",
        )
    ) == [(2,), (3,), (5,)]


def test_relay_filters_by_arrival_time_not_offset_and_persists_initial_start_time(
    replay,
):
    batch_sizes = []
    options = {"sink": lambda batch_df, _: batch_sizes.append(batch_df.count())}
    first_batch = [
        make_message(offset, "1", arrived_at=at(hour))
        for offset, hour in enumerate([1, 6, 2, 7])
    ]
    replay.through(jobs.relay_status_stream, first_batch, first_start=at(5), **options)
    sent_df = replay.through(
        jobs.relay_status_stream,
        [make_message(4, "1", arrived_at=at(8))],
        first_start=at(99),
        **options,
    )
    assert sorted(collect_tuples(sent_df, "msg_offset")) == [
        (1,),
        (3,),
        (4,),
    ] and batch_sizes == [2, 2, 1]


def test_backlog_processing_skips_completed_steps_after_restart(
    spark, replay, warehouse
):
    hours = [0, 1, 20, 50, 60]
    for chunk in (hours[3:], hours[:3]):
        replay.arrive(
            TOPIC_MESSAGES,
            make_arrow_table(
                MESSAGE_SCHEMA, [make_message(n, "x", arrived_at=at(n)) for n in chunk]
            ),
        )
    broker = FileBroker(Warehouse(spark, str(replay.source)))
    step_offsets = []

    class FailingDeduplicator(Deduplicator):
        max_step_rows = 2

        def write_step(self, step_df, step_id):
            super().write_step(step_df, step_id)
            step_offsets.append(
                sorted(offset for (offset,) in collect_tuples(step_df, "msg_offset"))
            )
            assert len(step_offsets) != 2, "stopped"

    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingDeduplicator(warehouse).catch_up(broker.subscribe())
    assert sorted(
        collect_tuples(
            FailingDeduplicator(warehouse).catch_up(broker.subscribe()), "msg_offset"
        )
    ) == [(0,), (50,)]
    assert step_offsets == [[0, 1], [20, 50], [20, 50], [60]]

    new_messages = [
        make_message(70, "y", arrived_at=at(59)),
        make_message(71, "z", arrived_at=at(61)),
    ]
    replay.arrive(TOPIC_MESSAGES, make_arrow_table(MESSAGE_SCHEMA, new_messages))
    assert Deduplicator(warehouse).catch_up(broker.subscribe()).count() == 4
    assert collect_tuples(warehouse.read("deduplicated_messages_out_of_order")) == [
        (at(59), 0, 70)
    ]


def test_dropped_duplicate_refreshes_ttl_and_expired_state_is_evicted(
    spark, replay, warehouse
):
    consumer = Deduplicator(warehouse)
    consumer.seen.compact_every = 1
    arrival_times = [at(0), at(24), at(48), at(72) + timedelta(microseconds=1)]
    duplicates = [
        make_message(n, "same", arrived_at=time, key=bytes([n]))
        for n, time in enumerate(arrival_times)
    ]
    for chunk in (
        [*duplicates[:2], make_message(9, "once"), make_message(10, None)],
        duplicates[2:],
    ):
        replay.arrive(TOPIC_MESSAGES, make_arrow_table(MESSAGE_SCHEMA, chunk))
        deduplicated_df = consumer.catch_up(
            FileBroker(Warehouse(spark, str(replay.source))).subscribe()
        )
    assert_same_rows(
        collect_tuples(deduplicated_df, "msg_key", "msg_value"),
        [(b"\x00", b"same"), (b"\x03", b"same"), (b"a", b"once")],
    )
    assert consumer.seen.read().count() == 1


def test_stale_lifecycle_events_are_ignored(replay):
    states = [
        (5, "active"),
        (4, "PAUSED"),
        (5, "PAUSED"),
        (6, " paused"),
        (5, "ACTIVE"),
        (6, "PAUSED"),
        (7, "ACTIVE"),
    ]
    messages = [
        make_lifecycle_message(n, "a", at(hour), status)
        for n, (hour, status) in enumerate(states)
    ]
    changes_df = replay.through(
        jobs.stream_lifecycle_changes, messages[:4], messages[4:]
    )
    expected = [
        (1, None, "ACTIVE", 0),
        (2, "ACTIVE", "PAUSED", 2),
        (3, "PAUSED", "ACTIVE", 6),
    ]
    assert_same_rows(
        collect_tuples(
            changes_df, "change_no", "from_status", "to_status", "msg_offset"
        ),
        expected,
    )


def test_negative_spend_does_not_retract_or_duplicate_budget_alert(replay):
    def make_spend_message(offset: int, amount: int) -> dict:
        record = {"spend": amount, "currency": "USD"}
        return make_message(
            offset,
            {
                "ad_id": "a",
                "source_platform": "x",
                "timestamp": "2024-01-01 10:00",
                "full_record": record,
            },
        )

    chunks = [
        [make_spend_message(0, 6)],
        [make_spend_message(1, 4), make_spend_message(2, -8)],
        [make_spend_message(3, 20)],
    ]
    alerts_df = replay.through(jobs.stream_budget_alerts, *chunks, budget=Decimal(10))
    assert collect_tuples(alerts_df, "spend_so_far", "events_so_far") == [(10, 2)]


def test_late_event_merges_two_sessions(replay):
    events = [
        make_lifecycle_message(n, "a", at(hour), "ACTIVE", impressions=1)
        for n, hour in enumerate([0, 6, 9.01, 3])
    ]
    sessions_df = replay.through(jobs.stream_delivery_sessions, events[:3], events[3:])
    assert_same_rows(
        collect_tuples(sessions_df),
        [("a", at(0), at(6), 3, 3, 0), ("a", at(9.01), at(9.01), 1, 1, 0)],
    )


def test_heavy_hitters_are_estimated_within_error_bound_using_bounded_state(
    spark, replay
):
    rare_keys = [str(n).encode() for n in range(6000)]
    keys = [
        *rare_keys[:3000],
        *[b"even"] * 50,
        *[b"light"] * 45,
        *[b"\xff"] * 2900,
        *[b"even"] * 50,
        *rare_keys[3000:],
        None,
    ]
    messages = [make_message(n, None, key=key) for n, key in enumerate(keys)]
    heavy_hitters_df = replay.through(
        jobs.approx_heavy_keys, messages[:3100], messages[3100:7000], messages[7000:]
    )
    exact_counts = dict(
        collect_tuples(
            run_sql("exact_key_counts", replay.source), "key_hex", "messages"
        )
    )
    rows = collect_tuples(
        heavy_hitters_df, "key_hex", "keyed_messages", "estimated_messages"
    )
    assert {key for key, _, _ in rows} == {b"even".hex(), "ff"}
    assert all(
        total == len(keys) - 1 and abs(estimate - exact_counts[key]) <= 0.0025 * total
        for key, total, estimate in rows
    )
    summaries_df = spark.read.parquet(
        Warehouse(spark, str(replay.target)).path("heavy_keys")
    )
    assert max(Counter(collect_tuples(summaries_df, "batch_id")).values()) <= 800
