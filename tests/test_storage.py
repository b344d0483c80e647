"""Tests for table storage, batch tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from adloom.runtime import run_concurrently, get_checkpoint_dir
from adloom.sources import batch_tables
from adloom.sources.batch_tables import (
    BatchTable,
    KeyedTable,
    SnapshotTable,
    build_pushdown_filter,
)
from adloom.sources.csv_tables import with_inferred_types
from adloom.sources.files import list_names, scratch_folder
from adloom.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_same_rows, make_df, collect_tuples


def test_uncommitted_write_is_treated_as_missing_table(warehouse):
    Path(warehouse.path("half"), "_temporary").mkdir(parents=True)
    assert warehouse.find("half") is None
    with pytest.raises(MissingTableError):
        warehouse.read("half")


def test_strings_round_trip_through_csv_export(spark, warehouse):
    values = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        " padded\t",
        "back\\",
        '\\"',
        "007",
        "日本",
        "#x",
        None,
    ]
    warehouse.export_csv(
        "names",
        make_df(
            spark, "name string, n int", [(value, 1) for value in [*values, "N/A"]]
        ),
    )
    assert_same_rows(
        collect_tuples(warehouse.read("names")),
        [(value, "1") for value in [*values, None]],
    )


def test_csv_column_types_are_inferred_from_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "id,n,x,flag,mixed,none\n007, 1,1e3,TRUE,1,\n008,NA,2,false,one,null\n"
    )
    typed_df = with_inferred_types(
        Warehouse(spark, str(tmp_path)).read("t"), keep_text=["id"]
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert collect_tuples(typed_df) == [
        ("007", 1, 1000.0, True, "1", None),
        ("008", None, 2.0, False, "one", None),
    ]


def test_incomplete_batch_is_ignored_and_overwritten_on_retry(spark, warehouse):
    table = BatchTable(warehouse, "log", "id bigint")
    table.write(spark.range(1), 0)
    table.write(spark.range(5, 9), 1)
    Path(table.folder(1), "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == [(0,)]
    table.write(spark.range(1, 2), 1)
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]
    assert collect_tuples(table.read(before=1)) == [(0,)]


def test_upserts_are_idempotent_across_retries_and_compaction(spark, warehouse):
    schema = "key string, newest int, seen bigint"
    table = KeyedTable(
        warehouse, "keyed", schema, ["key"], {"seen": F.sum}, compact_every=2
    )
    batches = [
        [("a", 1, 1), (None, 1, 1)],
        [("a", 2, 1), ("b", 2, 1)],
        [("a", None, 1), (None, 3, 1)],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(make_df(spark, schema, batches[batch_id]), batch_id)
    assert_same_rows(
        collect_tuples(table.read()), [("a", None, 3), ("b", 2, 1), (None, 3, 2)]
    )
    assert_same_rows(collect_tuples(table.read(before=1)), batches[0])
    assert table.superseded_folders() == [
        table.changes.folder(0),
        table.changes.folder(1),
    ]


def list_batch_folders(warehouse: Warehouse) -> set[str]:
    return {str(path) for path in Path(warehouse.root).rglob("batch_id=*")}


def test_batch_folder_count_stays_bounded_over_many_upserts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batch_tables, "GRACE_BATCHES", 2)
    table = KeyedTable(
        warehouse,
        "keyed",
        "key bigint, seen bigint",
        ["key"],
        {"seen": F.sum},
        compact_every=2,
    )
    folder_counts = []
    for batch_id in [*range(16), *range(15, 25)]:
        table.upsert(spark.sql(f"SELECT {batch_id % 5} AS key, 1 AS seen"), batch_id)
        folder_counts.append(len(list_batch_folders(warehouse)))
    assert max(folder_counts) <= 10 and max(folder_counts[-8:]) <= max(
        folder_counts[:-8]
    )
    assert_same_rows(collect_tuples(table.read()), [(key, 5) for key in range(5)])
    assert sum(seen for _, seen in collect_tuples(table.read(before=24))) == 24


def test_writer_removes_only_its_own_old_snapshots(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batch_tables, "GRACE_BATCHES", 1)
    SnapshotTable(warehouse, "counter", "id bigint").write(spark.range(1), 0)
    table = SnapshotTable(warehouse, "counter", "id bigint")
    for batch_id in range(1, 6):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert list_batch_folders(warehouse) == set(map(table.folder, (0, 4, 5)))
    assert table.superseded_folders() == [table.folder(0)]
    assert collect_tuples(table.read(before=5)) == [(4,)] and collect_tuples(
        warehouse.read("counter")
    ) == [(5,)]


def test_batch_key_pushdown_filter_prunes_state_scan(spark, warehouse):
    table = KeyedTable(
        warehouse, "keyed", "id bigint, note string", ["id"], sort_by="id"
    )
    for batch_id in range(4):
        table.upsert(
            spark.range(5000 * batch_id, 5000 * (batch_id + 1), numPartitions=1),
            batch_id,
        )
    for keys_df in (spark.range(5000, 5003), spark.range(5000, 7000)):
        filtered_df = table.changes.read().filter(build_pushdown_filter(keys_df, "id"))
        assert (
            len(filtered_df.collect())
            == table.read(where=build_pushdown_filter(keys_df, "id")).count()
            == keys_df.count()
        )
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 5000


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch_folder(spark) as folder:
        assert folder.startswith(get_checkpoint_dir(spark))
        Warehouse(spark, folder).replace("rows", spark.range(1))
    assert not list(list_names(spark, folder))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_remaining_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
