"""Test ingestion and auditing of uploaded files. Malformed files and unsafe names are synthetic."""

import random
from pathlib import Path

import pytest

from adloom import FeedSpec
from adloom.operators.migrations import add_column
from adloom.plans import ingestion, loads, unify
from adloom.quality import jobs as quality
from adloom.quality.verdicts import report_passes
from adloom.schemas import CSV_FILES, FX_QUOTES, UPLOAD_SCHEMA
from adloom.sources.uploads import PART_BYTES_KEY, parse_uploads, read_folder
from adloom.sources.warehouse import MissingTableError
from adloom.streaming.jobs import stream_ingest_files
from adloom.streaming.loads import FileIngestion
from tests.support import (
    QUOTE_SCHEMA,
    START,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    write_table,
)


def write_uploads_table(folder: Path, contents: dict[str, str | None]) -> str:
    return write_table(
        folder,
        CSV_FILES,
        UPLOAD_SCHEMA,
        [(path, START, content) for path, content in contents.items()],
    )


def test_ingestion_report_row_counts_match_stored_tables(spark, small_dir, warehouse):
    report_df = ingestion.ingest_csv_folder(spark, small_dir, warehouse.root)
    assert_matches_sql(report_df, "file_outcomes", small_dir)
    for table_name, row_count in collect_tuples(
        report_df.filter("loaded").groupBy("table_name").sum("row_count")
    ):
        assert warehouse.area("raw").read(table_name).count() == row_count


def test_streaming_writes_are_grouped_by_schema_and_idempotent(spark, warehouse):
    def make_batch(batch_id: int, num_tables: int):
        contents = {
            f"{batch_id}/t{table_index}.csv": f"id,a\n{batch_id},{table_index}"
            for table_index in range(num_tables)
        }
        contents[f"{batch_id}/bare.csv"] = "id,a"
        return make_df(
            spark,
            UPLOAD_SCHEMA,
            [(path, START, content) for path, content in contents.items()],
        )

    def write_and_count_jobs(batch_id: int, num_tables: int) -> int:
        job_group = f"{warehouse.root} {batch_id}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            FileIngestion(warehouse).write_batch(
                make_batch(batch_id, num_tables), batch_id
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    small_batch_jobs = write_and_count_jobs(0, 2)
    large_batch_jobs = write_and_count_jobs(1, 20)
    assert 0 < large_batch_jobs <= small_batch_jobs + 2
    restarted_consumer = FileIngestion(warehouse)
    restarted_consumer.write_batch(make_batch(1, 20), 1)
    assert_same_rows(
        collect_tuples(restarted_consumer.table("t1")), [("0", "1"), ("1", "1")]
    )
    assert collect_tuples(warehouse.area("raw").read("t19")) == [("1", "19")]
    assert restarted_consumer.table("bare").isEmpty() and warehouse.area("raw").read(
        "bare"
    ).columns == ["id", "a"]


def test_files_are_unioned_by_column_name_and_malformed_files_are_skipped(
    spark, tmp_path, warehouse
):
    malformed_files = {
        "3/t.csv": None,
        "4/t.csv": "\n",
        "5/t.csv": "x,x\n",
        "6/t.csv": 'y\n"open',
        "7/t.csv": "z\n1\n1,2",
    }
    source = write_uploads_table(
        tmp_path,
        {
            "1/t.csv": "id,a\n007,NA\n008",
            "2/T.csv": "b,id\r\nx,009\r\n",
            "8/t.CSV": "id\n1",
            **malformed_files,
        },
    )
    for _ in range(2):
        report_rows = collect_tuples(
            ingestion.ingest_csv_folder(spark, source, warehouse.root),
            "file_path",
            "row_count",
            "error",
        )
        raw_df = warehouse.area("raw").read("t")
        assert sorted(raw_df.columns) == ["a", "b", "id"]
        assert_same_rows(
            collect_tuples(raw_df, "id", "a", "b"),
            [("007", None, None), ("008", None, None), ("009", None, "x")],
        )
    assert {path: count for path, count, _ in report_rows} == {
        "1/t.csv": 2,
        "2/T.csv": 1,
        **dict.fromkeys(malformed_files),
    }
    assert len({error for _, _, error in report_rows if error}) == len(malformed_files)


def test_unsafe_file_and_column_names_load_without_path_traversal(
    spark, tmp_path, warehouse
):
    unsafe_names = ["..", "", "_hidden", "a b:*", "é" * 200]
    source = write_uploads_table(
        tmp_path,
        {
            "x/t.csv": "Id,id,,a.`b\n1,2,3,4",
            **{f"x/{name}.csv": "id\n1" for name in unsafe_names},
        },
    )
    assert (
        ingestion.ingest_csv_folder(spark, source, warehouse.root)
        .filter("loaded")
        .count()
        == 6
    )
    assert len(list(Path(warehouse.root, "raw").iterdir())) == 6
    row = warehouse.area("raw").read("t").first()
    assert (
        tuple(row) == ("1", "2", "3", "4") and row["id"] == "2" and row["a.`b"] == "4"
    )


def test_tables_with_same_schema_are_written_together_and_overwritten(
    spark, tmp_path, warehouse
):
    for contents in (
        {"a": "n\n1", "b": "n\n2", "c": "n"},
        {"a": "m\n3\n4", "b": "m", "c": "m\n5"},
    ):
        source = write_uploads_table(
            tmp_path / contents["a"][0],
            {f"x/{name}.csv": text for name, text in contents.items()},
        )
        ingestion.ingest_csv_folder(spark, source, warehouse.root)
        for name, text in contents.items():
            raw_df = warehouse.area("raw").read(name)
            assert [
                *raw_df.columns,
                *sorted(value for (value,) in collect_tuples(raw_df)),
            ] == text.split()


def test_ingestion_writes_nothing_without_csv_files(spark, tmp_path, warehouse):
    assert (
        ingestion.ingest_csv_folder(
            spark, write_uploads_table(tmp_path, {"x/notes.txt": "a"}), warehouse.root
        ).collect()
        == []
    )
    assert not Path(warehouse.root).exists()


def test_elt_loads_csv_directory_into_star_schema(spark, tmp_path, warehouse):
    upload_dir = tmp_path / "input" / "uploads" / "monday"
    upload_dir.mkdir(parents=True)
    source = write_table(tmp_path / "input", FX_QUOTES, QUOTE_SCHEMA, [])
    (upload_dir / "raw_meta_ads_hourly.csv").write_text(
        "meta_ad_id,hour_start_local,pipeline_status,clicks_all\n01,2024-01-07 08:00,pub,2.5"
    )
    (upload_dir / "raw_tiktok_ads_hourly.csv").write_text("ad_id\n")
    with pytest.raises(MissingTableError, match="raw_youtube_ads_hourly"):
        loads.run_elt(spark, source, warehouse.root)

    (upload_dir / "raw_youtube_ads_hourly.csv").write_text("ad_id\n")
    view_df = loads.run_elt(spark, source, warehouse.root)
    assert collect_tuples(
        view_df, "ad_id", "pipeline_status", "clicks", "day_of_week"
    ) == [("01", "PUBLISHED", 2, 0)]

    (upload_dir / "raw_meta_ads_hourly.csv").write_text("meta_ad_id\n")
    assert loads.run_elt(spark, source, warehouse.root).isEmpty()


@pytest.fixture
def tiny_parts(spark):
    """Set the split threshold and binary file size limit to 40 bytes, so reading a larger file unsplit fails."""
    config_keys = (PART_BYTES_KEY, "spark.sql.sources.binaryFile.maxLength")
    for key in config_keys:
        spark.conf.set(key, "40")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def write_upload_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        path = folder / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def test_split_and_unsplit_files_parse_identically(spark, tmp_path, tiny_parts):
    rng = random.Random(0)
    fields = [
        "a",
        "é",
        "NA",
        "",
        'in"side',
        '"x,\ny"',
        '"""\n"""',
        '"\n\n' + "long\n" * 12 + '"',
        "w" * 90,
    ]

    def make_random_record() -> str:
        return ",".join(rng.choices(fields, k=rng.randint(0, 3))) + rng.choice(
            ["\n", "\r\n"]
        )

    headers = ["a,b,c\n", '\ufeff"a\n1",b,c\r\n', "\n" * 50 + "a,b,c\n"]
    suffixes = ["", "z", "z", '"open\n', "1,2,3,4"]
    contents = {
        f"{file_index}.csv": rng.choice(headers)
        + "".join(make_random_record() for _ in range(file_index % 7))
        + rng.choice(suffixes)
        for file_index in range(24)
    }

    def parse_and_reassemble(files_df) -> dict:
        parsed_files = {}
        columns = (
            "file_name",
            "error",
            "header",
            "file_records",
            "records_before",
            "records",
        )
        for name, error, header, record_count, record_offset, records in collect_tuples(
            parse_uploads(files_df).orderBy("part"), *columns
        ):
            parsed_file = parsed_files.setdefault(
                name, error or (header, record_count, [])
            )
            if not error:
                assert (header, record_count, record_offset) == (
                    *parsed_file[:2],
                    len(parsed_file[2]),
                )
                parsed_file[2].extend(records)
        return parsed_files

    split_df = read_folder(spark, write_upload_files(tmp_path, contents))
    assert split_df.count() > 2 * len(contents)
    unsplit_df = make_df(
        spark,
        UPLOAD_SCHEMA,
        [(f"x/{name}", START, text) for name, text in contents.items()],
    )
    assert parse_and_reassemble(split_df) == parse_and_reassemble(unsplit_df)


def test_large_empty_and_unreadable_files_are_each_reported_once(
    spark, tmp_path, warehouse, tiny_parts
):
    large_csv = "n\n" + "".join(f"{number}\n" for number in range(60))
    contents = {
        "a b%/large.csv": large_csv,
        "a b%/empty.csv": "",
        "latin.csv": b"a\n\xe9",
        "big.bin": large_csv,
    }
    source = write_upload_files(
        tmp_path / "input", contents | {"late.csv": large_csv.encode() + b"\xe9"}
    )
    report_df = ingestion.ingest_csv_folder(spark, source, warehouse.root)
    unreadable_rows = [
        (name, None, "the file could not be read") for name in ("latin", "late")
    ]
    expected = [
        ("large", 60, None),
        ("empty", None, "the file has no header"),
        *unreadable_rows,
    ]
    assert_same_rows(
        collect_tuples(report_df, "table_name", "row_count", "error"), expected
    )
    assert_same_rows(
        collect_tuples(warehouse.area("raw").read("large")),
        [(str(number),) for number in range(60)],
    )

    for new_files in ({}, {"later/large.csv": large_csv}):
        state_df = stream_ingest_files(
            spark,
            write_upload_files(tmp_path / "input", new_files),
            str(tmp_path / "streamed"),
        )
    expected = [
        ("large", 2, 0, 120),
        *((name, 0, 1, 0) for name in ("empty", "latin", "late")),
    ]
    assert_same_rows(
        collect_tuples(
            state_df, "table_name", "files_loaded", "files_broken", "row_count"
        ),
        expected,
    )


def test_audits_and_previews_treat_split_file_as_single_file(
    spark, tmp_path, tiny_parts
):
    content = "n,device_type\n" + "1,TV\n" * 12 + "2.5,tv\n,pad\n"
    source = write_upload_files(tmp_path, {"a/clean_meta_ads_hourly.csv": content})
    assert collect_tuples(
        ingestion.csv_infer_types(spark, source).filter("position = 1")
    )[0][2:] == ("n", "double", 13, 1)
    report_df = quality.verify_clean_feeds(spark, source).filter("outcome <> 'absent'")
    assert collect_tuples(report_df, "outcome", "bad_rows", "bad_kinds") == [
        ("bad_values", 13, 2)
    ]
    assert collect_tuples(
        quality.overlapping_file_groups(spark, source), "group_files", "shared_records"
    ) == [(1, 0)]
    preview_df = ingestion.preview_uploads(spark, source, records=13).filter(
        "position = 1"
    )
    assert sorted(collect_tuples(preview_df, "record_no", "value")) == list(
        enumerate(["1"] * 12 + ["2.5"], start=1)
    )


def test_preview_returns_first_records_and_flags_malformed_files(spark, tmp_path):
    contents = {
        "x/a.csv": 'k,v\n\n1,"x,y"\nNA\n3,3',
        "x/b.csv": "k",
        "x/c.csv": "k\n1\n2\n3,4",
        "x/d.txt": "k",
    }
    file_a_cells = [
        (1, 1, "k", "1"),
        (1, 2, "v", "x,y"),
        (2, 1, "k", None),
        (2, 2, "v", None),
    ]
    other_file_rows = [
        ("x/b.csv", 0, 1, "k", None, False),
        ("x/c.csv", 0, 0, None, None, True),
    ]
    preview_df = ingestion.preview_uploads(
        spark, write_uploads_table(tmp_path, contents), records=2
    )
    assert_same_rows(
        collect_tuples(preview_df),
        [*(("x/a.csv", *cell, False) for cell in file_a_cells), *other_file_rows],
    )


def test_typed_ingestion_infers_schema_and_keeps_ids_as_strings(
    spark, tmp_path, warehouse
):
    contents = {
        "1/t.csv": "ad_id,n,x,flag,none,mixed\n007, +1,1,TRUE,NA,1\n08,-3,2,false,,2",
        "2/t.csv": "ad_id,n,x,flag,none,mixed\n9,,2.5e0,true,, true",
        "3/t.csv": "n\nbroken,file",
        "4/u.csv": "only_header",
    }
    expected = [
        ("t", "ad_id", "string", 3, 3, 1.0, 3.0, 6.0),
        ("t", "n", "bigint", 3, 2, -3.0, 1.0, -2.0),
        ("t", "x", "double", 3, 3, 1.0, 2.5, 5.5),
        ("t", "flag", "boolean", 3, 3, 0.0, 1.0, 2.0),
        ("t", "none", "double", 3, 0, None, None, None),
        ("t", "mixed", "string", 3, 3, 1.0, 5.0, 7.0),
    ]
    column_stats_df = ingestion.ingest_typed_tables(
        spark, write_uploads_table(tmp_path, contents), warehouse.root
    )
    assert_same_rows(
        collect_tuples(column_stats_df),
        [*expected, ("u", "only_header", "double", 0, 0, None, None, None)],
    )
    assert warehouse.area("raw").read("t").dtypes == [row[1:3] for row in expected]


def test_column_added_by_later_streamed_file_propagates_to_standardization(
    spark, tmp_path, warehouse
):
    header = "meta_ad_id,hour_start_local"
    for file_index, content in enumerate(
        [f"{header}\na,2024-01-01 00:00", f"{header},clicks_all\nb,2024-01-01 00:00,7"]
    ):
        source = write_upload_files(
            tmp_path / "input", {f"{file_index}/raw_meta_ads_hourly.csv": content}
        )
        stream_ingest_files(spark, source, warehouse.root)
    raw_dir = write_table(Path(warehouse.root, "raw"), FX_QUOTES, QUOTE_SCHEMA, [])
    assert warehouse.area("raw").read("raw_meta_ads_hourly").columns == [
        *header.split(","),
        "clicks_all",
    ]
    assert dict(
        collect_tuples(unify.standardize_feeds(spark, raw_dir), "ad_id", "clicks")
    ) == {"a": 0, "b": 7}


def test_streaming_ingestion_discovers_new_files_in_directory(
    spark, tmp_path, warehouse
):
    for file_count, day in enumerate(("monday", "tuesday"), start=1):
        upload_dir = tmp_path / "input" / "uploads" / day
        upload_dir.mkdir(parents=True)
        (upload_dir / "t.csv").write_text("a\n1\n2")
        state_df = stream_ingest_files(spark, str(tmp_path / "input"), warehouse.root)
        assert collect_tuples(state_df, "table_name", "files_loaded", "row_count") == [
            ("t", file_count, 2 * file_count)
        ]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    header = "none,whole,huge,flag,padded_flag,text"
    content = (
        f'{header}\nNA, 007,{2**63},TRUE, true,1\n,-1,1e3,false,true,"1,204.50"\nnull'
    )
    inferred_types = collect_tuples(
        ingestion.csv_infer_types(
            spark, write_uploads_table(tmp_path, {"x/t.csv": content})
        ).orderBy("position")
    )
    assert [row[3] for row in inferred_types] == [
        "empty",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert [row[4:] for row in inferred_types[:2]] == [(0, 3), (2, 1)]


def test_feed_is_conformed_using_custom_spec(spark, tmp_path):
    spec = FeedSpec(
        "billboard",
        ad="site",
        time="shown",
        zone="tz",
        lifecycle="state",
        impressions="passers-by",
    )
    source = write_uploads_table(
        tmp_path,
        {
            "x/raw_billboard_ads_hourly.csv": "tz,shown,passers-by\nasia/tokyo,2024/01/01 09:00,7.9"
        },
    )
    expected_row = (
        "UNKNOWN",
        "billboard",
        at(0),
        7,
        0,
        0,
        None,
        None,
        None,
        0,
        "unknown",
    )
    assert collect_tuples(ingestion.conform_custom_feed(spark, source, spec)) == [
        expected_row
    ]


def test_add_column_backfills_only_existing_rows_and_is_idempotent(spark, tmp_path):
    make_df(spark, "ad_id string", [("old",)]).write.saveAsTable(
        "migrated", path=str(tmp_path / "migrated")
    )
    assert add_column(spark, "migrated", "video_views", "bigint", "0")
    make_df(
        spark, "ad_id string, video_views bigint", [("new", None)]
    ).write.saveAsTable("migrated", mode="append")
    assert not add_column(spark, "migrated", "video_views", "bigint", "0")
    assert dict(collect_tuples(spark.table("migrated"))) == {"old": 0, "new": None}


def test_clean_feed_validation_fails_unless_every_file_passes(spark, tmp_path):
    valid_files = {
        f"a/clean_{platform}_ads_hourly.csv": "device_type\ntv"
        for platform in ("meta", "tiktok", "youtube")
    }
    assert report_passes(
        "verify_clean_feeds",
        quality.verify_clean_feeds(
            spark, write_uploads_table(tmp_path / "good", valid_files)
        ),
    )
    invalid_files = {
        "b/clean_meta_ads_hourly.csv": "n,device_type\n1,TV\n2,TV\n3,NA\n4\n5,tv",
        "b/clean_tiktok_ads_hourly.csv": "n\n1",
    }
    report_df = quality.verify_clean_feeds(
        spark,
        write_uploads_table(
            tmp_path / "bad",
            invalid_files | {"b/Clean_youtube_ads_hourly.csv": "device_type"},
        ),
    )
    assert not report_passes("verify_clean_feeds", report_df)
    expected = [("bad_values", 4, 2), ("no_column", None, None), ("absent", None, None)]
    assert_same_rows(
        collect_tuples(report_df, "outcome", "bad_rows", "bad_kinds"), expected
    )


def test_overlapping_files_are_grouped_transitively_regardless_of_schema(
    spark, tmp_path
):
    contents = {
        "3/t.csv": "a,b\n1,x\n1,x\n,",
        "2/t.csv": 'b,c,a\r\n"x",NA,1\r\ny,,2',
        "1/t.csv": "a,b\n2,y",
        "4/t.csv": "a,b\nNA,\nx,1",
        "5/u.csv": "a,b\n1,x",
    }
    expected = [
        ("1/t.csv", "1/t.csv", 3, 1),
        ("2/t.csv", "1/t.csv", 3, 2),
        ("3/t.csv", "1/t.csv", 3, 1),
    ]
    expected += [(path, path, 1, 0) for path in ("4/t.csv", "5/u.csv")]
    assert_same_rows(
        collect_tuples(
            quality.overlapping_file_groups(
                spark, write_uploads_table(tmp_path, contents)
            )
        ),
        expected,
    )
