"""Read and parse uploaded files, represented as rows of ``file_path``, ``landed_at`` and ``content``.

Each row is parsed in the task that reads it, so parsing needs no shuffle and a malformed file does not
affect others. A large file in a folder is split into multiple rows: each is a ``part`` with the header and a
subset of the records, so the same parsing rules apply to files of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.functions.csv_text import (
    has_unclosed_quote,
    null_if_missing,
    split_fields,
    split_records,
)
from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.payloads import decode_utf8
from adloom.functions.times import instant_to_utc
from adloom.runtime import materialize, repartition_if_small
from adloom.schemas import CSV_FILES, UPLOAD_SCHEMA
from adloom.sources import csv_ranges
from adloom.sources.files import list_input_paths
from adloom.sources.literals import create_literal_df
from adloom.sources.warehouse import Warehouse

UPLOAD_FOLDER = "uploads"
# Files above this size are split into parts of about this size. A part is several times larger once parsed.
PART_BYTES_KEY = "spark.adloom.uploads.partBytes"
DEFAULT_PART_BYTES = 8 * 1024 * 1024
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNCLOSED_QUOTE_ERROR = "the file ends inside quotes"
# File metadata columns carried by each part, with their defaults for an unsplit file.
_WHOLE_FILE_DEFAULTS = {
    "part": "0L",
    "records_before": "0L",
    "file_records": "bigint(NULL)",
    "file_error": "string(NULL)",
}


def read_uploads(source: Warehouse) -> DataFrame:
    """Read the ``csv_files`` table of ``source``, falling back to the files in its ``uploads`` folder."""
    folder = get_upload_folder(source)
    return (
        repartition_if_small(source.read(CSV_FILES))
        if folder is None
        else read_folder(source.spark, folder)
    )


def stream_uploads(source: Warehouse, **options) -> DataFrame:
    """Streaming version of :func:`read_uploads`. For a folder source, apply :func:`split_large_files` to each batch."""
    folder = get_upload_folder(source)
    if folder is None:
        return repartition_if_small(
            source.stream(CSV_FILES, UPLOAD_SCHEMA, **options), source.read(CSV_FILES)
        )
    return _to_upload_rows(
        _read_binary_files(source.spark.readStream, folder, **options)
    )


def get_upload_folder(source: Warehouse) -> str | None:
    """Return the upload folder path, or None if uploads are stored in a table."""
    return None if source.exists(CSV_FILES) else source.area(UPLOAD_FOLDER).root


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a folder recursively. Non-UTF-8 content becomes null, which marks the file as unreadable."""
    return split_large_files(
        _to_upload_rows(_read_binary_files(spark.read, path)).unionByName(
            find_empty_files(spark, path)
        )
    )


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files recursively. Spark lists them, but none of its readers returns a row for them."""
    files_df = _read_binary_files(spark.read, path)
    paths_df = create_literal_df(
        spark, file_path=list_input_paths(files_df)
    ).selectExpr("string(file_path)")
    empty_files_df = csv_ranges.with_modification_time(
        paths_df.subtract(files_df.select("path"))
    )
    landed_at = instant_to_utc("modified").alias("landed_at")
    return empty_files_df.select(
        "file_path", landed_at, F.lit(0).alias("size"), F.lit("").alias("content")
    )


def split_large_files(files_df: DataFrame) -> DataFrame:
    """Split each large CSV file in a folder into parts that share a file-level error and record numbering."""
    is_large = (F.col("size") > _get_part_bytes(files_df)) & F.col(
        "file_path"
    ).endswith(".csv")
    small_df = files_df.filter(~is_large).drop("size")
    large_df = materialize(files_df.filter(is_large).drop("content"))
    if large_df.isEmpty():
        return small_df
    ranges_df = csv_ranges.compute_record_ranges(
        large_df, _get_part_bytes(files_df)
    ).join(large_df.drop("size"), "file_path")
    part_stats_df = _parse_content(_with_content(ranges_df), ranges_df.columns).select(
        *ranges_df.columns,
        F.array_size("records").alias("size"),
        F.when(F.col("ends_in_quotes"), _UNCLOSED_QUOTE_ERROR)
        .otherwise(F.col("error"))
        .alias("error"),
    )
    file_window = Window.partitionBy("file_path")
    file_stats = {
        "records_before": F.sum("size").over(file_window.orderBy("part"))
        - F.col("size"),
        "file_records": F.sum("size").over(file_window),
        "file_error": F.max("error").over(file_window),
    }
    unsplit_df = _with_whole_file_defaults(small_df)
    return unsplit_df.unionByName(
        _with_content(materialize(part_stats_df.withColumns(file_stats))).select(
            unsplit_df.columns
        )
    )


def has_parts(uploads_df: DataFrame) -> bool:
    """Return whether a file may span multiple rows."""
    return "part" in uploads_df.columns


def with_path_columns(uploads_df: DataFrame) -> DataFrame:
    """Add ``folder``, ``file_name`` and ``table_name``, which is null unless the name ends in ``.csv``."""
    file_name = F.substring_index("file_path", "/", -1)
    return uploads_df.withColumns(
        {
            "folder": F.left(
                "file_path", F.length("file_path") - F.length(file_name) - 1
            ),
            "file_name": file_name,
            "table_name": F.when(
                file_name.endswith(".csv"),
                F.lower(F.left(file_name, F.length(file_name) - len(".csv"))),
            ),
        }
    )


def parse_uploads(
    uploads_df: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Parse CSV uploads into ``header`` and ``records``, one row per ``part``, optionally filtered to ``tables``.

    ``records`` holds each record's values, with null for missing values. ``error`` and ``file_records`` are
    file-level columns: the reason the file cannot be loaded (null if valid) and its total record count.
    """
    table_name = F.col("table_name")
    files_df = with_path_columns(
        uploads_df if has_parts(uploads_df) else _with_whole_file_defaults(uploads_df)
    )
    csv_files_df = files_df.filter(
        table_name.isNotNull() if tables is None else table_name.isin(*tables)
    )
    file_stats = {
        "error": F.coalesce("file_error", "error"),
        "file_records": F.coalesce("file_records", F.array_size("records")),
    }
    passthrough_columns = (
        "file_path",
        "landed_at",
        "folder",
        "file_name",
        "table_name",
        *_WHOLE_FILE_DEFAULTS,
    )
    return (
        _parse_content(csv_files_df, passthrough_columns)
        .withColumns(file_stats)
        .drop("file_error")
    )


def filter_first_parts(parsed_df: DataFrame) -> DataFrame:
    """Keep the first part of each parsed file, giving one row per file."""
    return parsed_df.filter(F.col("part") == 0)


def filter_loadable(parsed_df: DataFrame) -> DataFrame:
    """Keep the files that parsed without errors."""
    return parsed_df.filter(F.isnull("error"))


def explode_records(
    parsed_df: DataFrame, columns: Mapping[str, Column | str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode loadable files into one row per record, resolving columns by exact header name.

    ``columns`` maps each output column to a header name, or to a file-level expression that
    evaluates to one. ``keep`` lists the file columns to repeat on each record and may include ``record_no``.
    """
    header_positions = F.array(
        *(F.array_position("header", F.lit(name)) for name in columns.values())
    )
    file_columns = ["records_before", *(name for name in keep if name != "record_no")]
    records_df = (
        filter_loadable(parsed_df)
        .select(*file_columns, "records", header_positions.alias("places"))
        .select(
            *file_columns, "places", F.posexplode("records").alias("index", "record")
        )
        .withColumn("record_no", F.col("records_before") + F.col("index") + 1)
    )
    value_exprs = (
        f"get(record, int(places[{index}]) - 1)" for index in range(len(columns))
    )
    return records_df.selectExpr(*keep, *value_exprs).toDF(*keep, *columns)


def _read_binary_files(reader, path: str, **options) -> DataFrame:
    return reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )


def _get_part_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(PART_BYTES_KEY, str(DEFAULT_PART_BYTES)))


def _to_upload_rows(files_df: DataFrame) -> DataFrame:
    """Convert binary files to upload rows with ``size``, reading content only for files that fit in one part."""
    path = F.col("path").alias("file_path")
    size = F.col("length").alias("size")
    metadata_columns = (
        path,
        instant_to_utc("modificationTime").alias("landed_at"),
        size,
    )
    is_small = F.col("length") <= _get_part_bytes(files_df)
    small_df = files_df.filter(is_small).select(
        *metadata_columns, decode_utf8(F.col("content")).alias("content")
    )
    return small_df.unionByName(
        files_df.filter(~is_small).select(*metadata_columns), allowMissingColumns=True
    )


def _with_whole_file_defaults(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.withColumns(
        {name: F.expr(value) for name, value in _WHOLE_FILE_DEFAULTS.items()}
    )


def _with_content(ranges_df: DataFrame) -> DataFrame:
    return csv_ranges.with_bytes(ranges_df).withColumn(
        "content", decode_utf8(F.col("bytes"))
    )


def _parse_content(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse each row's ``content`` into ``header``, ``records`` and ``error``, retaining ``passthrough_columns``."""
    lines, header = F.col("lines"), F.col("header")
    data_lines = F.slice(lines, 2, F.array_size(lines))
    parsed_struct = F.struct(
        split_fields(F.get(lines, 0)).alias("header"),
        F.transform(
            data_lines, lambda line: F.transform(split_fields(line), null_if_missing)
        ).alias("records"),
        has_unclosed_quote(F.try_element_at(lines, F.lit(-1))).alias("unclosed"),
        lines.isNull().alias("unreadable"),
    )
    max_field_count = F.array_max(F.transform("records", F.array_size))
    error = (
        F.when(F.col("unreadable"), "the file could not be read")
        .when(header.isNull(), "the file has no header")
        .when(F.col("unclosed"), _UNCLOSED_QUOTE_ERROR)
        .when(F.array_distinct(header) != header, "the header repeats a name")
        .when(
            max_field_count > F.array_size(header),
            "a record has more fields than the header",
        )
    )
    return (
        df.select(
            *passthrough_columns,
            with_pushdown_barrier(split_records("content")).alias("lines"),
        )
        .select(*passthrough_columns, F.inline(F.array(parsed_struct)))
        .select(*passthrough_columns, "header", "records", error.alias("error"))
    )
