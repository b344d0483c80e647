"""Split large CSV files into record-aligned byte ranges, using one task per block.

A newline inside a quoted field does not end a record, and a task cannot tell whether its block starts inside
quotes. Each block is therefore scanned for both cases. A sequential pass over the block summaries then
resolves each block's initial quote state and the offset of its first record.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTES = rb'(?<=[^,\n])"|"' + _TO_CLOSING_QUOTE
_TO_RECORD_END = rb'(?:[^"\n]++|' + _QUOTES + rb")*+(?:\n|\Z)"
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|' + _QUOTES + rb")*+")
_REST_OF_QUOTED_RECORD = re.compile(_TO_CLOSING_QUOTE + _TO_RECORD_END)
_HEADER = re.compile(rb"(?:\r?\n)*+" + _TO_RECORD_END)
_LOOK_AHEAD_BYTES = 1 << 16


def compute_record_ranges(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split files (``file_path``, ``size``) into byte ranges (``start``, ``stop``) with a zero-based ``part`` index.

    A file with an unterminated quoted field is flagged ``ends_in_quotes`` and gets a single empty range.
    """
    block_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))
    blocks_df = files_df.select(
        "file_path", "size", F.explode(block_offsets).alias("block")
    )
    schema = "file_path string, size bigint, block bigint, first_record array<bigint>, ends_in_quotes array<boolean>"
    summaries = _repartition_one_row_per_task(blocks_df).mapInArrow(
        partial(_summarize_blocks, block_bytes), schema
    )
    range_schema = "file_path string, part bigint, start bigint, stop bigint, ends_in_quotes boolean"
    return materialize(
        summaries.groupBy("file_path").applyInArrow(
            _resolve_record_ranges, range_schema
        )
    )


def with_bytes(ranges_df: DataFrame) -> DataFrame:
    """Add each range's content as a ``bytes`` column, prepending the file header to make it a standalone CSV."""
    output_df = ranges_df.withColumn("bytes", F.lit(None).cast("binary"))
    return _repartition_one_row_per_task(ranges_df).mapInArrow(
        _read_ranges, output_df.schema
    )


def with_modification_time(files_df: DataFrame) -> DataFrame:
    """Return each ``file_path`` with its modification time in a ``modified`` column."""

    def get_mtime(uri: str) -> datetime:
        filesystem, path = _resolve_filesystem(uri)
        return filesystem.get_file_info(path).mtime

    def add_mtime_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mtimes = [get_mtime(uri) for uri in batch["file_path"].to_pylist()]
            yield batch.append_column(
                "modified", pa.array(mtimes, pa.timestamp("us", "UTC"))
            )

    return materialize(
        files_df.select("file_path").mapInArrow(
            add_mtime_column, "file_path string, modified timestamp"
        )
    )


def _repartition_one_row_per_task(df: DataFrame) -> DataFrame:
    return df.repartition(max(1, df.count()))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[int, bytes]:
    """Read the complete lines that begin in ``[start, stop)`` and return their starting offset and bytes."""
    if start == 0:
        start = len(_BYTE_ORDER_MARK) * (
            file.read_at(len(_BYTE_ORDER_MARK), 0) == _BYTE_ORDER_MARK
        )
        chunks = [file.read_at(stop - start, start)]
    else:
        skipped, _, rest = file.read_at(stop - start + 1, start - 1).partition(b"\n")
        start, chunks = start + len(skipped), [rest]
    while chunks[-1] and not chunks[-1].endswith(b"\n") and stop < file.size():
        line, line_end, _ = file.read_at(_LOOK_AHEAD_BYTES, stop).partition(b"\n")
        chunks.append(line + line_end)
        stop += len(chunks[-1])
    return start, b"".join(chunks)


def _summarize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's first record offset (-1 if none) and final quote state, for unquoted and quoted starts."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open_input_file(block["file_path"]) as file:
            start, lines = _read_lines_in_range(
                file, block["block"], block["block"] + block_bytes
            )
        record_end_match = _REST_OF_QUOTED_RECORD.match(lines)
        offsets = (0, record_end_match and record_end_match.end())
        summary = {
            "first_record": [
                -1 if offset in (None, len(lines)) else start + offset
                for offset in offsets
            ],
            "ends_in_quotes": [
                offset is None or not _BALANCED_QUOTES.fullmatch(lines, offset)
                for offset in offsets
            ],
        }
        yield pa.RecordBatch.from_pylist([block | summary])


def _resolve_record_ranges(summaries: pa.Table) -> pa.Table:
    blocks, start_offsets, in_quotes = summaries.sort_by("block").to_pylist(), [], False
    for block in blocks:
        if block["first_record"][in_quotes] >= 0:
            start_offsets.append(block["first_record"][in_quotes])
        in_quotes = block["ends_in_quotes"][in_quotes]
    bounds = [0, 0] if in_quotes else [0, *start_offsets[1:], blocks[0]["size"]]
    ranges = [
        {
            "file_path": blocks[0]["file_path"],
            "part": part,
            "start": start,
            "stop": stop,
            "ends_in_quotes": in_quotes,
        }
        for part, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    ]
    return pa.Table.from_pylist(ranges)


def _find_header_end(file: pa.NativeFile) -> int:
    read_size = _LOOK_AHEAD_BYTES
    while True:
        start, lines = _read_lines_in_range(file, 0, read_size)
        header_match = _HEADER.match(lines)
        if header_match and header_match.end() < len(lines):
            return start + header_match.end()
        if read_size >= file.size():
            return file.size()
        read_size *= 2


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, byte_range in enumerate(
            batch.select(["file_path", "start", "stop"]).to_pylist()
        ):
            with _open_input_file(byte_range["file_path"]) as file:
                header_end = _find_header_end(file) if byte_range["stop"] else 0
                start = max(byte_range["start"], header_end)
                content = file.read_at(header_end, 0) + file.read_at(
                    max(byte_range["stop"] - start, 0), start
                )
            yield batch.slice(row_index, 1).append_column("bytes", pa.array([content]))
