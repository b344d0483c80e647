"""Test column expressions against plain Python reference results. All malformed inputs are synthetic."""

import csv
import io
import json
import random
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from adloom.functions import labels, numbers, payloads, text, times
from adloom.functions.csv_text import MISSING_VALUES
from adloom.operators.events import with_payload
from adloom.schemas import UPLOAD_SCHEMA
from adloom.sources.uploads import parse_uploads
from tests.support import START, make_df, collect_tuples


def assert_column_function(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(collect_tuples(df.select("given", column_fn(F.col("given"))))) == expected
    )


def test_trim_removes_exactly_unicode_whitespace(spark):
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    expected = {
        padded: "a b"
        for space in spaces
        for padded in (f"{space}a b", f"a b{space}{space}")
    }
    assert_column_function(
        spark,
        text.trim,
        expected
        | {"": "", " \t": "", None: None, "é~": "é~", "\u200ba\x1f": "\u200ba\x1f"},
    )


def test_statuses_and_devices_are_normalized(spark):
    statuses = {
        " val ": "VALIDATED",
        "pub\xa0": "PUBLISHED",
        "recv": "RECEIVED",
        " quar": "QUARANTINED",
        "odd": "ODD",
        None: None,
    }
    assert_column_function(spark, labels.normalize_status, statuses)
    devices = {
        "PH0NE": "mobile",
        "deskotp\t": "desktop",
        "tv": "tv",
        "móbile": "unknown",
        None: "unknown",
    }
    assert_column_function(spark, labels.normalize_device, devices)


def test_valid_timestamps_parse_to_utc_and_invalid_to_null(spark):
    valid = {
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "\t2024/02/29T08:00:01\u3000": datetime(2024, 2, 29, 8, 0, 1),
        "2024-01-01T06:00Z": datetime(2024, 1, 1, 6),
        "2024-01-01 08:00:00+08:00 ": datetime(2024, 1, 1),
        "2024-01-01 08:00-00:30": datetime(2024, 1, 1, 8, 30),
        " " * 15 + "2024-01-01 08:00": datetime(2024, 1, 1, 8),
    }
    invalid = [
        None,
        "",
        "pending",
        "2024-01-01",
        "2023-02-29 00:00",
        "0000-01-01 00:00",
        "2024-01/01 00:00",
        "2024-1-1 00:00",
        "2024-01-01 24:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00+0800",
        "2024-01-01 00:00 UTC",
    ]
    assert_column_function(spark, times.utc_time, valid | dict.fromkeys(invalid))


def test_timestamp_truncation_and_formatting_ignore_session_timezone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    fractional_ts = datetime(1969, 12, 31, 23, 59, 59, 999900)
    hours = {
        dst_gap_ts: datetime(2024, 3, 10, 2),
        fractional_ts: datetime(1969, 12, 31, 23),
    }
    assert_column_function(spark, times.floor_hour, hours, "timestamp_ntz")
    assert_column_function(
        spark, times.iso_text, {ts: ts.isoformat() for ts in hours}, "timestamp_ntz"
    )
    millis = {ts: ts.isoformat(timespec="milliseconds") + "Z" for ts in hours}
    assert_column_function(spark, times.iso_millis_text, millis, "timestamp_ntz")


def test_numbers_are_parsed_strictly(spark):
    valid = {
        " 12.7\xa0": Decimal("12.7"),
        "+.5": Decimal("0.5"),
        "-1E3": -1000,
        "2e-9999999": 0,
        "1e400": None,
    }
    assert_column_function(
        spark,
        numbers.parse_number,
        valid
        | dict.fromkeys(["1,204.50", "--", "1e", "٣", "Infinity", "1d", "", None]),
    )
    assert_column_function(
        spark,
        numbers.parse_integer,
        {"-007": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "3.0": None},
    )


def test_counts_are_truncated_or_rounded_half_to_even(spark):
    assert_column_function(
        spark,
        lambda col: numbers.cut_count(numbers.parse_number(col)),
        {"12.7": 12, "-12.7": -12, "1e19": None},
    )
    assert_column_function(
        spark,
        lambda col: numbers.round_count(numbers.parse_number(col)),
        {"12.5": 12, "13.5": 14, "-0.7": -1},
    )


def test_micros_to_money_returns_null_on_overflow(spark):
    assert_column_function(
        spark,
        numbers.micros_to_money,
        {1234567: Decimal("1.234567"), -1: Decimal("-0.000001"), 10**18: None},
        "bigint",
    )


def test_divide_money_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-(10**12), 10**12)).scaleb(-6),
            Decimal(rng.randint(10**4, 10**13)).scaleb(-8),
        )
        for _ in range(2000)
    ]
    pairs += [
        (Decimal("-0.000001"), Decimal(2)),
        (Decimal(4000), Decimal("8000000000.00000001")),
    ]
    df = make_df(spark, "amount decimal(18,6), rate decimal(18,8)", pairs)
    with localcontext(prec=60):
        for amount, rate, result in collect_tuples(
            df.withColumn("usd", numbers.divide_money(df.amount, df.rate))
        ):
            assert result == (amount / rate).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )


def is_json(value: bytes | None) -> bool:
    def reject_infinity(constant: str) -> None:
        if constant != "NaN":
            raise ValueError(constant)

    try:
        json.loads((value or b"").decode(), parse_constant=reject_infinity)
    except ValueError:
        return False
    return True


def test_payload_must_be_exactly_one_json_value(spark):
    rng = random.Random(2)
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"NaN"',
        '"\\""',
        "NaN",
        "-",
        "1",
        "null",
        " ",
        "'a'",
        '{"a":NaN}',
    ]
    samples = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(4000)]
    samples += [
        '{"a":1,"a":2}',
        '{"a":1} x',
        '{"a":1},0]',
        '{"a":Infinity}',
        "\ufeff{}",
        '{"a":01}',
        '["' + "\\\\" * 50000 + '",NaN]',
    ]
    values = {sample.encode() for sample in samples} | {
        None,
        b'{"a":"\xff"}',
        b'"\xed\xa0\x80"',
    }
    parsed_df = with_payload(
        make_df(spark, "msg_value binary", [(value,) for value in values])
    )
    assert dict(collect_tuples(parsed_df, "msg_value", "is_json")) == {
        value: is_json(value) for value in values
    }


def test_valid_messages_beyond_default_parser_limits_are_accepted(spark):
    def make_nested_array(depth: int) -> str:
        return "[" * depth + "]" * depth

    long_key = '"' + "k" * 50_001
    valid = [
        f'"v":"{"x" * 21_000_000}"',
        f'{long_key}":1',
        f'"v":{"9" * 1001}',
        f'"v":1.{"7" * 1001}',
    ]
    valid += [
        f'"v":{make_nested_array(1001)}',
        f'"v":{make_nested_array(payloads.MAX_NESTING - 1)}',
    ]
    invalid = [
        f'{long_key}\\q":1',
        f"{long_key}\":'a'",
        f'{long_key}":Infinity',
        f'"v":{make_nested_array(1001)}]',
    ]
    invalid += [f'{long_key}":1}} trailing {{', f'"v":{make_nested_array(100_000)}']
    values = [
        (index, f'{{{field}, "ad_id": "a"}}'.encode())
        for index, field in enumerate(valid + invalid)
    ]
    fields_df = with_payload(make_df(spark, "n int, msg_value binary", values)).select(
        "n",
        F.when(F.col("is_json"), payloads.text_field("payload", "ad_id")),
        F.length(payloads.text_field("payload", "v")),
        payloads.number_field("payload", "v", "bigint"),
    )
    rows = [row[1:] for row in sorted(collect_tuples(fields_df))]
    assert [row[0] for row in rows] == ["a"] * len(valid) + [None] * len(invalid)
    assert rows[:4] == [
        ("a", 21_000_000, None),
        ("a", None, None),
        ("a", None, None),
        ("a", None, 1),
    ]


def test_payload_fields_preserve_json_types(spark):
    # Raw JSON value -> (text, count, lenient count, is object).
    expected = {
        '"7"': ("7", None, 7, False),
        '" -12 "': (" -12 ", None, -12, False),
        '"3.9"': ("3.9", None, 0, False),
        '"a NaN"': ("a NaN", None, 0, False),
        "-3.9": (None, -3, -3, False),
        "1.5e2": (None, 150, 150, False),
        "true": (None, None, 1, False),
        "NaN": (None, None, 0, False),
        "[1]": (None, None, 0, False),
        '{"v":1}': (None, None, 0, True),
    }
    df = make_df(
        spark,
        "given string, msg_value binary",
        [(value, f'{{"v": {value}}}'.encode()) for value in expected],
    )
    fields_df = with_payload(df).select(
        "given",
        payloads.text_field("payload", "v"),
        payloads.number_field("payload", "v", "bigint"),
        payloads.lenient_count_field("payload", "v"),
        payloads.is_object_field("payload", "v"),
    )
    assert {row[0]: row[1:] for row in collect_tuples(fields_df)} == expected


def read_with_csv_module(content: str) -> tuple | None:
    """Parse CSV text into (header, records), or return None if it is malformed."""
    lines = io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")
    *rows, last_row = (row for row in csv.reader(lines) if row)
    if last_row != ["end"] or not rows or max(map(len, rows)) > len(set(rows[0])):
        return None
    return rows[0], [
        [None if value in MISSING_VALUES else value for value in row]
        for row in rows[1:]
    ]


def test_csv_parsing_matches_python_csv_module(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        "NA",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '""',
        '"x,\ny"',
        "\n",
        "\n",
        "\r\n",
    ]
    prefixes = ["", "a,b,c,d\n", '\ufeff"a",b,c\r\n', "\ufeff\n"]
    contents = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    contents.append('a\n"' + 'x""' * 40000 + '"')
    uploads_df = make_df(
        spark,
        UPLOAD_SCHEMA,
        [(f"{index}/t.csv", START, content) for index, content in enumerate(contents)],
    )
    parsed = collect_tuples(
        parse_uploads(uploads_df), "folder", "header", "records", "error"
    )
    assert len(parsed) == len(contents)
    for folder, header, records, error in parsed:
        content = contents[int(folder)]
        assert (None if error else (header, records)) == read_with_csv_module(
            content
        ), repr(content)
