"""Tests for column expressions. The malformed inputs are synthetic."""

import json
import sys
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stampbook.functions import dates, escaping, geo, keys, numbers, text
from stampbook.functions.identity import user_identity
from tests.tables import session_settings


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column `x` maps each key to its value."""

    def assert_cases(expression, cases: dict):
        table = pa.table({"x": list(cases)})
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        df = spark.createDataFrame(table, schema).repartition(1)
        assert dict(df.select("x", expression("x")).collect()) == cases

    return assert_cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_strip_matches_python_for_all_whitespace(check):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    pad_chars = [*whitespace, "\x00", "\x1b", "\u200b", "\ufeff", "\u180e", "😀"]
    values = [f"{char}a{char}b{char}{char}" for char in pad_chars] + [
        "",
        "".join(whitespace),
    ]
    check(text.strip, {value: value.strip() for value in values} | {None: None})


def test_strip_handles_long_inner_padding(check):
    inner = "a" + " " * 500_000 + "b"
    check(text.strip, {f" {inner}\t": inner})


def test_is_one_of_requires_full_match(check):
    cases = {" 0": True, "4\t": True, "04": False, "4.0": False, "": False, None: None}
    check(lambda code: text.is_one_of(code, ["0", "4"]), cases)
    check(lambda code: text.is_one_of(code, ["a.b"]), {"a.b": True, "axb": False})


def test_card_number_parsing(check, either_ansi_mode):
    valid = {
        "007": 7,
        "\u30007\n": 7,
        "9910000000000001": 9910000000000001,
        "9" * 18: 10**18 - 1,
    }
    malformed = [
        "",
        "12x",
        "+7",
        "-7",
        "7.0",
        "1e3",
        "９",
        "1 2",
        "1" * 19,
        "7\x01",
        None,
    ]
    check(numbers.card_number, valid | dict.fromkeys(malformed))


def test_strict_card_number_error_includes_malformed_value(check):
    check(numbers.strict_card_number, {" 07": 7, None: None})
    with pytest.raises(PySparkException, match="Malformed card number: 12x"):
        check(numbers.strict_card_number, {"12x": None})


def test_number_parsing(check, either_ansi_mode):
    valid = {
        " 12.5 ": 12.5,
        "125E-1": 12.5,
        ".5": 0.5,
        "-3": -3.0,
        "+3.": 3.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        "nan",
        "Infinity",
        "12d",
        "1f",
        "0x1p3",
        "1,204.50",
        "1e999",
        ".",
        "e3",
        "١٢",
        None,
    ]
    check(numbers.number, valid | dict.fromkeys(invalid))


def test_whole_number_preserves_64_bit_precision(check, either_ansi_mode):
    valid = {
        "012": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    valid |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid = ["12.5", "1e-30", str(2**63), "1e999999999", "N/A", None]
    check(numbers.whole_number, valid | dict.fromkeys(invalid))


def test_truncated_number_rounds_toward_zero(check, either_ansi_mode):
    cases = {
        "71.9": 71,
        "-71.9": -71,
        "0.5": 0,
        "1e-999999999": 0,
        "1e19": None,
        "MISC": None,
    }
    check(numbers.truncated_number, cases)


def test_floor_division_is_exact(check):
    values = [0, 9, 10, -1, -10, -11, 2**63 - 1, -(2**63)]
    check(
        lambda value: numbers.floor_divide(value, 10),
        {value: value // 10 for value in values},
    )


def test_parse_date_formats(check, either_ansi_mode):
    valid = dict.fromkeys(
        [" 2024-7-2", "2024-07-02", "02/07/2024", "20240702\t"], date(2024, 7, 2)
    )
    invalid = [
        "2024-09-31",
        "30/02/2024",
        "2/7/2024",
        "1899-12-31",
        "00000000",
        "15821010",
        "soon",
    ]
    check(
        dates.parse_date,
        valid | dict.fromkeys([*invalid, "1500-02-29", "2024-07-02 10:00"]),
    )


def test_timestamp_expressions_ignore_session_time_zone(check, large_scale):
    dst_gap_time = datetime(2024, 9, 8, 0, 30, 5, 120)
    check(
        dates.timestamp_text, {dst_gap_time: "2024-09-08 00:30:05.000120", None: None}
    )
    check(dates.timestamp_text, {datetime(2024, 1, 1): "2024-01-01 00:00:00.000000"})
    check(dates.hour_of, {dst_gap_time: datetime(2024, 9, 8)})
    epoch_minutes = {
        datetime(1970, 1, 2, 1, 1, 59): 1501,
        datetime(1969, 12, 31, 23): -60,
    }
    check(dates.minute_number, epoch_minutes)


def test_days_between_counts_calendar_days(check):
    start = F.expr("TIMESTAMP_NTZ '2024-10-04 23:59:59'")
    check(
        lambda end: dates.days_between(start, end), {datetime(2024, 10, 5, 0, 0, 1): 1}
    )


def test_partition_date_parsing(check, either_ansi_mode):
    valid = ["year=2024/month=9/day=1/", "a/year=2024/month=09/day=01/0.csv"]
    invalid = ["xyear=2024/month=9/day=1/a", "year=2024/month=9/day=31/a", "2024-09-01"]
    invalid += ["year=2024/month=9/day=1", "year=2024/month=9/day=1/b/0.csv"]
    check(
        keys.partition_date,
        dict.fromkeys(valid, date(2024, 9, 1)) | dict.fromkeys(invalid),
    )


def test_batch_number_parsing(check):
    invalid = ["0.CSV", "0.csv.tmp", "a1.csv", "0.csv\n", ".csv", "1" * 19 + ".csv"]
    check(keys.batch_number, {"a/007.csv": 7, "0.csv": 0} | dict.fromkeys(invalid))


def test_user_identity_prefers_email_even_if_empty(spark):
    rows = [(" a@b.example", "1"), (None, "1\t"), ("", "1"), (None, None)]
    users_df = spark.createDataFrame(rows, "email string, mobile string").select(
        user_identity()
    )
    expected = [("a@b.example", "email"), ("1", "mobile"), ("", "email"), ("", "")]
    assert [tuple(user) for (user,) in users_df.collect()] == expected


def test_quote_escaping_round_trips(check):
    def to_escaped_json(value):
        return escaping.escape_quotes(escaping.to_compact_json(F.struct(value)))

    check(to_escaped_json, {"é": r"{\"x\":\"é\"}", None: r"{\"x\":null}"})
    values = ['a"b', "ends in \\", '\\"']
    expected = {
        value: json.dumps({"x": value}, separators=(",", ":")) for value in values
    }
    check(lambda value: escaping.unescape_quotes(to_escaped_json(value)), expected)


def test_distance_km_along_equator(check):
    def make_point(longitude):
        return F.struct(F.lit(0.0).alias("latitude"), longitude.alias("longitude"))

    def distance_from_meridian(longitude):
        return F.round(
            geo.distance_km(make_point(F.lit(0.0)), make_point(F.col(longitude)))
        )

    check(distance_from_meridian, {0.0: 0, 1.0: 111, 180.0: 20015, None: None})
