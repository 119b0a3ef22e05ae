from datetime import date, datetime

import pytest

from caselake.functions import paths, times
from caselake.functions.expressions import literal, is_in, quoted
from caselake.functions.text import normalize_text, null_if_in

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 1, 123999)


@pytest.fixture
def value(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").collect()[0][0]


@pytest.mark.parametrize(
    "constant",
    [
        "it's",
        "a\\b",
        "${user.name}",
        "",
        7,
        0.1,
        1e-300,
        date(1900, 1, 1),
        DST_GAP_TIMESTAMP,
    ],
)
def test_literals_round_trip(value, constant):
    assert value(literal(constant)) == constant


def test_quoted_escapes_special_characters_in_identifiers(spark):
    assert spark.range(1).toDF("a `b`.c").selectExpr(quoted("a `b`.c")).columns == [
        "a `b`.c"
    ]


def test_is_in_returns_false_for_empty_list(value):
    assert value(is_in("1", [])) is False


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-11-20", datetime(2025, 11, 20)),
        ("11/20/2025 01:02:03", datetime(2025, 11, 20, 1, 2, 3)),
        ("02/29/2024T23:59:59.5", datetime(2024, 2, 29, 23, 59, 59, 500000)),
        ("2024-03-10 02:30:01.123999", DST_GAP_TIMESTAMP),
        *[
            (text, None)
            for text in (
                "",
                "junk",
                "2025",
                "2025-02-29",
                "20/11/2025",
                "0000-01-01",
                "2025-11-20\n",
            )
        ],
        *[
            (f"2025-11-20 {time}", None)
            for time in ("24:00:00", "10:00:60", "10:00", "10:00:00Z", "10:00:00.")
        ],
    ],
)
def test_parses_only_supported_timestamp_formats(value, text, expected):
    assert value(times.parse_timestamp(literal(text))) == expected
    assert value(times.parse_date(literal(text))) == (expected and expected.date())


@pytest.mark.parametrize(
    "time",
    [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.max,
        datetime.min,
    ],
)
def test_timestamp_truncation_and_conversion_ignore_session_time_zone(value, time):
    timestamp_expr = literal(time)
    assert value(times.truncate_to_millis(timestamp_expr)) == time.replace(
        microsecond=time.microsecond // 1000 * 1000
    )
    assert value(times.truncate_to_seconds(timestamp_expr)) == time.replace(
        microsecond=0
    )
    assert value(times.truncate_to_hour(timestamp_expr)) == time.replace(
        minute=0, second=0, microsecond=0
    )
    assert value(times.from_micros(times.to_micros(timestamp_expr))) == time


def test_timestamp_differences_ignore_daylight_saving(value):
    before = literal(datetime(2024, 3, 9, 12))
    after = literal(datetime(2024, 3, 10, 12, 0, 0, 500000))
    assert value(times.seconds_between(before, after)) == 86400.5
    assert value(times.whole_days_between(before, after)) == 1
    assert value(times.truncate_to_week(after)) == date(2024, 3, 4)


def test_path_functions(value):
    assert value(paths.file_stem("'call logs/v1.2/day.1.CSV'")) == "day.1"
    assert value(paths.landed_key("raw/x/", "'day'")) == "raw/x/day.parquet"
    assert value(paths.has_suffix("'a.CsV'", ".csv")) and not value(
        paths.has_suffix("'a_csv'", ".csv")
    )
    assert not value(paths.has_suffix("'a.CSV'", ".csv", any_case=False))
    assert value(paths.url_bucket("'s3://lake.example/a/b'")) == "lake.example"
    assert value(paths.strip_prefix("'s3://b/k'", "s3://b/")) == "k"
    assert value(paths.strip_prefix("'s3://bb/k'", "s3://b/")) is None
    assert value(paths.decode_path("'call%20logs/a+b%2520'")) == "call logs/a+b%20"
    assert value(paths.unquote_etag(literal('"abc"'))) == "abc"


def test_text_functions(value):
    assert value(normalize_text(literal("  É@X.test\t "))) == "é@x.test\t"
    assert [value(null_if_in(literal(text), ["NA"])) for text in ("NA", "na")] == [
        None,
        "na",
    ]
