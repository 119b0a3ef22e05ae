from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from caselake.operators.time_formats import detect_and_parse, parse_detected_timestamps
from caselake.quality.time_audit import parse_partner_times, source_times
from caselake.sources.feed_sources import file_sources
from caselake.sources.literals import create_literal_df
from tests.builders import day, write_files
from tests.compare import assert_rows

TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y/%m/%d %H:%M",
    "%m/%d/%Y %I:%M:%S %p",
    "%d/%m/%Y %H:%M:%S",
    "%d.%m.%y",
    "%d-%b-%Y",
    "%B %d, %Y at %I:%M%p",
    "%a, %d %b %Y %H:%M:%S GMT",
    "%Y%m%d",
    "%Y%m%dT%H%M%S",
    "%Y%m%d%H%M%S",
]


@pytest.fixture
def parse(spark):
    def parse_records(*records):
        df = create_literal_df(spark, records, "field string, file string, text string")
        return detect_and_parse(df, "text", ["field"], ["file"])

    return parse_records


def test_timestamps_round_trip_in_every_format(parse):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 123456) + timedelta(hours=131 * step)
        for step in range(40)
    ]
    records = [
        ("at", fmt, ts.strftime(fmt)) for fmt in TIMESTAMP_FORMATS for ts in timestamps
    ]
    expected = [(text, datetime.strptime(text, fmt)) for _, fmt, text in records]
    assert_rows(parse(*records).select("text", "parsed"), expected)


def test_date_order_is_inferred_per_file_and_falls_back_to_field_when_ambiguous(parse):
    result_df = parse(
        *[
            ("at", "european", text)
            for text in ("03/04/2026", "25/04/2026", "26/04/2026")
        ],
        *[("at", "american", text) for text in ("03/04/2026", "04/25/2026")],
        ("at", "unclear", "03/04/2026"),
        ("other", "no evidence", "03/04/2026"),
    )
    day_first = ("dd/MM/yyyy", datetime(2026, 4, 3))
    month_first = ("MM/dd/yyyy", datetime(2026, 3, 4))
    assert_rows(
        result_df.filter("text = '03/04/2026'").select("file", "date_format", "parsed"),
        [
            ("european", *day_first),
            ("unclear", *day_first),
            ("american", *month_first),
            ("no evidence", *month_first),
        ],
    )


def test_parses_utc_offsets_and_epoch_times_and_nulls_invalid_values(parse):
    expected = {
        "2026-01-02 01:00:00+05:30": day(1, 19) + timedelta(minutes=30),
        " 2nd January 2026 ": day(2),
        "1767225600": day(1),
        "1767225600250": day(1) + timedelta(milliseconds=250),
        **dict.fromkeys(
            [
                "",
                "####",
                "a|b",
                "12",
                "2026-02-30",
                "2026-01-01 24:00",
                "1/1/2026 13:00 pm",
                "may may may",
            ]
        ),
    }
    assert_rows(
        parse(*[("at", "f", text) for text in expected]).select("text", "parsed"),
        expected.items(),
    )


def test_parses_timestamp_components_in_any_order(parse):
    expected = {
        "Mon Jan  5 10:00:00 2026": day(5, 10),
        "Mon Jan  5 10:00:00 PST 2026": day(5, 18),
        "2026-01-05 10:00:00 EST": day(5, 15),
        "05/Jan/2026:10:00:00 +0000": day(5, 10),
        "Jan 5, 2026 3 PM": day(5, 15),
        "MONDAY, JANUARY 5TH, 2026 12:00 AM CET": day(4, 23),
        "10:30 2026-01-05": day(5, 10) + timedelta(minutes=30),
        "20260105T100000Z": day(5, 10),
        "1767607200.5": day(5, 10) + timedelta(milliseconds=500),
        **dict.fromkeys(
            ["2026-01-05 10:00:61", "2026-01-05 10:00 XYZ", "10:30", "00/00/0000", None]
        ),
    }
    assert_rows(
        parse(*[("at", "f", text) for text in expected]).select("text", "parsed"),
        expected.items(),
    )


def test_other_fields_in_file_disambiguate_date_order_and_outliers_still_parse(parse):
    start_dates = ["25/04/2026", "26/04/2026", "04/27/2026"]
    result_df = parse(
        ("end", "f", "03/05/2026"),
        *[("start", "f", text) for text in start_dates],
        ("end", "g", "05/20/2026"),
    )
    expected_month_days = [(5, 3), (4, 25), (4, 26), (4, 27), (5, 20)]
    assert_rows(
        result_df.select("parsed"),
        [(datetime(2026, *month_and_day),) for month_and_day in expected_month_days],
    )


def test_partner_timestamps_are_parsed_with_correct_date_order(spark, medium_tables):
    parsed_df = parse_partner_times(spark, medium_tables).filter("trim(raw_text) != ''")
    assert parsed_df.selectExpr("avg(int(parsed IS NOT NULL))").first()[0] > 0.98
    pivoted = parsed_df.groupBy("input_name", "row_no").pivot(
        "column_name", ["request_date", "resolution_date"]
    )
    durations_df = (
        pivoted.agg({"parsed": "max"})
        .dropna()
        .selectExpr("date_diff(resolution_date, request_date) AS days")
    )
    assert durations_df.selectExpr("avg(int(days BETWEEN 0 AND 20))").first()[0] > 0.99


def test_formats_are_detected_per_column(spark):
    records = [
        ("01/02/2026", "01/02/2026 10:00:00"),
        ("13/02/2026", "2026-01-05T03:00:00"),
        (None, ""),
    ]
    result_df = parse_detected_timestamps(
        create_literal_df(spark, records, "a string, b string"), ["a", "b"]
    )
    assert_rows(
        result_df,
        [
            (datetime(2026, 2, 1), day(2, 10)),
            (datetime(2026, 2, 13), day(5, 3)),
            (None, None),
        ],
    )
    with pytest.raises(PySparkException, match="unreadable a: soon"):
        parse_detected_timestamps(
            create_literal_df(spark, [("soon",)], "a string"), ["a"]
        ).collect()


def test_audit_reports_timestamps_that_extract_would_reject(spark, tmp_path):
    write_files(
        tmp_path,
        {"customers/c.csv": "Customer ID,Signup_Date\na,20.01.2026\nb,NA\nc,soon\n"},
    )
    assert_rows(
        source_times(spark, file_sources(spark, tmp_path)),
        [
            (
                "customers",
                "customers/c.csv",
                "a",
                "signup_date",
                "20.01.2026",
                "dd.MM.yyyy",
                day(20),
            ),
            ("customers", "customers/c.csv", "c", "signup_date", "soon", None, None),
        ],
    )
