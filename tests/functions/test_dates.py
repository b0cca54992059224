"""Tests for date and timestamp functions under a non-UTC session time zone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from feira.functions import dates
from tests.support import parse_utc, evaluate


@pytest.mark.parametrize(
    ("instant", "day", "hour"),
    [
        ("2018-01-01 00:00", date(2018, 1, 1), 0),
        ("2017-12-31 23:59:59.999999", date(2017, 12, 31), 23),
        ("1969-12-31 23:59:59.5", date(1969, 12, 31), 23),
    ],
)
def test_date_parts_are_extracted_in_utc(spark, instant, day, hour):
    date_parts = F.struct(
        dates.utc_date("t"),
        dates.utc_month("t"),
        dates.utc_hour("t"),
        dates.hour_start("t"),
    )
    actual = evaluate(spark, date_parts, t=parse_utc(instant))
    assert list(actual.values()) == [
        day,
        day.replace(day=1),
        hour,
        parse_utc(f"{day} {hour:02d}:00"),
    ]


@pytest.mark.parametrize(
    ("end", "whole", "floored", "fractional"),
    [
        ("2018-01-01 12:00", 0, -1, -0.5),
        ("2018-01-01", -1, -1, -1.0),
        ("2018-01-03 18:00", 1, 1, 1.75),
    ],
)
def test_whole_floored_and_fractional_day_differences(
    spark, end, whole, floored, fractional
):
    day_diffs = F.array(
        *(
            diff_fn("a", "b")
            for diff_fn in (dates.whole_days, dates.floored_days, dates.fractional_days)
        )
    )
    assert evaluate(spark, day_diffs, a=parse_utc("2018-01-02"), b=parse_utc(end)) == [
        whole,
        floored,
        fractional,
    ]


def test_parse_utc_accepts_timestamp_in_session_dst_gap(spark):
    assert evaluate(
        spark, dates.parse_utc("text"), text="2018-11-04 00:30:00"
    ) == parse_utc("2018-11-04 00:30")


@pytest.mark.parametrize(
    "text",
    [
        "2018-02-30 00:00:00",
        "2018-01-05",
        "2018-1-5 10:00:00",
        "2018-01-05 24:00:00",
        "2018-01-05 10:00:00\n",
    ],
)
def test_parse_utc_returns_null_for_malformed_or_invalid_timestamps(spark, text):
    assert evaluate(spark, dates.parse_utc("text"), text=text) is None
