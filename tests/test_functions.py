import csv
import io
import math
from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql.functions import isnull

from landfall.functions.csv_fields import split_fields
from landfall.functions.holidays import business_day_flag, holiday_flag
from landfall.functions.literals import double_array_sql, string_array_sql
from landfall.functions.scalars import (
    bucket_with_null,
    bucket_with_zero,
    clip_upper,
    differs_flag,
    isin_flag,
    nan_to_null,
    recode,
)
from landfall.functions.significance import correlation_p_value
from landfall.sources.tables import create_local_dataframe
from tests.awkward_tables import EDGE_CASE_TEXTS


def applied(spark, column, values, data_type="double"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_bucket_upper_bounds_are_inclusive(spark):
    values = [0, -1, 1, 17, 18, 43, 44, 97, 98]
    actual = applied(spark, bucket_with_zero("x", [17, 43, 97]), values)
    assert actual == [0, 1, 1, 1, 2, 2, 3, 3, 4]


def test_duplicate_bucket_boundaries_count_separately(spark):
    assert applied(spark, bucket_with_zero("x", [5, 5]), [5, 6]) == [1, 3]


def test_nulls_get_separate_bucket(spark):
    values = [None, 17.9, 18, 33, 34, 42, 43]
    assert applied(spark, bucket_with_null("x", 18, [33, 42]), values) == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
    ]


def test_clip_upper_preserves_nulls(spark):
    values = [None, math.nan, 3, 80, 2014]
    assert applied(spark, clip_upper(nan_to_null("x"), 80), values) == [
        None,
        None,
        3,
        80,
        80,
    ]


def test_flags_and_recode_use_exact_matching(spark):
    values = ["en", "EN", None]
    assert applied(spark, isin_flag("x", ["en"]), values, "string") == [1, 0, 0]
    assert applied(spark, isin_flag("x", []), values, "string") == [0, 0, 0]
    assert applied(spark, differs_flag("x", "en"), values, "string") == [0, 1, 1]
    assert applied(spark, recode("x", ["en"], "it's"), values, "string") == [
        "it's",
        "EN",
        None,
    ]


def test_sql_literals_round_trip(spark):
    numbers = [0.1, -1e-320, 16553.7889474, math.inf]
    result_df = spark.sql(
        f"SELECT {string_array_sql(EDGE_CASE_TEXTS)}, {double_array_sql(numbers)}, {string_array_sql([])}"
    )
    assert tuple(result_df.first()) == (EDGE_CASE_TEXTS, numbers, [])


def test_holidays_and_business_days_match_pandas(spark):
    days = list(pd.date_range("1975-01-01", "2045-12-31").date)
    holidays = set(USFederalHolidayCalendar().holidays(days[0], days[-1]).date)
    is_business_day = [day.weekday() < 5 and day not in holidays for day in days]
    assert date(2010, 12, 31) in holidays
    assert applied(spark, holiday_flag("x"), days, "date") == [
        day in holidays for day in days
    ]
    assert applied(spark, business_day_flag("x"), [*days, None], "date") == [
        *is_business_day,
        0,
    ]


@pytest.mark.parametrize(
    "t, freedom, expected",
    [
        (12.706204736, 1, 0.05),
        (4.302652730, 2, 0.05),
        (3.169272673, 10, 0.01),
        (3.373453769, 120, 0.001),
        (1.959963985, 10**9, 0.05),
        (0.0, 5, 1.0),
    ],
)
def test_p_values_match_t_table(spark, t, freedom, expected):
    df = create_local_dataframe(
        spark, [(-t / math.sqrt(freedom + t * t), freedom + 2)], "r double, n long"
    )
    assert df.select(correlation_p_value("r", "n")).first()[0] == pytest.approx(
        expected
    )


def test_p_value_edge_cases(spark):
    df = create_local_dataframe(
        spark, [(1.0, 3), (-1.0, 900), (0.5, 2), (None, 9)], "r double, n long"
    )
    actual = df.select(correlation_p_value("r", "n")).collect()
    assert [row[0] for row in actual] == [0, 0, None, None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a ,"\\é', max_size=6), min_size=2), min_size=20))
def test_split_fields_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        applied(spark, split_fields("x"), buffer.getvalue().splitlines(), "string")
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines = ['"a', 'a"', '"a"b', 'a,"b""', ' "a"', '"a" ,b']
    assert all(applied(spark, isnull(split_fields("x")), lines, "string"))
