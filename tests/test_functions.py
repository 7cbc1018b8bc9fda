"""Tests for string parsing, date keys and monetary aggregation."""

import math
import random
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from tillhouse.functions.dates import date_key, date_from_key, month_index
from tillhouse.functions.money import money_sum, percent_of, rounded_sum
from tillhouse.functions.parsing import safe_cast


def safe_cast_values(spark, data_type: str, raw_values) -> dict:
    df = create_df(spark, "text string", [(text,) for text in raw_values])
    return dict(collect_rows(df.select("text", safe_cast(F.col("text"), data_type))))


def test_int_cast_accepts_only_optionally_signed_digits(spark):
    valid = {"7": 7, " 7  ": 7, "+3": 3, "-12": -12, "007": 7, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        " ",
        "1.0",
        "1e2",
        "7\t",
        "7\n",
        "- 1",
        "1L",
        "٣",
        "2147483648",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert safe_cast_values(spark, "int", expected) == expected


def test_bigint_cast_supports_64_bit_range(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert safe_cast_values(spark, "bigint", expected) == expected


def test_double_cast_accepts_only_finite_decimals(spark):
    valid = {
        "5.00": 5.0,
        " -2.5 ": -2.5,
        "1e2": 100.0,
        "1.5E-1": 0.15,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "$5",
        "2,50",
        "1e",
        ".",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert safe_cast_values(spark, "double", expected) == expected


def test_dates_with_slash_use_day_first_format_without_fallback(spark):
    third_of_may = [
        "03/05/2026",
        "3/5/2026",
        "2026-05-03",
        "2026-5-3",
        "2026-05-03 99:99",
    ]
    invalid = [
        *(
            None,
            "",
            "2026",
            "2026-05",
            "31/02/2026",
            "2026-02-30",
            "2026/05/03",
            "3/5/26",
        ),
        *(
            "03/05/2026 10:00",
            "2026-5-3 10:00",
            " 2026-05-03",
            "2026-05-03 n/a",
            "03-05-2026",
        ),
    ]
    expected = dict.fromkeys(third_of_may, date(2026, 5, 3)) | dict.fromkeys(invalid)
    assert safe_cast_values(spark, "date", expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE \td", max_size=6), min_size=100, max_size=150))
def test_numeric_casts_match_reference_parsers(spark, texts):
    def parse_int(text):
        return int(text) if re.fullmatch(r" *[+-]?\d+ *", text) else None

    def parse_double(text):
        regex_match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if regex_match and math.isfinite(float(text)) else None

    assert safe_cast_values(spark, "int", texts) == {
        text: parse_int(text) for text in texts
    }
    assert safe_cast_values(spark, "double", texts) == {
        text: parse_double(text) for text in texts
    }


def test_date_key_round_trip(spark):
    days = [date(1970, 1, 1), date(2024, 2, 29), date(2099, 12, 31)]
    key = date_key(F.col("day"))
    actual_df = create_df(spark, "day date", [(day,) for day in days]).select(
        key, date_from_key(key)
    )
    assert collect_rows(actual_df) == list(zip([19700101, 20240229, 20991231], days))


def test_month_index_is_continuous_across_years(spark):
    month_diff = month_index(F.lit(202602)) - month_index(F.lit(202511))
    assert collect_rows(spark.range(1).select(month_diff)) == [(3,)]


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**9), 10**9) for _ in range(2000)]
    df = create_df(spark, "line_amount double", [(amount / 100,) for amount in cents])
    totals = {
        df.repartition(num_partitions).agg(money_sum()).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


def test_sums_preserve_fractional_cents_and_round_half_away_from_zero(spark):
    amounts = [("up", 1.002), ("up", 0.003), ("down", -1.005), ("none", None)]
    grouped = create_df(spark, "name string, line_amount double", amounts).groupBy(
        "name"
    )
    assert sorted(collect_rows(grouped.agg(money_sum(), rounded_sum()))) == [
        ("down", -1.005, -1.01),
        ("none", None, None),
        ("up", 1.005, 1.01),
    ]


def test_money_sum_preserves_very_small_amounts(spark):
    (total,) = (
        create_df(spark, "line_amount double", [(1e-9,), (2e-12,)])
        .agg(money_sum())
        .first()
    )
    assert math.isclose(total, 1.002e-9)


def test_percentage_is_null_for_sub_cent_denominator(spark):
    df = create_df(
        spark, "part double, whole double", [(1.0, 16.0), (1.0, -16.0), (1.0, 0.004)]
    )
    percentages_df = df.select(percent_of(F.col("part"), F.col("whole")))
    assert collect_rows(percentages_df) == [(6.3,), (-6.3,), (None,)]
