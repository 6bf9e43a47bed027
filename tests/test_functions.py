from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import make_df
from tillstar.functions import (
    categories,
    dates,
    itemsets,
    money,
    numbers,
    randomness,
    text,
)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, [(value,) for value in cases], value=data_type)
        assert [
            result for (result,) in df.select(expression("value")).collect()
        ] == list(cases.values())

    return assert_cases


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}a \u00a0b{text.WHITE_SPACE}"
    check(
        text.strip,
        {
            padded: "a \u00a0b",
            " \t": "",
            "": "",
            "\u200bx": "\u200bx",
            "à": "à",
            None: None,
        },
    )
    check(text.strip, {f"x{space}": "x" for space in text.WHITE_SPACE})
    check(text.strip, {f"{space}x": "x" for space in text.WHITE_SPACE})


def test_number_parsing_accepts_only_ascii_decimals(check):
    valid_cases = {
        "2.6": 2.6,
        "\u00a0-.5\n": -0.5,
        "+3.": 3.0,
        "1E2": 100.0,
        "999999999999999": 1e15 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["", ".", "1e15", "4 pcs", "2,35", "inf", "NaN", "7.5d", "١٢", "1 2", None]
    )
    check(numbers.parse_number, valid_cases | invalid_cases)
    check(
        numbers.parse_whole_number,
        {"17.0": 17, "1e2": 100, "-3": -3, "2.5": None, "x": None},
    )


def test_timestamp_parsing_requires_valid_iso_dates_and_ignores_dst(check):
    valid_cases = {
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29\t": datetime(2024, 2, 29),
    }
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-02", "0000-01-01", "2024-03-10 24:00", "2024-03-10 2:30"]
    )
    check(dates.parse_timestamp, valid_cases | invalid_cases)


def test_date_keys_must_be_valid_yyyymmdd_dates(check):
    check(
        dates.is_date_key,
        {20240229: True, 20230229: False, 220517: False, -1: False},
        "int",
    )


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    df = make_df(spark, [(date(2011, 1, 1),)], moment="date")
    row = df.withColumns(dates.calendar_attributes("moment")).first()
    assert (row.date_key, row.year, row.week_of_year) == (20110101, 2011, 52)
    assert (row.month_name, row.day_of_week, row.is_weekend) == ("Jan", 6, 1)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([1e15, 0.01, -1e15], 0.01),
        ([nan, inf, None], None),
    ],
)
def test_money_is_summed_exactly_and_rounded_once(spark, amounts, total):
    df = make_df(spark, [(amount,) for amount in amounts], amount="double")
    assert df.agg(money.sum_to_cents("amount")).first()[0] == total


def test_exact_amounts_match_decimal_cast(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "round((rand(1) - 0.5) * 1e9) / power(10, id % 16 - 4) * (id % 7) AS amount"
    )
    expected = F.col("amount").cast(money.EXACT_AMOUNT)
    assert amounts_df.where(
        ~money.to_exact_amount("amount").eqNullSafe(expected)
    ).isEmpty()


def test_category_keywords_match_substrings_in_priority_order(check):
    check(
        categories.keyword_category,
        {"recycled bag": "Electronics", "MUG": "Other", None: "Other"},
    )
    check(
        lambda column: categories.keyword_category(column, ["a.c"], "Dot"),
        {"A.C": "Dot", "abc": "Other"},
    )
    first_match_cases = {
        "BAG AND MUG": "Mugs",
        "CABBAGE": "Bags",
        "Unknown": "Other",
        None: "Unknown",
    }
    check(categories.first_match_category, first_match_cases)


def test_itemsets(check):
    data_type = "array<string>"
    b_and_c = F.lit(["b", "c"])
    check(
        itemsets.as_itemset,
        {("b", None, "a", "b"): ["a", "b"], (): [], None: []},
        data_type,
    )
    check(
        lambda column: itemsets.is_subset(column, b_and_c),
        {("c",): True, ("a", "b"): False},
        data_type,
    )
    check(
        lambda column: itemsets.itemset_union(column, b_and_c),
        {("c", "a"): ["a", "b", "c"]},
        data_type,
    )
    check(itemsets.itemset_text, {("b", "B"): "B,b"}, data_type)


def test_hash_based_random_values_follow_expected_distributions(spark):
    random_df = spark.range(20_000).select(
        randomness.uniform("test", "id"), randomness.standard_normal("test", "id")
    )
    uniform, normal = np.array(random_df.collect()).T
    assert np.quantile(uniform, [0, 0.25, 0.5, 1]) == pytest.approx(
        [0, 0.25, 0.5, 1], abs=0.015
    )
    assert np.quantile(normal, [0.159, 0.5, 0.977]) == pytest.approx(
        [-1, 0, 2], abs=0.06
    )
