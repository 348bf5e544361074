"""Tests of the parsing and calendar functions against hand-written expected values."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from drawhouse.functions import parsing
from drawhouse.functions.calendar import age_on
from drawhouse.functions.fields import split_fields, with_discount
from drawhouse.model import dimensions
from drawhouse.model.staging import Staged
from tests.support import create_df, login, collect_sorted_rows

# The malformed inputs are synthetic test data.
PARSING_CASES = {
    "time": (
        parsing.epoch_from_text,
        {
            "2018-01-01 12:00:00.9999999": 1514808000,
            "2018-01-01 12:00:00+02:00": 1514808000,
            "2019-03-10 02:30:00": 1552185000,
            "2041-01-01 00:00:00": 2240611200,
            "1969-12-31 23:59:59.5": -1,
            "2019-02-30 10:00:00": None,
            "2019-03-05 24:00:00": None,
            "2019-03-05T10:00:00": None,
            "0000-01-01 00:00:00": None,
            "2019-03-05": None,
        },
    ),
    "milliseconds": (
        lambda text: parsing.epoch_from_digits(text, "ms"),
        {"1551787200999": 1551787200, "1551787200": 1551787, "1e12": None, "-1": None},
    ),
    "seconds": (
        lambda text: parsing.epoch_from_digits(text, "s"),
        {"1551787200": 1551787200},
    ),
    "customer": (
        parsing.customer_number,
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            "7.0": None,
            " 7": None,
            "7\n": None,
        },
    ),
    "cents": (
        parsing.euros_from_cents,
        {
            "-5": Decimal("-0.05"),
            "9" * 12: Decimal("9999999999.99"),
            "2.5": None,
            "+5": None,
        },
    ),
    "euros": (
        parsing.euros_from_text,
        {
            "2": Decimal(2),
            "-2.5": Decimal("-2.50"),
            "2,50": None,
            "2.505": None,
            ".5": None,
        },
    ),
    "fields": (
        split_fields,
        {
            "a;;b;": ["a", "", "b", ""],
            '"a;b";"";c': ["a;b", "", "c"],
            '{"a":"b"};c': ['{"a":"b"}', "c"],
            '"a"b";c': ['"a"b"', "c"],
            '"a;b': ['"a', "b"],
            '";': ['"', ""],
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parsers_return_exact_value_or_null(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parse, expected = PARSING_CASES[kind]
    expected = expected | {None: None}
    input_df = create_df(spark, zip(expected), "text string")
    assert dict(input_df.select("text", parse(col("text"))).collect()) == expected


def test_split_fields_matches_reference_parser_for_all_short_lines(spark):
    def parse_line(line: str) -> list[str]:
        quoted_field, closing_quote, rest = line[1:].partition('"')
        if line.startswith('"') and closing_quote and rest[:1] in ("", ";"):
            return [quoted_field, *parse_line(rest[1:])] if rest else [quoted_field]
        field, delimiter, rest = line.partition(";")
        return [field, *parse_line(rest)] if delimiter else [field]

    lines = [
        "".join(chars) for length in range(8) for chars in product('a";', repeat=length)
    ]
    df = create_df(spark, zip(lines), "line string").select(
        "line", split_fields(col("line"))
    )
    assert dict(df.collect()) == {line: parse_line(line) for line in lines}


def test_discount_parsing_requires_single_strict_json_object(spark):
    expected = {
        '{"type":"welcome","x":[1],"discountInMinor":-5}': ("welcome", -5),
        '{"type":"welcome","discountInMinor":5} and more': (None, None),
        '{"type":"welcome","discountInMinor":"5"}': (None, None),
        '{"type":7,"discountInMinor":5}': (None, None),
    }
    rows = with_discount(create_df(spark, zip(expected), "discount string")).collect()
    assert {
        text: (discount_type, cents) for text, discount_type, cents in rows
    } == expected


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2018, 2, 28): 17,
        date(2018, 3, 1): 18,
        date(2020, 2, 29): 20,
    }
    age_col = age_on(col("day"), lit(date(2000, 2, 29)))
    assert (
        dict(create_df(spark, zip(ages), "day date").select("day", age_col).collect())
        == ages
    )


def test_time_dimension_starts_at_noon_and_uses_iso_week_with_calendar_year(feeds):
    timestamps = [
        "2018-01-01 11:59:59",
        "2018-01-01 12:00:00",
        "2018-12-31 23:59:59",
        None,
    ]
    raw = feeds(customer_logins=[login(ts) for ts in timestamps])
    assert collect_sorted_rows(dimensions.times(Staged(raw))) == [
        (1514808000, 12, 1, 1, 1, 2018, "Mon"),
        (1546300799, 23, 31, 1, 12, 2018, "Mon"),
    ]
