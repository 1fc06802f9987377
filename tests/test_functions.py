"""Example-based tests for column expressions, with ANSI mode enabled and disabled."""

import math
from datetime import date, datetime

import pytest

from lodgewatch.functions.geo import distance_m, is_valid_location
from lodgewatch.functions.parsing import parse_date, to_integer, to_number, to_price
from lodgewatch.functions.temporal import assemble_timestamp, days_between
from lodgewatch.functions.text import (
    extract_zip,
    null_to_text,
    normalize_whitespace,
    upper_ascii,
    words,
)
from tests.tables import make_df

STRING_FUNCTION_CASES = {
    to_number: {
        "34.05": 34.05,
        ".5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        " +1.5\t": 1.5,
        "-INF": -math.inf,
        "1e999": math.inf,
        **dict.fromkeys(
            [
                "",
                "NaN",
                "n/a",
                "1,000",
                "1.0d",
                "0x10",
                "−3",
                "infinity",
                "1\n1",
                "\u00a01",
                None,
            ]
        ),
    },
    to_integer: {
        "07": 7,
        " -7\n": -7,
        "+7": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "12.0", "1e3", "٧", "7L", "", None]),
    },
    to_price: {
        "120": 120.0,
        "120.0": 120.0,
        **dict.fromkeys(["0", "-5", "inf", "NaN", "$95.00", None]),
    },
    parse_date: {
        "2024-02-29T00:00:00.000": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10!": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2023-2-3",
                "03/04/2023",
                "0000-01-01",
                " 2023-05-01",
                "2023",
                None,
            ]
        ),
    },
    extract_zip: {
        "12 Elm St, Alder, CA 90016, USA": "90016",
        "CA 900161": "90016",
        "CA\t00501": "00501",
        "FINCA 12345, CA 90016": "12345",
        **dict.fromkeys(["ca 90016", "CA  90016", "NV 89001", "CA 9001", None]),
    },
    null_to_text: {None: "None", "": "", "Loft": "Loft"},
    normalize_whitespace: {" 100  MAIN\t ST\n": "100 MAIN ST", "a\u00a0b": "a\u00a0b"},
    upper_ascii: {"straße é": "STRAßE é"},
    words: {
        "Safe, l'été 2x": ["Safe", "l", "été", "x"],
        "cafe\u0301!": ["cafe\u0301"],
        "": [],
    },
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Return a helper that asserts an expression evaluates to the expected value for each input tuple."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_values(expression, schema: str, cases: dict) -> None:
        actual = [
            row[0]
            for row in make_df(session, schema, cases).select(expression).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_values


@pytest.mark.parametrize("function", STRING_FUNCTION_CASES)
def test_unary_string_functions(check, function):
    check(
        function("text"),
        "text string",
        {
            (text,): expected
            for text, expected in STRING_FUNCTION_CASES[function].items()
        },
    )


def test_assemble_timestamp_from_date_and_time(check):
    date_str = "2021-03-14T00:00:00.000"
    cases = {
        (date_str, "0230"): datetime(2021, 3, 14, 2, 30),
        (date_str, "430"): datetime(2021, 3, 14, 4, 30),
        (date_str, "5"): datetime(2021, 3, 14, 0, 5),
        (date_str, None): datetime(2021, 3, 14),
        ("9999-12-31", "2359"): datetime(9999, 12, 31, 23, 59),
        (None, "2130"): None,
        **{
            (date_str, time_str): None
            for time_str in (
                "",
                "2400",
                "1260",
                "60",
                "12:30",
                "430.0",
                " 430",
                "00430",
            )
        },
    }
    check(assemble_timestamp("day", "clock"), "day string, clock string", cases)


def test_days_between_rounds_half_up_across_dst_transition(check):
    start = datetime(2021, 3, 14)
    cases = {
        (start, datetime(2021, 3, 14, 12)): 1,
        (start, datetime(2021, 3, 14, 11, 59)): 0,
        (None, start): None,
    }
    check(days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_is_valid_location(check):
    cases = {
        (90.0, -180.0): True,
        (0.0, 1.0): True,
        (0.0, -0.0): False,
        (90.1, 0.0): False,
        (math.nan, 1.0): False,
    }
    check(is_valid_location(), "latitude double, longitude double", cases)


def test_distance_handles_antimeridian_pole_and_antipodes(check):
    cases = {
        (0.0, 179.5, 0.0, -179.5): 111_194,
        (90.0, 10.0, 90.0, 70.0): 0,
        (0.0, 0.0, 0.0, 180.0): 20_015_086,
    }
    check(
        distance_m(("a", "b"), ("c", "d")).cast("bigint"),
        "a double, b double, c double, d double",
        cases,
    )
