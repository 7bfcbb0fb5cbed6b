"""Edge-case tests for the scalar column functions. All inputs are synthetic."""

import math
from datetime import date

import pytest

from courtstar.functions import (
    compact_date,
    conform,
    finite,
    matches_whole,
    to_code,
    to_int,
)
from courtstar.functions.json_replies import extract_first_object, extract_json_field
from tests.tables import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_func, data_type, expected):
        df = create_df(session, f"value {data_type}", *((value,) for value in expected))
        assert [row[0] for row in df.select(column_func("value")).collect()] == [
            *expected.values()
        ]

    return assert_outputs


def test_conform_capitalises_only_after_spaces(check):
    cases = {
        " trinidad and TOBAGO ": "Trinidad And Tobago",
        "winston-SALEM": "Winston-salem",
        "o'neil  žak": "O'neil  Žak",
        "a\xa0b\tc\t": "A\xa0b\tc\t",
        "  ": "",
        None: None,
    }
    check(conform, "string", cases)


def test_conform_uses_unicode_title_case(check):
    cases = {"ǆuro": "ǅuro", "ǄURO": "ǅuro", "ßa": "Ssa", "ﬁn": "Fin", "ანა": "ანა"}
    check(conform, "string", cases)


def test_to_int_truncates_toward_zero_and_returns_null_for_invalid_values(check):
    limit = 2**31
    cases = {
        185.7: 185,
        -1.9: -1,
        limit - 0.5: limit - 1,
        float(limit): None,
        math.nan: None,
    }
    check(to_int, "double", cases | {math.inf: None, None: None})


def test_codes_have_no_decimal_point(check):
    check(to_code, "double", {1.0: "1", -0.0: "0", 12.9: "12", math.nan: None})


def test_finite_returns_null_for_nan_and_infinity(check):
    check(
        finite,
        "double",
        {1e308: 1e308, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_compact_date_accepts_only_valid_yyyymmdd_dates(check):
    valid_dates = [
        date(2024, 2, 29),
        date(1000, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    invalid_dates = [
        2023_02_29,
        2024_13_05,
        2024_04_31,
        2024_01_00,
        202_01_01,
        0,
        -2024_01_01,
        2**31 - 1,
    ]
    valid_cases = {int(day.isoformat().replace("-", "")): day for day in valid_dates}
    check(compact_date, "int", valid_cases | dict.fromkeys([*invalid_dates, None]))


def test_full_match_rejects_trailing_newline(check):
    cases = {"12": True, "12\n": False, "": False, "١٢": False}
    check(lambda text: matches_whole(text, "[0-9]+"), "string", cases)


def test_json_extraction_returns_only_correctly_typed_fields_of_first_object(check):
    valid_cases = {
        '[{"population": 7}, {"population": 8}]': 7,
        ' [ {"population": -1} ]\n': -1,
    }
    invalid_bodies = [
        *(
            '[{"population": "7"}]',
            '[{"population": 7.0}]',
            '[{"population": 2147483648}]',
        ),
        *(
            '[{"population": null}]',
            '[{"capital": {"population": 7}}]',
            '[[{"population": 7}]]',
        ),
        *(
            '{"population": 7}',
            '[{"population": 7}',
            '[{"population": 7}] <html>',
            "[]",
            "",
            None,
        ),
    ]
    cases = valid_cases | dict.fromkeys(invalid_bodies)
    check(
        lambda body: extract_json_field(
            extract_first_object(body), "population", "int"
        ),
        "string",
        cases,
    )


def test_json_extraction_allows_duplicate_keys_but_rejects_trailing_text(check):
    object_prefix = '{"population": 5, "region": "A"'
    valid_bodies = [
        f'[{object_prefix}}}, {{"x": 1, "x": 2}}]',
        f'[{object_prefix}, "capital": {{"x": 1, "x": 2}}}}]',
    ]
    malformed_bodies = [
        f"[{object_prefix}}}{suffix}"
        for suffix in ('],"end"', '],"end"]', "]]", ", 'x']", ",]")
    ]
    for key, data_type, value in [("population", "int", 5), ("region", "string", "A")]:
        cases = dict.fromkeys(valid_bodies, value) | dict.fromkeys(malformed_bodies)
        check(
            lambda body, key=key, data_type=data_type: extract_json_field(
                extract_first_object(body), key, data_type
            ),
            "string",
            cases,
        )
