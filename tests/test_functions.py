"""Tests for string casting, month arithmetic, JSON field extraction and row digests."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.functions import json_fields, months
from ledgerhouse.functions.casting import safe_cast_sql
from ledgerhouse.functions.columns import row_digest, text_literal
from ledgerhouse.functions.text import collapse_spaces, trim_to_null
from ledgerhouse.functions.timestamps import seconds_between, time_bucket
from tests.rows import assert_rows_equal, create_df, values

# The malformed values are synthetic test data.
UNPARSEABLE_VALUES = [
    None,
    "",
    "  ",
    "abc",
    "n/a",
    "\t1",
    "1\n",
    "1 ",
    "NaN",
    "Infinity",
    "١",
]
PARSE_CASES_BY_TYPE = {
    "int": {
        **{" 7 ": 7, "+7": 7, "007": 7, "7.0": 7, "185.22": 185, "-0.9": 0},
        **{
            "-2147483648": -(2**31),
            "2147483648": None,
            "1e3": None,
            "1,5": None,
            "- 1": None,
        },
    },
    "smallint": {"32767.9": 32767, "32768": None},
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0" * 30 + "1": 1,
    },
    "decimal(18,2)": {
        **{"-12.50": Decimal("-12.5"), ".5": Decimal("0.5"), " 1e3 ": 1000, "20E-1": 2},
        **{
            "0.005": Decimal("0.01"),
            "-0.005": Decimal("-0.01"),
            "0.00499999999999999999999": 0,
        },
        **{
            "9999999999999999.995": None,
            "12,50": None,
            "1e999999999": None,
            "1e-999999999": 0,
        },
    },
    "double": {"1.5e2": 150.0, "1e999": None, "1d": None},
    "date": {
        **dict.fromkeys(
            [" 2020-02-29", "2020-02-29 14:05:09.000", "2020-02-29T23:59:59+02:00"],
            date(2020, 2, 29),
        ),
        **dict.fromkeys(
            ["2021-02-29", "2021-3-1", "2021", "0000-01-01", "2021-03-01 soon"]
        ),
    },
    "timestamp": {
        "2021-03-31": datetime(2021, 3, 31),
        " 2021-03-31 14:05:09.1234567 ": datetime(2021, 3, 31, 14, 5, 9, 123456),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        **dict.fromkeys(
            ["2021-03-31 24:00:00", "2021-03-31 14:05", "2021-03-31T14:05:09"]
        ),
    },
    "boolean": {
        **dict.fromkeys(["1", "t", "TRUE", " y ", "Yes"], True),
        **dict.fromkeys(["0", "F", "false", "n", "NO"], False),
        **dict.fromkeys(["2", "1.0", "on", "truely"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", PARSE_CASES_BY_TYPE)
def test_safe_cast_returns_parsed_value_or_null(spark, configure, data_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = dict.fromkeys(UNPARSEABLE_VALUES) | PARSE_CASES_BY_TYPE[data_type]
    df = create_df(spark, "text string", [(text,) for text in expected]).repartition(2)
    assert dict(values(df, "text", safe_cast_sql("text", data_type))) == expected


def test_safe_cast_is_noop_for_string_and_nested_types():
    assert (
        safe_cast_sql("text", "string")
        == safe_cast_sql("text", "array<string>")
        == "text"
    )


def test_is_valid_month_accepts_only_yyyymm(spark):
    valid = [100001, 202101, 202112, 999912]
    invalid = [None, 0, -202101, 202100, 202113, 20210301]
    df = create_df(spark, "month int", [(month,) for month in valid + invalid])
    assert_rows_equal(
        df.select("month", months.is_valid_month("month")),
        [(month, month in valid) for month in valid + invalid],
    )


def test_month_arithmetic_crosses_year_boundary(spark):
    result_df = create_df(spark, "month int", [(202112,), (202201,)]).select(
        months.previous_month("month"),
        months.next_month("month"),
        months.month_from_index(months.month_index("month") - 13),
        months.month_digits("month"),
    )
    assert_rows_equal(
        result_df, [(202111, 202201, 202011, "12"), (202112, 202202, 202012, "01")]
    )
    assert months.months_spanned(201907, 202206) == 36


def test_trim_and_collapse_affect_only_ascii_spaces(spark):
    df = create_df(spark, "text string", [("  a   b ",), ("\ta ",), ("  ",), (None,)])
    assert_rows_equal(
        df.select(trim_to_null("text"), collapse_spaces("text")),
        [("a   b", "a b"), ("\ta ", "\ta "), (None, ""), (None, None)],
    )


def test_text_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\n and a \\' `mark`"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    timestamps = [(datetime(2022, 3, 13, 1, 30), datetime(2022, 3, 13, 3, 30, 0, 1))]
    hour = timedelta(hours=1)
    durations_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", timestamps
    ).select(seconds_between("a", "b"), time_bucket("b", hour) - time_bucket("a", hour))
    assert_rows_equal(durations_df, [(Decimal("7200.000001"), 2)])


def test_row_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a ", None),
        (None, None),
        ("", ""),
    ]
    digests_df = create_df(spark, "x string, y string", rows * 2).select(
        *row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_json_fields_require_single_valid_object_and_matching_type(spark):
    # The malformed messages are synthetic test data.
    malformed = [
        None,
        "",
        "[]",
        '"x"',
        '{"s":"a"',
        '{"s":"a"} x',
        '{"s":"a"},1',
        "{}]",
        "{'s':'a'}",
    ]
    expected = {
        ' {"s":"\\u00e9\\n","n":-3,"l":["a",null,1,"a"]}\n': (
            True,
            "é\n",
            -3,
            ["a", "a"],
        ),
        '{"s":5,"n":"12","l":"a"}': (True, None, None, None),
        '{"s":{"s":"a"},"n":1.0,"l":[]}': (True, None, None, []),
        '{"S":"a","n":99999999999999999999}': (True, None, None, None),
        '{"s":"a","n":1,"s":"b","x":{"k":1,"k":2},"l":["c"]}': (True, "b", 1, ["c"]),
        '{"s":{"k":1,"k":2},"n":2}': (True, None, 2, None),
        '{"n":1,"n":2} x': (False, None, None, None),
        '{"n":NaN}': (False, None, None, None),
        **dict.fromkeys(malformed, (False, None, None, None)),
    }
    messages_df = create_df(
        spark, "message string", [(message,) for message in expected]
    )
    fields_df = json_fields.with_parsed_json(
        messages_df, "message", "parsed", "snl"
    ).select(
        "message",
        F.col("parsed").isNotNull(),
        json_fields.text_field("parsed", "s"),
        json_fields.integer_field("parsed", "n"),
        json_fields.text_list_field("parsed", "l"),
    )
    assert_rows_equal(
        fields_df, [(message, *fields) for message, fields in expected.items()]
    )
