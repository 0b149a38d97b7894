"""Tests for column expressions. The malformed input in these tests is synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonewright.errors import SchemaError
from zonewright.functions.casts import (
    read_flag,
    read_number,
    read_timestamp,
    parse_spark_type,
)
from zonewright.functions.csv_lines import csv_fields
from zonewright.functions.keys import hash_key, row_digest
from zonewright.functions.names import (
    clean_header,
    clean_name,
    quoted,
    sql_string_literal,
)
from zonewright.functions.text import match_key, phone_key, trigrams, words_only
from zonewright.functions.times import (
    timestamp_ntz_literal,
    month_of,
    seconds_between,
    whole_seconds_between,
)


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that applies a column function and maps each input string to its result."""

    def apply(column_fn, texts):
        df = frame("text string", *[(text,) for text in texts])
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return apply


def test_read_number_rounds_half_away_from_zero(evaluate):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "1e3": 1000,
        " 1.20E3 ": 1200,
        "+.5": 1,
        "7.": 7,
        "9" * 38: 10**38 - 1,
    }
    assert evaluate(read_number, expected) == expected


def test_read_number_returns_null_for_invalid_input_and_overflow(evaluate):
    texts = [
        "1,000",
        "$12k",
        "",
        " ",
        "1d",
        "\t1",
        "1\n",
        "NaN",
        "1e38",
        "9" * 38 + ".5",
        "1e999999999",
        "٣",
        None,
    ]
    assert evaluate(read_number, texts) == dict.fromkeys(texts)


def test_read_number_returns_zero_for_underflow_and_zero_mantissa(evaluate):
    assert evaluate(read_number, ["1e-999999999", "0e99"]) == {
        "1e-999999999": 0,
        "0e99": 0,
    }


def test_read_flag_parses_boolean_strings(evaluate):
    expected = {
        "TRUE": True,
        " yes": True,
        "1": True,
        "N": False,
        "f": False,
        "on": None,
        "": None,
        None: None,
    }
    assert evaluate(read_flag, expected) == expected


def test_read_timestamp_validates_and_truncates_to_microseconds(evaluate):
    expected = {
        "2024-01-01T00:00:00.123456789": datetime(2024, 1, 1, microsecond=123456),
        " 2024-02-29 ": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "01/02/2024",
                "2024-1-1",
                "2024-01-01 24:00:00",
                "2024-01-01 10:00",
                "",
            ]
        ),
    }
    assert evaluate(read_timestamp, expected) == expected


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("VARCHAR", "string"),
        ("varchar(16777216)", "string"),
        ("NUMBER", "decimal(38,0)"),
        ("NUMBER(38, 16)", "decimal(38,16)"),
        ("TIMESTAMP_NTZ(9)", "timestamp_ntz"),
        ("timestamp", "timestamp_ntz"),
        ("TIMESTAMP_TZ(3)", "timestamp"),
        ("FLOAT", "double"),
        ("double precision", "double"),
        ("INTEGER", "int"),
        ("array<date>", "array<date>"),
    ],
)
def test_declared_types_map_to_spark_types(spark, declared, expected):
    assert parse_spark_type(declared).simpleString() == expected


def test_unknown_type_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="MONEY"):
        parse_spark_type("MONEY")


def test_name_normalization_matches_in_python_and_spark(evaluate):
    expected = {
        "Lead Status": "lead_status",
        "Revenue ($)": "revenue_",
        "PI__SCORE__C": "pi__score__c",
        " É": "_é",
    }
    assert {name: clean_name(name) for name in expected} == expected
    assert evaluate(clean_header, expected) == expected


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a `back\\slash`"
    assert spark.sql(
        f"SELECT {sql_string_literal(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}


def test_hash_key_distinguishes_null_from_empty_string(evaluate):
    assert evaluate(
        lambda record_id: hash_key(F.lit("crm"), record_id), ["L1", None, ""]
    ) == {
        "L1": "fdb914274a947248f7301b516bc4b2ca",
        None: "202ac2fc2daf31be0e7dec5efa002798",
        "": "8fb679a9902e3a5f28e50a1223ac52a3",
    }


def test_row_digest_is_sensitive_to_nulls_column_position_and_microseconds(frame):
    rows = [
        (None, "", None),
        ("", None, None),
        (None, None, None),
        ("a", "", None),
        ("", "a", None),
    ]
    rows += [("a", "b", datetime(2024, 1, 1, microsecond=micros)) for micros in (1, 2)]
    digests_df = frame("a string, b string, at timestamp_ntz", *rows).select(
        row_digest(["a", "b", "at"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_text_normalization(evaluate):
    assert evaluate(match_key, [" Ab ", "  "]) == {" Ab ": "ab", "  ": None}
    assert evaluate(phone_key, ["(999) 12-34", "123456"]) == {
        "(999) 12-34": "9991234",
        "123456": None,
    }
    assert evaluate(words_only, ["Çay & Co., 東京!"]) == {
        "Çay & Co., 東京!": "çay co 東京"
    }
    assert evaluate(trigrams, ["ab", "aaaa𝒜"]) == {"ab": None, "aaaa𝒜": ["aaa", "aa𝒜"]}


def test_csv_fields_returns_null_for_malformed_quoting(evaluate):
    lines = ['a,"b', 'a"b,c', '"a"b,c', 'a, "b"', '"""', None]
    assert evaluate(csv_fields, lines) == dict.fromkeys(lines)


def test_csv_fields_parses_very_long_line(evaluate):
    line = '"' + 'x,""' * 50_000 + '",' + "," * 20_000
    assert evaluate(csv_fields, [line])[line] == ['x,"' * 50_000] + [None] * 20_001


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé'), min_size=1, max_size=5), min_size=5, max_size=20
    )
)
def test_csv_fields_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(csv_fields, lines) == {
        line: [field or None for field in row] for line, row in zip(lines, records)
    }


def test_time_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    before_dst = timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
    in_dst_gap = timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 0, 500_000))
    columns = [
        seconds_between(before_dst, in_dst_gap),
        whole_seconds_between(in_dst_gap, before_dst),
        month_of(in_dst_gap),
    ]
    assert spark.range(1).select(columns).first() == (
        Decimal("3600.5"),
        -3601,
        datetime(2024, 3, 1).date(),
    )
