"""Tests for column expressions using hand-picked inputs."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from docketry.frames import from_records
from docketry.functions import cells, numbers, text, times
from docketry.functions import json_values as J

TEXT_CASES = {
    text.trim: {"\u3000\xa0a b\t\r\n": "a b", "\u200ba": "\u200ba", "": ""},
    text.trim_end: {" Acme \t\xa0": " Acme"},
    text.name_key: {"Zoë & Co., L.L.P.": "zocollp", "\u212a": ""},
    text.claim_key: {"ab-12 c": "AB12C", "TBD": None, "١٢": None},
    text.reason_key: {" Suit\xa0\tFILED\n": "suit filed", "ÉTÉ": "ÉtÉ"},
    text.camel_case: {
        "Claim Set Up Start Date": "claimSetUpStartDate",
        "Claim SetUp StartDate": "claimSetupStartdate",
        "Duplicate/Exclusion Comments": "duplicateexclusionComments",
        " Tier 1a  ID# ": "tier1aId",
        "Follow\tUp": "followup",
        "???": "",
    },
    numbers.to_double: {
        "\xa0+1.5e3 ": 1500.0,
        ".5": 0.5,
        "5.": 5.0,
        "3d": None,
        "NaN": None,
        "1e999": None,
        "": None,
    },
    numbers.rounded: {
        "2.5": 3,
        "-2.5": -3,
        "0e99": 0,
        "1e-999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0x1p3": None,
    },
    numbers.truncated: {
        "200.9": 200,
        "-0.9": 0,
        "1700000000.9999999999": 1_700_000_000,
        "1e30": None,
    },
    numbers.whole: {"7.0": 7, "7e2": 700, "7.5": None, "9007199254740993": 2**53 + 1},
    cells.money: {
        "$1,250.50": 1250.5,
        " $ 2,400.75": 2400.75,
        "-$5": -5.0,
        "(5)": None,
        "100/300": None,
        "12d": None,
    },
    cells.wall_clock: {
        "2025-02-27T13:00:00Z": datetime(2025, 2, 27, 13),
        "2025-02-27 23:00:00.987-05:00": datetime(2025, 2, 27, 23),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        " 2/7/2025\n": datetime(2025, 2, 7),
        "2025-02-30": None,
        "2025-01-01T24:00": None,
        "2025-01-01Z": None,
        "2025-01-01T10:00.5": None,
        "0000-01-01": None,
        "NaT": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    df = from_records(spark, [{"text": value} for value in expected], "text string")
    assert dict(df.select("text", function(col("text"))).collect()) == expected


def test_whitespace_regex_matches_whitespace_list(spark):
    characters = [{"text": chr(code)} for code in range(1, 0x3100)]
    matched_df = from_records(spark, characters, "text string").filter(
        col("text").rlike(text.ANY_SPACE)
    )
    assert {row.text for row in matched_df.collect()} == set(text.WHITE_SPACE)


def test_parses_only_single_well_formed_json_object(spark):
    # These inputs are intentionally malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1,}',
        "{'a': 1}",
        "",
    ]
    unsupported = ['{"a": NaN}', '[{"a": 1}]', '"{}"', "null"]
    df = from_records(
        spark,
        [{"text": value} for value in [' {"a": 1}\n', *malformed, *unsupported]],
        "text string",
    )
    parsed_df = J.with_parsed_json(df, "text", J.shape(a="string")).filter(
        "parsed IS NOT NULL"
    )
    assert parsed_df.select("text", "parsed.a").collect() == [(' {"a": 1}\n', "1")]


def test_business_days_match_brute_force_count(spark):
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(24)]
    date_ranges = [
        {"start": start, "end": end} for start in days for end in days if start <= end
    ]
    input_df = from_records(spark, date_ranges, "start date, end date")
    result_df = input_df.select("*", times.business_days_between("start", "end"))
    for start, end, count in result_df.collect():
        assert count == sum(start < day <= end and day.weekday() < 5 for day in days)


def test_epoch_conversions_ignore_dst_and_do_not_overflow(spark):
    df = from_records(
        spark, [{"ts": 1_741_487_400}, {"ts": -1}, {"ts": 2**63 - 1}], "ts bigint"
    )
    timestamp = times.from_epoch("ts")
    assert df.select(
        timestamp,
        times.to_epoch(timestamp),
        times.month_of(timestamp),
        times.time_bucket("ts", 2**62),
    ).collect() == [
        (datetime(2025, 3, 9, 2, 30), 1_741_487_400, "2025-03", 0),
        (datetime(1969, 12, 31, 23, 59, 59), -1, "1969-12", -1),
        (None, None, None, 1),
    ]
