"""Test column expressions against plain Python references, using synthetic malformed inputs."""

import csv
import itertools
import re
from datetime import datetime

from pyspark.sql import functions as F

from meterworks.functions.csv_text import (
    has_open_quote,
    header_names,
    split_fields,
    unless_missing,
)
from meterworks.functions.numbers import (
    ceil_fraction,
    parse_number,
    parse_plain_integer,
    parse_whole_number,
)
from meterworks.functions.times import parse_time, seconds_between, time_bucket_start
from tests.builders import table


def apply(spark, function, values):
    return dict(
        table(spark, text=list(values))
        .select("text", function(F.col("text")))
        .collect()
    )


def parse_timestamp(text):
    try:
        if re.fullmatch(
            r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M", text, re.ASCII | re.IGNORECASE
        ):
            return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?",
            text,
            re.ASCII | re.IGNORECASE,
        ):
            return datetime.fromisoformat(text)
    except ValueError:
        pass
    return None


def test_parse_time_supports_us_and_iso_formats(spark):
    expected = {
        "03/11/2018 02:30:00 AM": datetime(2018, 3, 11, 2, 30),
        "01/07/2018 12:00:00 AM": datetime(2018, 1, 7),
        "1/7/2018 12:00:01 pm": datetime(2018, 1, 7, 12, 0, 1),
        "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
        "2016-02-29t23:00:00.5": datetime(2016, 2, 29, 23, 0, 0, 500_000),
        "02/29/2018 01:00:00 PM": None,
        "01/01/0000 01:00:00 PM": None,
        "2018-01-05": None,
        "2018": None,
        "": None,
        None: None,
    }
    assert apply(spark, parse_time, expected) == expected


def test_parse_time_matches_reference_for_single_character_edits(spark):
    originals = [
        "01/05/2018 08:10:20 AM",
        "10/20/2018 12:50:50 PM",
        "3/9/2018 9:05:00 pm",
        "2018-02-20 20:10:50.12345",
    ]
    mutations = {
        text[:index] + character + text[index + num_replaced :]
        for text in originals
        for index in range(len(text) + 1)
        for num_replaced in (0, 1)
        for character in ["", *"012346 9/:-+.TtZAPp\n\t：٣"]
    }
    assert apply(spark, parse_time, mutations) == {
        text: parse_timestamp(text) for text in mutations
    }


def test_daylight_saving_does_not_affect_durations_or_time_buckets(spark):
    times_df = table(
        spark, start=["2018-03-11 02:31:00"], end=["2018-03-11 03:05:00.25"]
    )
    start = parse_time(F.col("start"))
    end = parse_time(F.col("end"))
    assert tuple(
        times_df.select(
            seconds_between(start, end),
            time_bucket_start(start),
            time_bucket_start(start, 15),
        ).first()
    ) == (
        2040.25,
        datetime(2018, 3, 11, 2),
        datetime(2018, 3, 11, 2, 30),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {".8": 0.8, "+6": 6.0, " 1.25e1 ": 12.5, "5.": 5.0, "-0": 0.0}
    invalid = [
        "inf",
        "NaN",
        "1e999",
        "$12",
        "1,204.50",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        ".",
        "",
        "１",
    ]
    assert apply(spark, parse_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_integer_parsing_is_exact_and_never_truncates(spark):
    valid = {
        "001": 1,
        " -2.0 ": -2,
        "3.": 3,
        "1.5e1": 15,
        "1200e-2": 12,
        ".0": 0,
        "0e999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "17.5",
        "2.0000000000000000000000001",
        "0.9999999999999999999",
        "1e-999999999",
        "1e19",
        str(2**63),
        "x",
        "",
    ]
    assert apply(spark, parse_whole_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }
    assert apply(spark, parse_plain_integer, [" +7", "7.0", "7e0"]) == {
        " +7": 7,
        "7.0": None,
        "7e0": None,
    }


def test_ceil_fraction_rounds_up_without_floating_point_error(spark):
    assert apply(spark, lambda count: ceil_fraction(count, 0.07), [0, 1, 100, 101]) == {
        0: 0,
        1: 1,
        100: 7,
        101: 8,
    }


def test_csv_parsing_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert apply(spark, split_fields, lines) == {
        line: next(csv.reader([line])) for line in lines
    }
    expected_open_quote = {
        line: len(list(csv.reader([line, "next"]))) == 1 for line in lines
    }
    assert apply(spark, has_open_quote, lines) == expected_open_quote


def test_split_fields_handles_very_long_lines(spark):
    long_field = '"' + 'a"",' * 50_000 + '",b'
    many_fields = ",".join(['"a"'] * 50_000)
    assert apply(spark, split_fields, [long_field, many_fields]) == {
        long_field: ['a",' * 50_000, "b"],
        many_fields: ["a"] * 50_000,
    }


def test_header_names_ignore_case_quotes_and_byte_order_mark_but_not_spaces(spark):
    line = '\ufeff"Fare_Amount", PULocationID,'
    assert apply(spark, header_names, [line]) == {
        line: ["fare_amount", " pulocationid", ""]
    }


def test_null_tokens_require_exact_match(spark):
    assert apply(spark, unless_missing, ["", "N/A", "na", " NA"]) == {
        "": None,
        "N/A": None,
        "na": "na",
        " NA": " NA",
    }
