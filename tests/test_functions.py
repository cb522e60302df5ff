from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StringType, StructType

from doseflow.functions.ages import age_band, parse_integer
from doseflow.functions.days import days_until, dose_day, weekday_name, weekday_number
from doseflow.functions.json_text import quote_numbers, with_parsed_json
from tests.builders import create_dataframe
from tests.comparing import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Provide a function that evaluates an expression on column `x` and maps inputs to results."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, inputs, data_type="string"):
        input_df = create_dataframe(
            spark, [(value,) for value in inputs], f"x {data_type}"
        ).repartition(1)
        return dict(collect_tuples(input_df.withColumn("result", expression)))

    return evaluate_expression


def test_parse_integer_accepts_only_whole_32_bit_numbers(evaluate):
    valid_cases = {
        "34": 34,
        " 34 ": 34,
        "34.00": 34,
        "+7": 7,
        "-1": -1,
        "0000000000007": 7,
    }
    boundary_cases = {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        [None, "", "30.5", "34.", ".0", "1e1", "\t3", "3\n", "2147483648", "٣"]
    )
    expected = valid_cases | boundary_cases | invalid_cases
    assert evaluate(parse_integer("x"), expected) == expected


def test_age_band_boundaries_are_12_18_and_60(evaluate):
    expected = {
        -1: "Crianças (0-11)",
        11: "Crianças (0-11)",
        12: "Adolescentes (12-17)",
        17: "Adolescentes (12-17)",
        18: "Adultos (18-59)",
        59: "Adultos (18-59)",
        60: "Idosos (60+)",
        999: "Idosos (60+)",
        None: "Não Informado",
    }
    assert evaluate(age_band("x"), expected, "int") == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_dose_day_returns_utc_date_regardless_of_session_time_zone(
    evaluate, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        "2025-01-05": date(2025, 1, 5),
        "2025-01-05 23:59": date(2025, 1, 5),
        "2025-01-05T00:00:00.1234567891Z": date(2025, 1, 5),
        "2025-01-05T20:59:59-03:00": date(2025, 1, 5),
        "2025-01-05T21:00-03:00": date(2025, 1, 6),
        "2025-01-01T05:29:59.9+05:30": date(2024, 12, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    assert evaluate(dose_day("x"), expected) == expected


def test_dose_day_returns_null_for_unsupported_formats_and_invalid_dates(evaluate):
    bad_formats = [
        None,
        "",
        "2025",
        "2025-1-5",
        "05/01/2025",
        " 2025-01-05",
        "2025-01-05\n",
    ]
    bad_suffixes = [
        f"2025-01-05{suffix}"
        for suffix in ("T", "Z", "T10", " 10:00-03", "T10:00 Z", "t10:00")
    ]
    out_of_range = [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-01-05T24:00",
        "2025-01-05T10:60",
    ]
    expected = dict.fromkeys(
        [*bad_formats, *bad_suffixes, *out_of_range, "2025-02-30T10:00-03:00"]
    )
    assert evaluate(dose_day("x"), expected) == expected


def test_weekdays_start_on_sunday(evaluate):
    names = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]
    expected = {
        date(2025, 1, 5 + offset): name for offset, name in enumerate(names)
    } | {None: None}
    assert evaluate(weekday_name(weekday_number("x")), expected, "date") == expected


def test_days_until_uses_utc_arrival_date(evaluate):
    arrival_times = [
        datetime(2025, 1, 2, 0, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    utc_times = [ts.replace(tzinfo=timezone.utc) for ts in arrival_times]
    delays = evaluate(days_until("x", lit(date(2025, 1, 1))), utc_times, "timestamp")
    assert delays == {ts: (ts.date() - date(2025, 1, 1)).days for ts in arrival_times}


def test_json_parsing_requires_single_complete_value_matching_schema(spark):
    # The invalid JSON strings are synthetic.
    invalid_json = [
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]]',
        "[],[]",
        '{"a": 1}',
        '[{"a": 1}, 2]',
    ]
    nonstandard_json = [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1},]',
        "",
        None,
    ]
    suffixes = [
        '],"complete":true} <html>',
        '],"x":[',
        "]}} x",
        ']},"x":{"y":[',
        ']},"content":{"y":[[]',
    ]
    invalid_json += [f"[]{suffix}" for suffix in suffixes]
    valid_cases = {' [{"a": 1}, {"A": 2}]\n': (("1",), (None,)), "[]": ()}
    expected = dict.fromkeys(invalid_json + nonstandard_json) | valid_cases
    input_df = create_dataframe(spark, [(text,) for text in expected], "text string")
    schema = ArrayType(StructType().add("a", "string"))
    assert (
        dict(collect_tuples(with_parsed_json(input_df, "parsed", col("text"), schema)))
        == expected
    )


def test_quote_numbers_preserves_precision_and_leaves_strings_unchanged(spark):
    numbers = [30130010.0, -12345678.25, 0.0005, 9999999.5, 34.0, 10**20, 1.12345678901]
    strings = ["12345678.0,", 'x":12345678.0}', "ends with \\", 'é"\\' * 100_000]
    values = [*numbers, *strings, *numbers]
    input_df = create_dataframe(
        spark, [(json.dumps(values),), ("[0.0005]",), ("[012345678.0]",)], "text string"
    )
    parsed_df = with_parsed_json(
        input_df, "parsed", quote_numbers(col("text")), ArrayType(StringType())
    )
    assert collect_tuples(parsed_df, "parsed") == [
        (tuple(map(str, values)),),
        (("0.0005",),),
        (None,),
    ]
