from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_dicts, make_df, settings
from tillflow.functions import amounts, parsing, text, times


def assert_function_results(spark, function, input_type, cases):
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    df = make_df(
        spark,
        f"n int, given {input_type}",
        [(n, value) for n, (value, _) in enumerate(cases)],
    )
    results = collect_dicts(df.withColumn("result", function(F.col("given"))), "n")
    assert [(row["given"], row["result"]) for row in results] == cases


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_is_missing_matches_only_null_and_exact_placeholders(spark):
    cases = {None: True, "": True, "null": True, "NULL": False, " ": False}
    assert_function_results(spark, text.is_missing, "string", cases)


def test_lookup_key_trims_control_characters_but_not_unicode_spaces(spark):
    cases = {"\t A  B\x00\n": "A  B", " A　": " A　", "  ": "", None: None}
    assert_function_results(spark, text.lookup_key, "string", cases)


def test_strips_single_uppercase_cancel_prefix(spark):
    cases = {"C1": "1", "CC1": "C1", "c1": "c1", "1\nC": "1\nC", "": "", None: None}
    assert_function_results(spark, text.strip_cancel_prefix, "string", cases)


def test_parse_int(spark, either_mode):
    valid_cases = {"+5": 5, "03": 3, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid_inputs = [" 3", "3\n", "3.0", "1e2", "2147483648", "٣", "+", "", None]
    assert_function_results(
        spark, parsing.parse_int, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_price(spark, either_mode):
    valid_cases = {
        "+2": Decimal(2),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "999999999.99995": Decimal(10**9),
        "1.00004" + "9" * 60: Decimal(1),
    }
    invalid_inputs = ["1234567890", ".5", "5.", "3,40", "1e2", "NaN", "2 ", "", None]
    assert_function_results(
        spark,
        parsing.parse_price,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_timestamp(spark, either_mode):
    valid_cases = {
        "2023-03-12 02:30:00": utc(2023, 3, 12, 2, 30),
        "2024-2-29 3:4:5": utc(2024, 2, 29, 3, 4, 5),
        "3/7/2023 9:05": utc(2023, 3, 7, 9, 5),
        "12/31/1500 23:59": utc(1500, 12, 31, 23, 59),
    }
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "13/1/2023 9:05",
        "3/7/23 9:05",
        "3/7/2023 9:05:00",
        "2023-03-07",
        " 2023-03-07 09:05:00",
        None,
    ]
    assert_function_results(
        spark,
        parsing.parse_timestamp,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_convert_timestamp(spark):
    assert_function_results(
        spark, lambda c: times.convert_timestamp(c, "seconds"), "long", {-2: at(-2000)}
    )
    assert_function_results(
        spark, lambda c: times.convert_timestamp(c, "millis"), "long", {1500: at(1500)}
    )
    cases = {"02.01.2023 10:30": utc(2023, 1, 2, 10, 30), "soon": None}
    assert_function_results(
        spark, lambda c: times.convert_timestamp(c, "dd.MM.yyyy HH:mm"), "string", cases
    )


def test_timestamps_are_floored_and_formatted_in_utc(spark):
    assert_function_results(
        spark,
        times.window_start,
        "long",
        {59_999: at(0), 60_000: at(60_000), -1: at(-60_000)},
    )
    date_cases = {at(0): date(1970, 1, 1), at(-0.001): date(1969, 12, 31)}
    assert_function_results(spark, times.utc_date, "timestamp", date_cases)
    assert_function_results(
        spark,
        times.iso_instant,
        "timestamp",
        {utc(2023, 3, 12, 2, 30): "2023-03-12T02:30:00Z"},
    )


def test_placeholder_label_is_balanced_and_deterministic(spark):
    labels_df = spark.range(2000).select(
        amounts.placeholder_label("id").alias("a"),
        amounts.placeholder_label("id", seed=1).alias("b"),
    )
    positive_rate, agreement_rate = labels_df.agg(
        F.avg("a"), F.expr("avg(int(a = b))")
    ).first()
    assert positive_rate == pytest.approx(
        0.5, abs=0.05
    ) and agreement_rate == pytest.approx(0.5, abs=0.05)
    assert labels_df.collect() == labels_df.coalesce(1).collect()
