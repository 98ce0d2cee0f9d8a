"""Tests for cleaning dates, amounts and labels. All malformed values are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from subtally.functions.cleaning import (
    coerce_numeric,
    coerce_timestamp,
    normalize_label,
    parse_date,
    value_type,
)
from tests.support import create_df


def apply_to_values(spark, transform, values, data_type="string"):
    df = create_df(
        spark, f"value {data_type}", ([value] for value in values)
    ).repartition(2)
    return dict(df.select("value", transform(col("value"))).collect())


def generate_mutations(seeds, alphabet, n=4000):
    """Yield ``n`` strings, each up to three random edits away from one of ``seeds``."""
    rng = random.Random(1)
    for _ in range(n):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        yield text


def test_parse_date_accepts_only_valid_year_month_day(spark):
    valid = {
        "2025-01-05": date(2025, 1, 5),
        "2025-1-5": date(2025, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    invalid = [
        None,
        "",
        "junk",
        "2025",
        "2025-01",
        "2025-02-29",
        "0000-01-01",
        "12025-01-05",
        "05.01.2025",
    ]
    invalid += [
        "2025/01/05",
        "2025-01-05 10:30:00",
        "2025-01-5T",
        " 2025-01-05",
        "2025-01-05\n",
        "٢٠٢٥-01-05",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, parse_date, expected) == expected


def test_parse_date_matches_python_on_fuzzed_input(spark):
    def parse_with_python(text):
        parts = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
        try:
            return date(*map(int, parts.groups())) if parts else None
        except ValueError:
            return None

    texts = generate_mutations(
        ["2025-01-15", "2024-2-9", "0001-12-31"], "0129-+T: \t\n\x7fя"
    )
    expected = {text: parse_with_python(text) for text in texts}
    assert apply_to_values(spark, parse_date, expected) == expected


def test_coerce_timestamp_preserves_midnight_in_session_timezone_dst_gap(spark):
    actual = apply_to_values(
        spark, lambda column: coerce_timestamp(column, StringType()), ["2025-09-07"]
    )
    assert actual == {"2025-09-07": datetime(2025, 9, 7)}


def test_coerce_timestamp_falls_back_to_extra_formats(spark):
    def parse_with_extra_formats(column):
        return coerce_timestamp(
            column, StringType(), ["dd.MM.yyyy", "yyyy-MM-dd HH:mm:ss"]
        )

    expected = {
        "2025-1-5": datetime(2025, 1, 5),
        "07.09.2025": datetime(2025, 9, 7),
        "2025-01-05 10:30:00": datetime(2025, 1, 5, 10, 30),
        "5.1.2025": None,
        "05.01.2025 and more": None,
        "2025/01/05": None,
    }
    assert apply_to_values(spark, parse_with_extra_formats, expected) == expected


def test_coerce_timestamp_preserves_date_and_timestamp_values(spark):
    noon = datetime(2025, 1, 5, 12, 30)
    assert apply_to_values(
        spark,
        lambda c: coerce_timestamp(c, TimestampNTZType()),
        [noon],
        "timestamp_ntz",
    ) == {noon: noon}
    actual = apply_to_values(
        spark, lambda c: coerce_timestamp(c, DateType()), [noon.date()], "date"
    )
    assert actual == {noon.date(): datetime(2025, 1, 5)}


def test_coerce_numeric_rounds_to_cents_or_returns_null(spark):
    valid = {
        "19.99": "19.99",
        " \t19.99\r\n": "19.99",
        "-5": "-5",
        "+5.": "5",
        ".5": "0.5",
        "1e2": "100",
    }
    valid |= {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        "0.005": "0.01",
        "0" * 60 + "7": "7",
    }
    valid |= {
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e999": "0",
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "19,99",
        "$10",
        "30d",
        "1_000",
        "NaN",
        "inf",
        "1e",
        "\xa05",
        "٥",
    ]
    invalid += ["9999999999999999.995", "1e16", "1e2147483647", "1e99999999999"]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply_to_values(spark, coerce_numeric, expected) == expected


def test_coerce_numeric_matches_python_on_fuzzed_input(spark):
    def parse_with_python(text):
        if not re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        ):
            return None
        amount = Decimal(text)
        return (
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 10**16
            else None
        )

    expected = {
        text: parse_with_python(text)
        for text in generate_mutations(["24.505", "-9.9e1", " 59 "], "059.+-eEd, \x0b")
    }
    assert apply_to_values(spark, coerce_numeric, expected) == expected


def test_coerce_numeric_converts_nan_and_infinity_to_null(spark):
    actual = apply_to_values(
        spark, coerce_numeric, [1.005, 1e10, float("inf"), float("nan")], "double"
    )
    assert sorted(map(str, actual.values())) == [
        "1.01",
        "10000000000.00",
        "None",
        "None",
    ]


def test_normalize_label_fills_nulls_and_matches_python_upper_and_strip(spark):
    texts = ["active", "\tchurned\n", "\xa0a b\u3000", "\x1c\x85x\u2028", "", "  "]
    texts += ["straße", "активен", "\u200bx", "~ "]
    texts += generate_mutations(["app_open", " é "], " \t\xa0\x1f\x00~!я", n=1000)
    expected = {text: text.upper().strip() for text in texts} | {None: "UNKNOWN"}
    assert apply_to_values(spark, normalize_label, expected) == expected


def test_value_type_is_inferred_from_content(spark):
    expected = {
        None: "null",
        " -5 ": "integer",
        "9" * 40: "integer",
        "5.": "decimal",
        "1e2": "decimal",
    }
    expected |= dict.fromkeys(["", "NaN", "19,99", "30d"], "text")
    assert apply_to_values(spark, value_type, expected) == expected
