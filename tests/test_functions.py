"""Test column expressions for money, wall-clock time and CSV field parsing."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.building import csv_line, collect_records, sale
from tillhouse.functions import clock, fields, money
from tillhouse.schemas import TILL_FILE
from tillhouse.sources.literals import create_literal_df


def evaluate(spark, expression, schema, *rows):
    df = create_literal_df(spark, rows, schema)
    return [
        row["value"] for row in collect_records(df.select(expression.alias("value")))
    ]


def test_to_roubles_is_exact_beyond_double_precision(spark):
    amounts = evaluate(
        spark, money.to_roubles(col("kop")), "kop long", [2**53 + 1], [-1]
    )
    assert amounts == [Decimal("90071992547409.93"), Decimal("-0.01")]


def test_mean_rounds_half_up_and_is_null_for_zero_count(spark):
    mean = money.mean_roubles(col("kop"), col("n"))
    just_under_half = [10**12 // 2 - 1, 10**12]
    means = evaluate(spark, mean, "kop long, n long", [201, 2], just_under_half, [5, 0])
    assert means == [Decimal("1.01"), Decimal("0.00"), None]


def test_clock_functions_ignore_session_time_zone_dst_gap(spark):
    schema = "before timestamp_ntz, skipped timestamp_ntz"
    row = [datetime(2026, 9, 5, 23, 59, 59, 999_500), datetime(2026, 9, 6, 0, 30)]

    def evaluate_on_row(expression):
        return evaluate(spark, expression, schema, row)[0]

    assert evaluate_on_row(clock.hour_start("skipped")) == datetime(2026, 9, 6)
    assert evaluate_on_row(clock.hour_label("skipped")) == "2026-09-06T00"
    assert evaluate_on_row(clock.is_on_date("skipped", date(2026, 9, 6)))
    assert not evaluate_on_row(clock.is_on_date("before", date(2026, 9, 6)))
    assert evaluate_on_row(clock.clock_hours_between("before", "skipped")) == 1
    assert evaluate_on_row(clock.millis_between("before", "skipped")) == 1_800_000
    assert evaluate_on_row(clock.millis_between("skipped", "before")) == -1_800_000


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("type_name", "fitting", "misfits"),
    [
        (
            "int",
            {"+07": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "1\n", "1.0", "٣", "-"],
        ),
        (
            "bigint",
            {"2147483648": 2**31},
            ["9223372036854775808", "1e3", "1L", "1 1", "\x7f1"],
        ),
        ("double", {"1.": 1.0, "-.5": -0.5}, [".", "1e3", "NaN", "1.2.3"]),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t", " true"]),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024-2-9", "2024"]),
        (
            "timestamp_ntz",
            {"2026-09-06 00:30:00.001": datetime(2026, 9, 6, 0, 30, 0, 1000)},
            [
                "2026-09-06 24:00:00.000",
                "2026-09-06T00:30:00.001",
                "2026-09-06 00:30:00",
            ],
        ),
        ("string", {' "a" ': ' "a" '}, []),
    ],
)
def test_parse_field_returns_null_unless_text_strictly_matches_type(
    spark, type_name, fitting, misfits
):
    expected = fitting | dict.fromkeys([*misfits, "", None])
    parsed = fields.parse_field(col("text"), type_name)
    assert evaluate(spark, parsed, "text string", *zip(expected)) == list(
        expected.values()
    )


def test_fast_schema_check_rejects_malformed_lines(spark):
    overrides = [
        {},
        {"event_ts": "2026-02-30 10:00:00.000"},
        {"line_no": 2**31},
        {"quantity": "1,"},
    ]
    lines = [[csv_line(sale(1) | override)] for override in overrides]
    results = evaluate(
        spark, fields.matches_schema_fast(col("line"), TILL_FILE), "line string", *lines
    )
    assert results == [True, False, False, False]
