"""Test column expressions against hand-computed values, NumPy and pandas."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct

from orderloom import Settings
from orderloom.functions import dates
from orderloom.functions.geo import great_circle_km
from orderloom.functions.numbers import safe_divide, round_half_even
from orderloom.functions.parsing import (
    match_time_format,
    pad_zip,
    parse_amount,
    parse_time,
)
from orderloom.functions.rfm import quintile, quintile_ends, segment_label
from orderloom.sources.literals import create_literal_df


def assert_expression_results(spark, expression, expected):
    input_df = create_literal_df(
        spark, ({"text": text} for text in expected), "text string"
    )
    assert dict(input_df.select("text", expression).collect()) == expected


def test_parse_time_accepts_only_year_first_formats_by_default(spark, either_session):
    timestamp = datetime(2024, 3, 30, 23, 30, 5)
    valid = {
        "2024-03-30 23:30:05": timestamp,
        "2024-03-30T23:30:05": timestamp,
        "\x0b 2024-03-30 23:30:05\r\n": timestamp,
        "2024-03-30 23:30:05.999": timestamp,
        "2024-03-30 23:30": timestamp.replace(second=0),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        *(
            None,
            "",
            "N/A",
            "now",
            "epoch",
            "2024",
            "30/03/2024 23:30",
            "2024-03-30  23:30:05",
        ),
        *("2023-02-29", "0000-00-00 00:00:00", "0000-01-01", "2024-03-30 24:00:00"),
        *("2024-03-30 23:59:60", "\xa02024-03-30", "2024-03-30\x85", "\x012024-03-30"),
    ]
    assert_expression_results(spark, parse_time("text"), valid | dict.fromkeys(invalid))


def test_custom_time_formats_are_tried_in_order_and_must_match_exactly(
    spark, either_session
):
    formats = (
        "yyyy-MM-dd'T'HH:mm:ssZ",
        "dd/MM/yyyy HH:mm",
        "MM/dd/yyyy HH:mm",
        "dd.MM.yyyy",
    )
    valid = {
        " 2024-03-30T23:30:05Z\n": (datetime(2024, 3, 30, 23, 30, 5), 1),
        "03/04/2023 10:00": (datetime(2023, 4, 3, 10), 2),
        "01/31/2023 10:00": (datetime(2023, 1, 31, 10), 3),
        "29.02.2024": (datetime(2024, 2, 29), 4),
    }
    invalid = [
        None,
        "2024-03-30",
        "2024-03-30t23:30:05z",
        "3/4/2023 10:00",
        "29.02.2023",
    ]
    invalid += ["01x02x2024", "01.01.0000", "01/01/2023 24:00"]
    time_and_format = struct(
        parse_time("text", formats), match_time_format("text", formats)
    )
    assert_expression_results(
        spark, time_and_format, valid | dict.fromkeys(invalid, (None, None))
    )
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        parse_time("text", ["dd/MM/yy"])


def test_parse_amount_rounds_to_cents_half_away_from_zero(spark, either_session):
    valid = {
        "129.90": "129.90",
        " 7\t": "7",
        "+3.": "3",
        ".125": "0.13",
        "-0.005": "-0.01",
        "1.005E1": "10.05",
        "5e-3": "0.01",
        "0e99": "0",
        "1e-999999999": "0",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "9999999999999999.99": "9999999999999999.99",
        "9999999999999999.995": "1e16",
        "-9.999999999999999999e15": "-1e16",
    }
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "NaN",
        "inf",
        "$5",
        "1e16",
        "1e999",
        "1d",
        "0x10",
        "١٢",
    ]
    invalid += ["10000000000000000.000999999999", "99999999999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_expression_results(
        spark, parse_amount("text"), expected | dict.fromkeys(invalid)
    )


def reference_parse_amount(text):
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < 10**16
        else None
    )


def test_parse_amount_matches_python_decimal_on_random_input(spark, either_session):
    rng = random.Random(4)
    inputs = {
        "".join(rng.choices("0015599..eE+- ,", k=rng.randrange(9)))
        for _ in range(20_000)
    }
    assert_expression_results(
        spark,
        parse_amount("text"),
        {text: reference_parse_amount(text) for text in inputs},
    )


def reference_parse_timestamp(text):
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_parse_time_accepts_only_valid_dates_and_times(spark, either_session):
    date_parts = itertools.product(
        (1, 1582, 1900, 2000, 9999), (0, 2, 10, 13), (0, 10, 29, 31)
    )
    times = ("00:00:00", "23:59:59", "25:00:00", "12:60:00", "12:00:60")
    inputs = [
        f"{y:04}-{m:02}-{d:02} {time}" for y, m, d in date_parts for time in times
    ]
    assert_expression_results(
        spark,
        parse_time("text"),
        {text: reference_parse_timestamp(text) for text in inputs},
    )


def test_pad_zip_pads_without_truncating_or_trimming(spark):
    expected = {
        "1210": "01210",
        "012100": "012100",
        " 12": "00 12",
        "": "00000",
        None: None,
    }
    assert_expression_results(spark, pad_zip("text", 5), expected)


def test_date_arithmetic_ignores_session_time_zone(spark, either_session):
    dst_gap = dates.timestamp_ntz_literal(datetime(2024, 3, 30, 23, 30))
    year_end = dates.timestamp_ntz_literal(datetime(2023, 12, 31, 23, 59, 59))
    cases = [
        (
            dates.full_days_between(
                dst_gap, dates.timestamp_ntz_literal(datetime(2024, 3, 31, 23, 30))
            ),
            1,
        ),
        (
            dates.full_days_between(
                dst_gap, dates.timestamp_ntz_literal(datetime(2024, 3, 31, 23, 29, 59))
            ),
            0,
        ),
        (dates.add_days(dst_gap, -30), datetime(2024, 2, 29, 23, 30)),
        (dates.day_number(dst_gap) - dates.day_number(year_end), 90),
        (dates.month_number(dst_gap) - dates.month_number(lit("2023-12")), 3),
        (dates.month_label(dates.month_number(year_end)), "2023-12"),
        (
            dates.month_end(dates.month_number(dst_gap) - 1),
            datetime(2024, 2, 29, 23, 59, 59),
        ),
    ]
    expressions, expected = zip(*cases)
    assert tuple(spark.range(1).select(*expressions).first()) == expected


@pytest.mark.parametrize("places", [2, 4])
def test_round_half_even_matches_numpy(spark, places):
    scale = 10.0 ** (places + 1)
    rounded_df = spark.range(-20_000, 20_000).select(
        round_half_even(col("id") / scale, places)
    )
    expected = np.round(np.arange(-20_000, 20_000) / scale, places)
    assert [value for (value,) in rounded_df.collect()] == expected.tolist()


def test_safe_divide_by_zero_returns_null(spark, either_session):
    assert spark.range(1).select(safe_divide(lit(1), "id")).first()[0] is None


def test_quintiles_match_pandas_qcut(spark):
    ranks_df = spark.range(1, 120).select(
        "id", explode(sequence(lit(1), "id")).alias("rank")
    )
    quintile_col = quintile(col("rank"), quintile_ends(col("id")))
    by_size = itertools.groupby(
        sorted(ranks_df.select("*", quintile_col).collect()), lambda row: row.id
    )
    for size, rows in by_size:
        expected = (
            pd.qcut(np.arange(1, size + 1), 5, labels=False) + 1 if size > 1 else [1]
        )
        assert [row[2] for row in rows] == list(expected), size


def test_every_rfm_score_combination_maps_to_one_segment(spark):
    score_cols = ("R_score", "F_score", "M_score")
    combinations = (
        dict(zip(score_cols, scores))
        for scores in itertools.product(range(1, 6), repeat=3)
    )
    scores_df = create_literal_df(
        spark, combinations, "R_score int, F_score int, M_score int"
    )
    assert Counter(
        label for (label,) in scores_df.select(segment_label()).collect()
    ) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New / Promising": 20,
        "At Risk (High Value)": 8,
        "At Risk": 22,
        "Lost / Hibernating": 8,
        "Needs Attention": 40,
    }


def test_great_circle_distances(spark):
    point_pairs = [
        (12.5, 40.0, 12.5, 40.0),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 10.0, -30.0, -170.0),
    ]
    distances_df = spark.range(1).select(
        [great_circle_km(*map(lit, coords)) for coords in point_pairs]
    )
    expected = [0, 6371 * np.pi / 180, 6371 * np.pi]
    assert list(distances_df.first()) == pytest.approx(expected, rel=1e-7, abs=0)


@pytest.mark.parametrize(
    "fields",
    [
        {"churn_window_days": -1},
        {"valid_statuses": ()},
        {"valid_statuses": "delivered"},
        {"lifespan_years": 0},
        {"snapshot": datetime(2024, 1, 1, tzinfo=UTC)},
    ],
)
def test_invalid_settings_are_rejected(fields):
    with pytest.raises(ValueError):
        Settings(**fields)
