import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col

from eventatlas.config import BoundingBox, Scope
from eventatlas.functions import dates
from eventatlas.functions.events import in_box, classify_trend
from eventatlas.functions.numbers import rolling_mean, round_half_even


def evaluate_column(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-4000, 4001) / 1000
    rounded = evaluate_column(
        spark, "x double", [(float(x),) for x in values], round_half_even("x", 2)
    )
    assert rounded == values.round(2).tolist()
    assert all(math.copysign(1, x) == 1 for x in rounded if x == 0)


def test_parses_only_valid_yyyymmdd_date_keys(spark):
    valid = {
        20240229: date(2024, 2, 29),
        19250101: date(1925, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        0,
        202403,
        2024031,
        20230229,
        20240400,
        20231301,
        20240001,
        120240101,
        -20240101,
    ]
    keys = [(key,) for key in [*valid, *invalid]]
    parsed = evaluate_column(spark, "key long", keys, dates.try_parse_date_key("key"))
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_week_starts_on_monday(spark):
    days = [(date(2025, 1, 5),), (date(2025, 1, 6),)]
    weeks = evaluate_column(spark, "day date", days, dates.week_start("day"))
    assert weeks == [date(2024, 12, 30), date(2025, 1, 6)]


def test_arrival_dates_are_in_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    results = evaluate_column(
        spark, "at timestamp", [(ts,) for ts in timestamps], dates.utc_date("at")
    )
    assert results == [ts.date() for ts in timestamps]


def test_trend_thresholds_are_exclusive(spark):
    cases = {
        (0.0, 0.0): "flat",
        (1.0, 0.0): "up",
        (115.0, 100.0): "flat",
        (116.0, 100.0): "up",
        (85.0, 100.0): "flat",
        (84.0, 100.0): "down",
    }
    labels = evaluate_column(
        spark, "now double, before double", list(cases), classify_trend("now", "before")
    )
    assert labels == list(cases.values())


def test_bounding_box_is_inclusive(spark):
    points = [
        (-11.0, 95.0),
        (6.0, 141.0),
        (6.01, 141.0),
        (math.nan, 100.0),
        (None, 100.0),
    ]
    inside = evaluate_column(
        spark,
        "actiongeo_lat double, actiongeo_long double",
        points,
        in_box(BoundingBox()),
    )
    assert [bool(flag) for flag in inside] == [True, True, False, False, False]


@pytest.mark.parametrize(
    ("min_rows", "expected"),
    [(1, [10, 15, 20, 25, 35]), (4, [None, None, None, 25, 35])],
)
def test_rolling_mean_uses_row_based_window_across_gaps(spark, min_rows, expected):
    weekly_rows = [(1, 10), (2, 20), (3, 30), (5, 40), (6, 50)]
    mean_col = rolling_mean("value", Window.orderBy(col("week")), 4, min_rows)
    assert (
        evaluate_column(spark, "week int, value int", weekly_rows, mean_col) == expected
    )


def test_scope_lookback_uses_calendar_months():
    assert Scope(run_date=date(2026, 6, 11)).first_day == date(2024, 6, 11)
    assert Scope(run_date=date(2024, 2, 29)).first_day == date(2022, 2, 28)
    assert Scope(run_date=date(2026, 1, 31), months=2).first_day == date(2025, 11, 30)


@pytest.mark.parametrize(
    "settings", [{"families": ()}, {"families": ("1",)}, {"months": -1}]
)
def test_scope_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Scope(**settings)
