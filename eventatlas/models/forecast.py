"""One-week-ahead forecasts of each province's intensity.

Intensity is dominated by a few widely reported one-off events, while event counts are stable. The
model therefore applies exponential smoothing to weekly counts and converts the level to intensity:

    forecast = per_event * max(level - discount, 0)

The discount shifts sparse series towards their median, which minimises absolute error. Parameters
are chosen by a grid search over the training weeks, run as a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, explode, expr, lit, try_divide

from eventatlas.config import ROLLING_WEEKS
from eventatlas.functions.dates import date_literal
from eventatlas.plans.scoring import load_scored_events
from eventatlas.plans.series import fill_missing_weeks, aggregate_by_week

TEST_WEEKS = 12

# Parameter grid: weight of the latest week, share of the mean event intensity, and discount.
SMOOTHING_GRID = (0.05, 0.12, 0.25, 0.4, 0.6, 0.8)
SHARE_GRID = (0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 1.0)
DISCOUNT_GRID = (0.0, 0.5, 1.0)

_LEVEL_SQL = """
    aggregate(history, 0D, (level, events) -> (1 - smoothing) * level + smoothing * events)
    / (1 - pow(1 - smoothing, size(history)))
"""
_FORECAST_SQL = "per_event * greatest(level - discount, 0D)"


def _explode_values(values: Sequence[float]) -> Column:
    return explode(lit(list(values)))


def fit_forecast(train_df: DataFrame) -> dict[str, float]:
    """Return the parameters that minimise mean absolute error on weeks with a count `history`."""
    per_event = (
        train_df.agg(try_divide(F.sum("intensity"), F.sum("events"))).first()[0] or 0.0
    )
    default_params = {
        "smoothing": SMOOTHING_GRID[0],
        "per_event": per_event,
        "discount": 0.0,
    }
    best = (
        train_df.filter("size(history) > 0")
        .withColumn("smoothing", _explode_values(SMOOTHING_GRID))
        .selectExpr("intensity", "smoothing", f"{_LEVEL_SQL} AS level")
        .withColumn(
            "per_event", _explode_values([share * per_event for share in SHARE_GRID])
        )
        .withColumn("discount", _explode_values(DISCOUNT_GRID))
        .groupBy(*default_params)
        # Cast to single precision so that summation order does not affect ties.
        .agg(expr(f"float(avg(abs({_FORECAST_SQL} - intensity))) AS error"))
        .orderBy("error", *default_params)
        .first()
    )
    return {name: best[name] for name in default_params} if best else default_params


def backtest_forecast(
    scored_events: DataFrame, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Return forecasts, actuals and a four-week mean baseline for the last complete weeks.

    The last observed week is excluded as incomplete. Weeks before the test weeks are training data.
    """
    weekly, observed_weeks = aggregate_by_week(scored_events, "province_name")
    weeks = observed_weeks[:-1]
    is_training = col("week") <= date_literal(max(weeks[:-test_weeks], default=None))
    province_window = Window.partitionBy("province_name").orderBy("week_no")
    eligible = weekly.join(
        weekly.filter(is_training).select("province_name"), "province_name", "semi"
    )
    series = fill_missing_weeks(eligible, ["province_name"], weeks).withColumns(
        {
            "history": collect_list("events").over(
                province_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "baseline": avg("intensity").over(
                province_window.rowsBetween(-ROLLING_WEEKS, -1)
            ),
        }
    )
    params = fit_forecast(series.filter(is_training))
    return (
        series.filter(~is_training)
        .withColumns({name: lit(value) for name, value in params.items()})
        .withColumn("level", expr(_LEVEL_SQL))
        .selectExpr(
            "province_name",
            "week",
            "intensity AS actual",
            "baseline",
            f"{_FORECAST_SQL} AS forecast",
        )
    )


def forecast_province_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each province's last twelve complete weeks, using only earlier weeks."""
    return backtest_forecast(load_scored_events(spark, data_dir))
