"""Predict the probability that an area's next 30 days are labelled as trending up.

Intensity tends to revert to the area's mean, rising after a low period and falling after a high
one. A logistic regression learns this from all earlier periods of all areas.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, desc, floor, lag, lit, log1p, when

from eventatlas.config import PERIOD_DAYS
from eventatlas.functions.dates import date_literal
from eventatlas.functions.events import classify_trend
from eventatlas.functions.nesting import collect_sorted_map
from eventatlas.functions.numbers import round_half_even
from eventatlas.plans.periods import aggregate_by_day
from eventatlas.plans.scoring import load_scored_events, sum_aggregates
from eventatlas.sources.workspace import materialise_with_metrics

FEATURES = (
    "last_intensity",
    "last_events",
    "recent_events",
    "usual_intensity",
    "usual_events",
    "was_silent",
)

# Light regularisation keeps the coefficients finite when a small sample is perfectly separable.
REG_PARAM = 1e-3


def build_period_features(
    scored_events: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Build the `rose` label and lagged `FEATURES` for each of an area's periods after its first.

    `periods_ago` is 0 for the current period.
    """
    daily, earliest, latest = aggregate_by_day(scored_events, "pcode")
    max_periods_ago = (latest - earliest).days // period_days if latest else 0
    periods_ago = floor(
        datediff(date_literal(latest), "event_date") / period_days
    ).cast("int")
    totals_by_period = collect_sorted_map(
        "periods_ago", "struct(intensity, events)"
    ).alias("seen")
    periods = (
        sum_aggregates(daily, "pcode", periods_ago.alias("periods_ago"))
        .withColumn("intensity", round_half_even("intensity", 2))
        .groupBy("pcode")
        .agg(totals_by_period, F.max("periods_ago").alias("debut"))
        .selectExpr("*", f"explode(sequence(0, {max_periods_ago})) AS periods_ago")
        .selectExpr(
            "pcode",
            "periods_ago",
            "debut",
            "nvl(try_element_at(seen, periods_ago).intensity, 0) AS intensity",
            "nvl(try_element_at(seen, periods_ago).events, 0) AS events",
        )
    )
    area_window = Window.partitionBy("pcode").orderBy(desc("periods_ago"))
    history_window = area_window.rowsBetween(Window.unboundedPreceding, -1)
    features = periods.withColumn(
        "previous", lag("intensity").over(area_window)
    ).withColumns(
        {
            "rose": classify_trend("intensity", "previous") == "up",
            "last_intensity": log1p("previous"),
            "last_events": log1p(lag("events").over(area_window)),
            "recent_events": log1p(avg("events").over(area_window.rowsBetween(-3, -1))),
            "usual_intensity": log1p(avg("intensity").over(history_window)),
            "usual_events": log1p(avg("events").over(history_window)),
            "was_silent": col("previous") == 0,
        }
    )
    return features.filter("periods_ago < debut").select(
        "pcode", "periods_ago", "rose", *FEATURES
    )


def predict_rise(scored_events: DataFrame) -> DataFrame:
    """Return each area's current `rose` label and its probability given only earlier periods."""
    is_training = col("periods_ago") > 0
    label = col("rose").cast("double")
    periods, metrics = materialise_with_metrics(
        build_period_features(scored_events), rate=avg(when(is_training, label))
    )
    if metrics["rate"] in (None, 0.0, 1.0):
        base_rate = 0.5 if metrics["rate"] is None else metrics["rate"]
        return periods.filter(~is_training).select(
            "pcode", "rose", lit(base_rate).alias("probability")
        )

    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(periods)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REG_PARAM, tol=1e-3, predictionCol="probability"
    )
    model = regression.fit(examples.filter(is_training).withColumn("label", label))
    return model.transform(examples.filter(~is_training)).select(
        "pcode", "rose", "probability"
    )


def predict_district_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's probability of trending up in the current 30 days, with the outcome."""
    return predict_rise(load_scored_events(spark, data_dir))
