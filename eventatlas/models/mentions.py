"""Impute missing mention counts so that those events can still be scored.

Mentions grow with the article and source counts, so a log-log linear model fits well. Indicator and
interaction terms let the model fall back on one count when the other is missing.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from eventatlas.config import TRAINING_END
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics

FEATURE_EXPRS = (
    "log1p(nvl(numarticles, 0))",
    "log1p(nvl(numsources, 0))",
    "if(numarticles IS NULL, 1D, 0D)",
    "if(numsources IS NULL, 1D, 0D)",
    "if(numarticles IS NULL, log1p(nvl(numsources, 0)), 0D)",
    "if(numsources IS NULL, log1p(nvl(numarticles, 0)), 0D)",
)

# Minimal regularisation keeps the normal equations solvable when a feature is constant.
REG_PARAM = 1e-6


def fit_mentions_model(train_df: DataFrame) -> Column:
    """Fit the model and return its prediction as an expression over `numarticles` and `numsources`.

    Events with equal counts are aggregated into one weighted example, which gives the same fit.
    """
    examples, metrics = materialise_with_metrics(
        train_df.groupBy("numarticles", "numsources").agg(
            avg(log1p("nummentions")).alias("label"), count("*").alias("weight")
        ),
        size=count("*"),
    )
    if not metrics["size"]:
        return lit(0.0)
    features = [F.expr(expr) for expr in FEATURE_EXPRS]
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=REG_PARAM
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*features)))
    )
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        feature * coef for feature, coef in zip(features, coefficients, strict=True)
    )
    return greatest(expm1(sum(terms, lit(model.intercept))), lit(0.0))


def impute_mentions(feed: DataFrame, training_end: datetime) -> DataFrame:
    """Predict mentions for events that lack them or arrived at or after `training_end`."""
    is_training = (col("added_at") < training_end) & isnotnull("nummentions")
    columns = ["event_id", "nummentions", "numarticles", "numsources"]
    prediction = fit_mentions_model(
        feed.filter(is_training).select(*columns).distinct()
    )
    inference_df = feed.filter(~is_training).select(*columns).distinct()
    return inference_df.select("event_id", "nummentions", prediction.alias("predicted"))


def impute_missing_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mentions for every event outside the training set."""
    return impute_mentions(load(spark, data_dir, "news_events"), TRAINING_END)
