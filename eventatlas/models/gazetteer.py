"""Predict districts from place names to recover events with unusable coordinates.

Reliably located events are counted per district under several variants of their place name. A name
resolves to the most frequent district of its most specific matching variant.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lower,
    min_by,
    regexp_replace,
    struct,
)

from eventatlas.config import SNAPSHOT_SCOPE, TRAINING_END
from eventatlas.functions.events import LAT, LONG
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.lookup import LookupTable
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise

# Variants of "place, province, country", most specific first: the exact name, the name normalised
# for case and whitespace, the place alone, the part after the place, and an empty fallback key.
NAME_VARIANT_EXPRS = (
    "name",
    "folded",
    "substring_index(folded, ',', 1)",
    "substring(folded, instr(folded, ',') + 1)",
    "''",
)
_LOOKUP_KEYS = ["reading", "clue"]


def _with_lookup_keys(df: DataFrame) -> DataFrame:
    normalised = df.withColumn("folded", regexp_replace(lower("name"), r"\s+", ""))
    keys_expr = f"posexplode(array({', '.join(NAME_VARIANT_EXPRS)})) AS (reading, clue)"
    return normalised.selectExpr("*", keys_expr).drop("folded")


def fit_gazetteer(train_df: DataFrame, boundaries: DataFrame) -> LookupTable:
    """Map each lookup key to its most frequent district (`favourite`); the lowest code wins ties."""
    key_counts = _with_lookup_keys(
        train_df.groupBy("name", col("actual_pcode").alias("code")).count()
    )
    # Add every district under the empty key so that lookups succeed even without training events.
    fallback = boundaries.selectExpr(
        "adm2_pcode AS code",
        "0L AS count",
        f"{len(NAME_VARIANT_EXPRS) - 1} AS reading",
        "'' AS clue",
    )
    candidates = key_counts.drop("name").unionByName(fallback)
    totals = candidates.groupBy(*_LOOKUP_KEYS, "code").agg(
        F.sum("count").alias("votes")
    )
    top_district = min_by("code", struct(-col("votes"), "code")).alias("favourite")
    return LookupTable(totals.groupBy(*_LOOKUP_KEYS).agg(top_district), _LOOKUP_KEYS)


def locate_by_name(
    events: DataFrame, boundaries: DataFrame, training_end: datetime
) -> DataFrame:
    """Return the actual and predicted district of each non-training event with a place name.

    Training events fall within exactly one district and arrived before `training_end`.
    """
    named_events = events.filter(isnotnull("actiongeo_fullname")).select(
        "event_id",
        col("actiongeo_fullname").alias("name"),
        (col("added_at") < training_end).alias("early"),
        LONG,
        LAT,
    )
    labelled = materialise(
        ShapeIndex(boundaries.select("adm2_pcode", "geom"))
        .locate(named_events, LONG, LAT)
        .groupBy("event_id", "name", "early")
        .agg(
            expr(
                "if(min(adm2_pcode) = max(adm2_pcode), min(adm2_pcode), NULL) AS actual_pcode"
            )
        )
    )
    is_training = col("early") & isnotnull("actual_pcode")
    gazetteer = fit_gazetteer(labelled.filter(is_training), boundaries)
    inference_df = labelled.filter(~is_training)
    name_predictions = (
        gazetteer.join(_with_lookup_keys(inference_df.select("name").distinct()))
        .groupBy("name")
        .agg(min_by("favourite", "reading").alias("predicted_pcode"))
    )
    predictions = LookupTable(name_predictions, ["name"]).join(inference_df)
    return predictions.select("event_id", "actual_pcode", "predicted_pcode")


def locate_by_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict districts for the monitored country's events, trained on other events' place names."""
    feed = load(spark, data_dir, "news_events")
    events = feed.filter(col("actiongeo_countrycode") == SNAPSHOT_SCOPE.country)
    return locate_by_name(
        events, load(spark, data_dir, "district_boundaries"), TRAINING_END
    )
