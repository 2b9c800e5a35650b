"""Sketches and samples for queries whose exact results would require shuffling the whole feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from eventatlas.functions.dates import utc_date
from eventatlas.functions.events import LAT, LONG, has_coordinates
from eventatlas.operators.ranking import top_k
from eventatlas.plans.scoring import load_scored_events
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most 1 / 2000 of its group's size.
QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

STRATUM_KEYS = ("province_name", "family")


def estimate_quantiles(scored_events: DataFrame) -> DataFrame:
    """Estimate intensity quantiles per province and family from summaries merged across tasks."""
    quantiles = percentile_approx(
        "intensity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = scored_events.filter(isnotnull("intensity")).groupBy(*STRATUM_KEYS)
    return groups.agg(
        count("*").alias("event_count"),
        *(quantiles[position].alias(name) for position, name in enumerate(QUANTILES)),
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct articles and places per country, by arrival month and for 'all' months.

    The all-time estimates are unions of the monthly sketches, so the feed is scanned only once.
    """
    # Sketches skip empty strings, so hash URLs to count them. Adding zero normalises -0.0 to 0.0.
    hashes = {
        "articles": when(isnotnull("sourceurl"), xxhash64("sourceurl")),
        "places": when(has_coordinates(), xxhash64(col(LAT) + 0.0, col(LONG) + 0.0)),
    }
    monthly_sketches = feed.groupBy(
        col("actiongeo_countrycode").alias("country"),
        trunc(utc_date("added_at"), "month").alias("month"),
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    rollup_labels = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("arrival_month", explode(rollup_labels))
        .groupBy("country", "arrival_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes),
        )
    )


def find_frequent_places(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the coordinates that account for at least `min_share` of the geolocated rows.

    The first pass builds a frequent-items summary, which has no false negatives. The second pass
    counts only those candidates, so neither pass shuffles the long tail of infrequent places.
    """
    place = struct(*((col(name) + 0.0).alias(name) for name in (LAT, LONG)))
    places = feed.filter(has_coordinates()).select(place.alias("place"))
    # The summary holds at most 2 / min_share places, which bounds the broadcast size.
    frequent_items = places.freqItems(["place"], min_share / 2)
    candidates = frequent_items.select(explode("place_freqItems").alias("candidate"))
    joined = places.join(
        broadcast(candidates), col("place") == col("candidate"), "left"
    )
    counts, metrics = materialise_with_metrics(
        joined.groupBy("candidate").count(), located=F.sum("count")
    )
    total_rows = lit(metrics["located"]).cast("long")
    heavy_hitters = counts.filter(
        isnotnull("candidate") & (col("count") / total_rows >= min_share)
    )
    return heavy_hitters.select(
        "candidate.*",
        col("count").alias("estimated_rows"),
        total_rows.alias("total_rows"),
    )


def draw_review_sample(
    scored_events: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` incidents uniformly from each province and family.

    Incidents are ordered by a seeded hash, so the sample is unaffected by row order or retries.
    """
    incidents = scored_events.select(*STRATUM_KEYS, "incident_id").distinct()
    sort_key = xxhash64(lit(seed).cast("long"), *STRATUM_KEYS, "incident_id")
    sampled = top_k(incidents, sample_size, [sort_key, "incident_id"], STRATUM_KEYS)
    stratum_sizes = incidents.groupBy(*STRATUM_KEYS).agg(
        count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, list(STRATUM_KEYS)).select(
        *STRATUM_KEYS, col("rank").alias("draw_no"), "incident_id", "stratum_size"
    )


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of event intensity per province and family."""
    return estimate_quantiles(load_scored_events(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and places in each country's events."""
    return estimate_coverage(load(spark, data_dir, "news_events"))


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coordinates that account for a large share of the feed."""
    return find_frequent_places(load(spark, data_dir, "news_events"))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible event sample for manual review, stratified by province and family."""
    return draw_review_sample(load_scored_events(spark, data_dir), seed=seed)
