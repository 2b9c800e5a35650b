"""Cluster districts by their mix of protests, assaults and fights."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, var_pop

from eventatlas.config import FAMILIES
from eventatlas.functions.events import in_families
from eventatlas.parallel import run_concurrently
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics

NUM_CLUSTERS = 4
MIN_ROWS = 10

# K-means can converge to a poor local optimum, so run it several times and keep the best model.
NUM_RESTARTS = 6


def profile_districts(
    events: DataFrame, families: Sequence[str], min_rows: int
) -> DataFrame:
    """Return each event family's share of rows, for districts with at least `min_rows` rows."""
    shares = [
        (count_if(in_families([family])) / count("*")).alias(f"share_{family}")
        for family in families
    ]
    filtered_events = events.filter(isnotnull("adm2_pcode") & in_families(families))
    by_district = filtered_events.groupBy("adm2_pcode")
    profiles = by_district.agg(*shares, count("*").alias("size"))
    return profiles.filter(col("size") >= min_rows).drop("size")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a 1-based `cluster_no` using k-means on the shares, weighting districts equally."""
    share_cols = profiles.drop("adm2_pcode").columns
    features, metrics = materialise_with_metrics(
        VectorAssembler(inputCols=share_cols, outputCol="features").transform(profiles),
        spread=sum(var_pop(column) for column in share_cols) * count("*"),
    )
    if not metrics["spread"]:
        return features.select(*profiles.columns, lit(1).alias("cluster_no"))

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3).fit(features)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        # Round the cost so that runs with the same clustering tie and the lowest seed is chosen.
        return (
            num_empty,
            round(model.summary.trainingCost / metrics["spread"], 9),
            seed,
            model,
        )

    *_, best_model = min(
        run_concurrently(
            features.sparkSession, [partial(fit, n) for n in range(NUM_RESTARTS)]
        )
    )
    cluster_no = (col("prediction") + 1).alias("cluster_no")
    return best_model.transform(features).select(*profiles.columns, cluster_no)


def cluster_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into four clusters by their mix of event families."""
    events = load(spark, data_dir, "district_events")
    return cluster_profiles(profile_districts(events, FAMILIES, MIN_ROWS))
