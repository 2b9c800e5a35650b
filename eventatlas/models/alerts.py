"""Early-warning alerts for regions with an unusually high share of recent events.

Implements the space-time permutation scan statistic (Kulldorff et al., 2005). It needs no
population data: a zone's expected count is derived from its own total and the national total for
the time window. Events are aggregated to counts per district and day in a single scan. All later
steps scale only with the number of districts, and the permutation test runs on the executors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, datediff, least, lit

from eventatlas.functions.dates import date_literal
from eventatlas.parallel import get_core_count
from eventatlas.plans.districts import find_neighbours, load_boundaries
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import (
    materialise,
    materialise_with_metrics,
    distribute_package,
)

MAX_HOPS = 3
MAX_WINDOW_DAYS = 30
MIN_SCORE = 1.0
PERMUTATIONS = 999

_ALERT_SCHEMA = """rank int, centre_pcode string, reach int, window_days int, observed bigint,
            expected double, score double, p_value double"""


@dataclass(frozen=True)
class _ScanStatistic:
    """Scan zones, as concatenated district indices, and permutation-invariant marginal totals."""

    members: np.ndarray
    starts: np.ndarray
    district_totals: np.ndarray
    day_totals: np.ndarray

    def score(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return observed and expected counts and the score (0 if no excess) by zone and window."""
        total = float(self.district_totals.sum())
        observed = np.add.reduceat(counts.cumsum(axis=1)[self.members], self.starts)
        zone_totals = np.add.reduceat(self.district_totals[self.members], self.starts)
        expected = np.outer(zone_totals.astype(float), self.day_totals.cumsum()) / total
        scores = np.zeros(observed.shape)
        has_excess = observed > expected
        observed_in = observed[has_excess]
        expected_in = expected[has_excess]
        observed_out = total - observed[has_excess]
        outside_term = observed_out * np.log1p(
            np.where(
                observed_out > 0, (expected_in - observed_in) / (total - expected_in), 0
            )
        )
        scores[has_excess] = (
            observed_in * np.log(observed_in / expected_in) + outside_term
        )
        return observed, expected, scores

    def permute(self, rng: np.random.Generator) -> np.ndarray:
        """Sample counts per district and recent day under a random permutation of all dates."""
        remaining = _sample_hypergeometric(
            self.district_totals, self.day_totals.sum(), rng
        )
        daily_counts = []
        for total in self.day_totals:
            daily_counts.append(_sample_hypergeometric(remaining, total, rng))
            remaining = remaining - daily_counts[-1]
        return np.stack(daily_counts, axis=1)


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw `sample_size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one adds or removes items independently
    until the sample has the right size. All items are equally likely, so the sampling is exact.
    """
    sample = np.zeros_like(population)
    while shortfall := sample_size - sample.sum():
        pool = population - sample if shortfall > 0 else sample
        sample += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sample


def build_scan_zones(boundaries: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return the `members` within `reach` hops of each `centre` district, for every `reach`."""
    neighbours = find_neighbours(boundaries)
    bidirectional_expr = "stack(2, pcode_a, pcode_b, pcode_b, pcode_a) AS (at, to)"
    edges = materialise(neighbours.selectExpr(bidirectional_expr))
    reachable = boundaries.selectExpr(
        "adm2_pcode AS centre", "adm2_pcode AS at", "0 AS distance"
    )
    for _ in range(max_hops):
        next_hop = reachable.join(edges, "at").selectExpr(
            "centre", "to", "distance + 1"
        )
        by_pair = reachable.union(next_hop).groupBy("centre", "at")
        reachable = materialise(by_pair.agg(F.min("distance").alias("distance")))
    zone_members = reachable.selectExpr(
        "*", f"explode(sequence(distance, {max_hops})) AS reach"
    )
    return zone_members.groupBy("centre", "reach").agg(
        collect_list("at").alias("members")
    )


def _simulate_max_scores(
    spark: SparkSession, scan: _ScanStatistic, permutations: int
) -> np.ndarray:
    """Return each permutation's maximum score, seeded by its index so retries are deterministic."""

    def simulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            permuted = map(
                scan.permute, map(np.random.default_rng, batch["id"].to_pylist())
            )
            yield pa.record_batch(
                {"highest": [scan.score(counts)[2].max() for counts in permuted]}
            )

    distribute_package(spark)
    seeds = spark.range(
        permutations, numPartitions=min(get_core_count(spark), permutations)
    )
    return np.array(seeds.mapInArrow(simulate, "highest double").collect()).ravel()


def find_alerts(
    events: DataFrame,
    boundaries: DataFrame,
    max_days: int = MAX_WINDOW_DAYS,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Return non-overlapping zones and their recent windows that score above 1, highest first.

    `p_value` is the probability of at least that score in any zone and window when the dates are
    permuted. All rows of a district in `boundaries` are counted, including unscored events.
    """
    spark = events.sparkSession
    daily_counts = events.groupBy("adm2_pcode", "event_date").count()
    daily, metrics = materialise_with_metrics(
        daily_counts.join(boundaries, "adm2_pcode", "semi"), latest="max(event_date)"
    )
    if metrics["latest"] is None:
        return spark.createDataFrame([], _ALERT_SCHEMA)
    zones = sorted(build_scan_zones(boundaries).collect())
    district_index = {
        code: i for i, code in enumerate(sorted({zone["centre"] for zone in zones}))
    }
    age = least(datediff(date_literal(metrics["latest"]), "event_date"), lit(max_days))
    counts = np.zeros((len(district_index), max_days + 1), np.int64)
    for code, days_ago, count in (
        daily.groupBy("adm2_pcode", age).agg(F.sum("count")).collect()
    ):
        counts[district_index[code], days_ago] = count

    scan = _ScanStatistic(
        members=np.array(
            [district_index[code] for zone in zones for code in zone["members"]]
        ),
        starts=np.cumsum([0, *(len(zone["members"]) for zone in zones[:-1])]),
        district_totals=counts.sum(axis=1),
        day_totals=counts.sum(axis=0)[:-1],
    )
    observed, expected, scores = scan.score(counts[:, :-1])
    null_distribution = _simulate_max_scores(spark, scan, permutations)
    candidates = [
        (-row.max(), zones[i]["reach"], row.argmax(), i) for i, row in enumerate(scores)
    ]
    alerts, alerted_districts = [], set()
    for _, reach, day, i in sorted(candidates):
        if scores[i, day] > MIN_SCORE and alerted_districts.isdisjoint(
            zones[i]["members"]
        ):
            alerted_districts.update(zones[i]["members"])
            p_value = (1 + np.count_nonzero(null_distribution >= scores[i, day])) / (
                1 + permutations
            )
            values = (matrix[i, day].item() for matrix in (observed, expected, scores))
            alert = zones[i]["centre"], reach, int(day) + 1, *values, float(p_value)
            alerts.append((len(alerts) + 1, *alert))
    return spark.createDataFrame(alerts, _ALERT_SCHEMA)


def space_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions and recent time windows with unusually high event counts, with p-values."""
    return find_alerts(
        load(spark, data_dir, "district_events"), load_boundaries(spark, data_dir)
    )
