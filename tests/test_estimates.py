"""Test sketch error bounds and that the review sample is unbiased and reproducible."""

from collections import Counter, defaultdict

import numpy as np

from eventatlas.plans import estimates
from eventatlas.plans.scoring import load_scored_events
from tests.support.rows import assert_same_rows, run_sql_definition


def test_quantile_rank_error_is_within_half_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql_definition(data_dir, "scored_events"):
        if row["intensity"] is not None:
            groups[row["province_name"], row["family"]].append(row["intensity"])
    results = estimates.approx_intensity_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in results} == {
        k: len(v) for k, v in groups.items()
    }
    for row in results:
        values = np.array(groups[row[:2]])
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.005
            assert (values <= row[name]).mean() >= quantile - 0.005


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    scored_df = spark.range(0, 400_000, numPartitions=40).selectExpr(
        "'P' AS province_name",
        "'19' AS family",
        "double(id * 7919 % 400000) AS intensity",
    )
    result = estimates.estimate_quantiles(scored_df).first()
    for name, quantile in estimates.QUANTILES.items():
        assert abs(result[name] / 400_000 - quantile) <= 0.005


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql_definition(data_dir, "feed_rows"):
        for month in (f"{row['arrival_date']:%Y-%m}", "all"):
            groups[row["actiongeo_countrycode"], month].append(row)
    results = estimates.approx_distinct_coverage(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in results} == {
        k: len(v) for k, v in groups.items()
    }
    for row in results:
        group_rows = groups[row[:2]]
        article_count = len({r["sourceurl"] for r in group_rows} - {None})
        place_count = len(
            {
                (r["actiongeo_lat"], r["actiongeo_long"])
                for r in group_rows
                if r["located"]
            }
        )
        for estimate, exact in [
            (row.articles, article_count),
            (row.places, place_count),
        ]:
            assert abs(estimate - exact) <= 0.05 * exact


def test_top_places_returns_all_heavy_hitters_with_exact_counts(spark, data_dir):
    located = [
        row for row in run_sql_definition(data_dir, "feed_rows") if row["located"]
    ]
    counts = Counter((row["actiongeo_lat"], row["actiongeo_long"]) for row in located)
    expected = [
        (*place, n, len(located))
        for place, n in counts.items()
        if n * 500 >= len(located)
    ]
    assert_same_rows(estimates.approx_top_places(spark, data_dir), expected)


def test_review_sample_draws_from_every_stratum_without_replacement(spark, data_dir):
    population_ids = defaultdict(set)
    sampled_ids = defaultdict(list)
    for row in run_sql_definition(data_dir, "scored_events"):
        population_ids[row["province_name"], row["family"]].add(row["incident_id"])
    for row in sorted(estimates.stratified_review_sample(spark, data_dir).collect()):
        assert row.stratum_size == len(population_ids[row[:2]])
        sampled_ids[row[:2]].append(row.incident_id)
        assert row.draw_no == len(sampled_ids[row[:2]])
    for stratum, ids in population_ids.items():
        assert (
            len(sampled_ids[stratum])
            == len(ids & set(sampled_ids[stratum]))
            == min(20, len(ids))
        )


def test_review_sample_depends_on_seed_not_duplicates_or_partitioning(
    spark, sample_dir
):
    scored_df = load_scored_events(spark, sample_dir)
    baseline = estimates.draw_review_sample(scored_df).collect()
    assert_same_rows(
        estimates.draw_review_sample(scored_df.union(scored_df).repartition(5)),
        baseline,
    )
    assert set(estimates.draw_review_sample(scored_df, seed=1).collect()) != set(
        baseline
    )


def test_review_sample_is_uniform_within_strata(spark):
    strata_df = spark.range(40_000).selectExpr(
        "string(id div 40) AS province_name", "'19' AS family", "id % 40 AS incident_id"
    )
    sample_counts = (
        estimates.draw_review_sample(strata_df).groupBy("incident_id").count().collect()
    )
    assert len(sample_counts) == 40 and all(
        430 < row["count"] < 570 for row in sample_counts
    )
