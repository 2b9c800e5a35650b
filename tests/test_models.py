"""Test model accuracy on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventatlas.config import TRAINING_END
from eventatlas.models import (
    forecast,
    gazetteer,
    growth,
    mentions,
    nowcast,
    profiles,
    rise,
)
from eventatlas.plans.scoring import load_scored_events, score
from eventatlas.sources.tables import load
from tests.support.rows import (
    LATEST_DATE,
    LATEST_DATE_NOON,
    assert_same_rows,
    run_sql_definition,
    make_district_row,
    make_dataframe,
    make_incident_row,
    make_news_row,
    read_rows,
    rectangle,
)

TRAINING_DATE = TRAINING_END - timedelta(days=1)


def test_forecast_outperforms_four_week_mean(spark, data_dir):
    pivot_rows = run_sql_definition(data_dir, "pivot_weekly")
    intensity = {
        (row["province_name"], row["week"]): row["intensity"] for row in pivot_rows
    }
    weeks = sorted({week for _, week in intensity})[:-1]
    index_rows = run_sql_definition(data_dir, "weekly_province_index")
    training_provinces = {
        row["province_name"] for row in index_rows if row["week"] < weeks[-12]
    }
    expected = [
        (
            name,
            weeks[n],
            intensity[name, weeks[n]],
            sum(intensity[name, w] for w in weeks[n - 4 : n]) / 4,
        )
        for name in training_provinces
        for n in range(len(weeks) - 12, len(weeks))
    ]
    result_df = forecast.forecast_province_intensity(spark, data_dir)
    assert_same_rows(result_df.drop("forecast"), expected)
    actual, baseline, predicted = np.array([row[2:] for row in result_df.collect()]).T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_forecast_ignores_data_from_target_week_onward(spark, sample_dir):
    scored_df = load_scored_events(spark, sample_dir)
    baseline_df = forecast.backtest_forecast(scored_df)
    week = baseline_df.agg(F.min("week")).first()[0]
    perturbed_df = forecast.backtest_forecast(
        scored_df.union(scored_df.filter(col("week") >= week))
    )
    before_df, after_df = (
        df.filter(col("week") == week).drop("actual")
        for df in (baseline_df, perturbed_df)
    )
    assert_same_rows(after_df, before_df.collect())


def test_rise_labels_match_area_trends(spark, data_dir):
    rising_pcodes = {
        row["pcode"]
        for row in run_sql_definition(data_dir, "area_trends")
        if row["trend"] == "up"
    }
    known_pcodes = {
        row["pcode"]
        for row in run_sql_definition(data_dir, "scored_events")
        if row["age"] >= 30
    }
    predictions_df = rise.predict_district_rise(spark, data_dir)
    result_df = predictions_df.selectExpr(
        "pcode", "rose", "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        result_df, [(pcode, pcode in rising_pcodes, True) for pcode in known_pcodes]
    )


def test_rise_model_meets_auc_threshold_without_target_leakage(spark, sample_dir):
    scored_df = load_scored_events(spark, sample_dir)
    predictions = rise.predict_rise(scored_df).collect()
    positive_scores = np.array([row.probability for row in predictions if row.rose])
    negative_scores = np.array([row.probability for row in predictions if not row.rose])
    assert (
        (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    ).mean() >= 0.65

    latest_date = scored_df.agg(F.max("event_date")).first()[0]
    perturbed_df = scored_df.union(
        scored_df.filter(col("event_date") > latest_date - timedelta(days=30))
    )
    expected = [(row.pcode, row.probability) for row in predictions]
    assert_same_rows(rise.predict_rise(perturbed_df).drop("rose"), expected)


def test_rise_model_handles_insufficient_training_history(spark):
    events = [
        make_incident_row(event_date=LATEST_DATE - timedelta(days))
        for days in (0, 0, 35)
    ]
    result_df = rise.predict_rise(
        score(make_dataframe(spark, "district_events", events))
    )
    assert_same_rows(result_df, [("A", True, 0.5)])


def test_imputes_valid_mentions_for_all_non_training_events(spark, data_dir):
    expected = {
        (row["event_id"], row["nummentions"], True)
        for row in read_rows(data_dir, "news_events")
        if row["nummentions"] is None or row["added_at"] >= TRAINING_END
    }
    result_df = mentions.impute_missing_mentions(spark, data_dir)
    assert_same_rows(
        result_df.withColumn("predicted", col("predicted").between(0, 1e9)), expected
    )


def test_imputed_mentions_halve_median_baseline_error(spark, sample_dir):
    feed_df = load(spark, sample_dir, "news_events")
    is_training = col("added_at") < TRAINING_END
    median = (
        feed_df.filter(is_training).distinct().agg(F.median("nummentions")).first()[0]
    )
    masked_df = feed_df.withColumn("nummentions", when(is_training, col("nummentions")))
    predictions_df = mentions.impute_mentions(masked_df, TRAINING_END).drop(
        "nummentions"
    )
    evaluation_df = (
        predictions_df.join(feed_df.distinct(), "event_id")
        .select("predicted", "nummentions")
        .dropna()
    )
    log_predicted, log_actual = np.log1p(evaluation_df.collect()).T
    assert (
        abs(log_predicted - log_actual).mean()
        <= 0.5 * abs(np.log1p(median) - log_actual).mean()
    )


def test_gazetteer_is_at_least_as_accurate_as_exact_lookup(spark, data_dir):
    pcodes_by_event = defaultdict(set)
    for row in run_sql_definition(data_dir, "spatial_join_within"):
        pcodes_by_event[row["event_id"]].add(row["adm2_pcode"])
    training_counts = defaultdict(Counter)
    held_out = {}
    for event in {
        row["event_id"]: row for row in read_rows(data_dir, "news_events")
    }.values():
        name, pcodes = event["actiongeo_fullname"], pcodes_by_event[event["event_id"]]
        if event["actiongeo_countrycode"] != "ID" or name is None:
            continue
        actual = min(pcodes) if len(pcodes) == 1 else None
        if actual and event["added_at"] < TRAINING_END:
            training_counts[name][actual] += 1
        else:
            held_out[event["event_id"]] = (name, actual)

    results = gazetteer.locate_by_place_name(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (e, a) for e, (_, a) in held_out.items()
    )
    predictions = {(held_out[row.event_id][0], row.predicted_pcode) for row in results}
    assert len(predictions) == len(dict(predictions))
    valid_pcodes = {
        row["adm2_pcode"] for row in read_rows(data_dir, "district_boundaries")
    }
    assert {pcode for _, pcode in predictions} <= valid_pcodes
    mode_by_name = {
        name: max(sorted(counts), key=counts.get)
        for name, counts in training_counts.items()
    }
    baseline_correct = sum(
        mode_by_name.get(name, "") == actual for name, actual in held_out.values()
    )
    assert (
        sum(row.predicted_pcode == row.actual_pcode for row in results)
        >= baseline_correct
    )


def test_unseen_place_names_fall_back_to_partial_matches(spark):
    boundaries = [
        make_district_row(pcode, [[rectangle(n, 0, n + 1, 1)]])
        for n, pcode in enumerate("ABC")
    ]
    training_places = [("Capital, Centre", 0.5)] * 2 + [
        ("Quay, Coast", 1.5),
        ("Peak, Hills", 2.5),
    ]
    expected_by_name = {
        "QUAY,  coast": "B",
        "Peak": "C",
        "Cove, Coast": "B",
        "Elsewhere": "A",
    }
    events = [
        make_news_row(-n - 1, x, actiongeo_fullname=name, added_at=TRAINING_DATE)
        for n, (name, x) in enumerate(training_places)
    ]
    events += [
        make_news_row(n, None, actiongeo_fullname=name)
        for n, name in enumerate(expected_by_name)
    ]
    result_df = gazetteer.locate_by_name(
        make_dataframe(spark, "news_events", events),
        make_dataframe(spark, "district_boundaries", boundaries),
        TRAINING_END,
    )
    assert_same_rows(
        result_df,
        [(n, None, pcode) for n, pcode in enumerate(expected_by_name.values())],
    )


def test_district_clusters_are_compact_and_converged(spark, data_dir):
    counts = defaultdict(Counter)
    for row in run_sql_definition(data_dir, "scored_events"):
        if row["adm2_pcode"] is not None and row["family"] in ("14", "18", "19"):
            counts[row["adm2_pcode"]][row["family"]] += 1
    expected = [
        (
            pcode,
            *(
                family_counts[family] / family_counts.total()
                for family in ("14", "18", "19")
            ),
        )
        for pcode, family_counts in counts.items()
        if family_counts.total() >= 10
    ]
    result_df = profiles.cluster_district_profiles(spark, data_dir)
    assert_same_rows(result_df.drop("cluster_no"), expected)

    results = np.array(result_df.drop("adm2_pcode").collect())
    points = results[:, :3]
    cluster_ids = results[:, 3].astype(int) - 1
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_growth_rates_satisfy_likelihood_equations(spark, data_dir):
    events = run_sql_definition(data_dir, "scored_events")
    weeks = sorted({row["week"] for row in events})
    counts = Counter(
        (row["pcode"], row["week"]) for row in events if row["intensity"] is not None
    )
    week_offsets = np.array([(week - weeks[0]).days / 7 for week in weeks])
    results = growth.district_growth_rates(spark, data_dir).collect()
    assert sorted(row.pcode for row in results) == sorted(
        {row["pcode"] for row in events}
    )
    for row in results:
        observed = np.array([counts[row.pcode, week] for week in weeks])
        assert row.event_count == observed.sum()
        if observed.sum() in (observed[0], observed[-1]):
            assert row.weekly_growth is None
        else:
            fitted = row.weekly_growth**week_offsets
            assert fitted @ week_offsets / fitted.sum() == pytest.approx(
                observed @ week_offsets / observed.sum(), rel=1e-9
            )


def test_growth_uses_calendar_weeks_across_data_gaps(spark):
    def make_events(pcode, weeks_ago, count, **overrides):
        event_date = LATEST_DATE - timedelta(weeks=weeks_ago)
        return [
            make_incident_row(adm2_pcode=pcode, event_date=event_date, **overrides)
        ] * count

    rows = [
        *make_events("doubling", 3, 1),
        *make_events("doubling", 2, 2),
        *make_events("doubling", 0, 8),
    ]
    rows += [
        *make_events("first", 3, 2),
        *make_events("last", 0, 2),
        *make_events("none", 2, 1, nummentions=None),
    ]
    assert_same_rows(
        growth.fit_growth(score(make_dataframe(spark, "district_events", rows))),
        [
            ("doubling", 11, 2.0),
            ("first", 2, None),
            ("last", 2, None),
            ("none", 0, None),
        ],
    )


def test_nowcast_is_exact_for_constant_delay_distribution(spark):
    """Each day has two on-time events, one that arrives 3 days late and one 10 days late."""
    rows = [
        make_incident_row(
            event_date=LATEST_DATE - timedelta(age),
            added_at=LATEST_DATE_NOON + timedelta(delay - age),
        )
        for age in range(25)
        for delay in (-1, 0, 3, 10)
        if delay <= age
    ]
    events_df = make_dataframe(
        spark, "district_events", [*rows, make_incident_row(nummentions=None)]
    )
    result_df = nowcast.nowcast(score(events_df)).select(
        "reported_events", "expected_events"
    )
    assert_same_rows(result_df, [(28, 28.0), (28, 28.0), (22, 28.0), (9, 16.0)])

    future_dated_df = make_dataframe(
        spark,
        "district_events",
        [make_incident_row(event_date=LATEST_DATE + timedelta(365))],
    )
    weekly_df = nowcast.nowcast(score(events_df.union(future_dated_df)))
    assert weekly_df.filter("reported_events = 9").first()[
        "expected_events"
    ] == pytest.approx(16.0)


def test_nowcast_halves_error_of_reported_counts(spark, sample_dir):
    scored_df = load_scored_events(spark, sample_dir)
    cutoff = datetime(2025, 10, 6, tzinfo=UTC)
    # Reports arrive up to a year late, so counts are final only for weeks a year before the data ends.
    is_complete = col("week") < date(2025, 6, 9)
    nowcast_df = nowcast.nowcast(scored_df.filter(col("added_at") < cutoff)).filter(
        is_complete
    )
    reported, predicted = nowcast_df.agg(
        F.sum("reported_events"), F.sum("expected_events")
    ).first()
    final_count = scored_df.filter(is_complete).agg(F.sum("events")).first()[0]
    assert abs(predicted - final_count) < abs(reported - final_count) / 2
