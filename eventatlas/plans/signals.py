"""Time series signals: peaks, spikes, reporting gaps, escalation and area hierarchy rollups.

Events are first aggregated to one row per area and day, week or month. Window functions run over
those rows, so high-volume districts do not skew the window partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    size,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from eventatlas.config import (
    ASSAULT,
    FIGHT,
    PROTEST,
    ROLLING_WEEKS,
    SNAPSHOT_SCOPE,
    Scope,
)
from eventatlas.functions.dates import (
    date_array,
    date_to_int_key,
    try_parse_date_key,
    week_start,
)
from eventatlas.functions.events import INTENSITY_SQL, has_coordinates, in_families
from eventatlas.functions.numbers import (
    aliased_exprs,
    rolling_mean,
    round_half_even,
    sums_or_zero,
)
from eventatlas.operators.ranking import keep_best_per_key
from eventatlas.plans.cleaning import DEDUP_KEYS, report_priority
from eventatlas.plans.scoring import load_scored_events, sum_aggregates
from eventatlas.plans.series import fill_missing_weeks, aggregate_by_week
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics


def roll_up_areas(aggregates: DataFrame) -> DataFrame:
    """Roll up monthly district, province and national totals, each with its share of the parent."""
    keys = ["month_start", "province_name", "pcode"]
    districts = sum_aggregates(
        aggregates.withColumn("month_start", trunc("event_date", "month")), *keys
    )
    rollup = districts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("events").alias("event_count"),
        F.sum("intensity").alias("total_intensity"),
    )
    is_nation = isnull("province_name")
    is_above_district = isnull("pcode")
    area_total = col("total_intensity")
    national_total = F.max(when(is_nation, area_total)).over(
        Window.partitionBy(*keys[:1])
    )
    province_total = F.max(when(is_above_district, area_total)).over(
        Window.partitionBy(*keys[:2])
    )
    parent_total = (
        when(is_nation, None)
        .when(is_above_district, national_total)
        .otherwise(province_total)
    )
    level = (
        when(is_nation, "nation")
        .when(is_above_district, "province")
        .otherwise("district")
    )
    return rollup.select(
        "month_start",
        level.alias("area_level"),
        "province_name",
        "pcode",
        "event_count",
        "total_intensity",
        try_divide(area_total, parent_total).alias("share_of_parent"),
    )


def find_peak_weeks(aggregates: DataFrame) -> DataFrame:
    """Return each province's total, mean over all observed weeks and earliest peak week."""
    weekly, weeks = aggregate_by_week(aggregates, "province_name")
    rounded = weekly.withColumn("intensity", round_half_even("intensity", 2))
    return rounded.groupBy("province_name").agg(
        *aliased_exprs(
            total_intensity="sum(intensity)",
            active_weeks="count_if(intensity > 0)",
            weekly_mean=f"try_divide(sum(intensity), {len(weeks)})",
            peak_week="min_by(week, struct(-intensity, week))",
            peak_intensity="max(intensity)",
        )
    )


def find_spikes(
    aggregates: DataFrame, baseline_weeks: int = 12, min_z: float = 3.0
) -> DataFrame:
    """Find weeks where an area's z-score against its preceding weeks exceeds `min_z`."""
    baseline_window = (
        Window.partitionBy("pcode").orderBy("week_no").rowsBetween(-baseline_weeks, -1)
    )
    weekly, weeks = aggregate_by_week(aggregates, "pcode")
    with_baseline = fill_missing_weeks(weekly, ["pcode"], weeks).withColumns(
        {
            "baseline_mean": avg("intensity").over(baseline_window),
            "baseline_std": stddev_samp("intensity").over(baseline_window),
        }
    )
    # A constant baseline has a standard deviation of exactly 0, which gives a null z-score.
    z_score = try_divide(col("intensity") - col("baseline_mean"), "baseline_std")
    return (
        with_baseline.withColumn("z_score", z_score)
        .filter((col("week_no") >= baseline_weeks) & (col("z_score") > min_z))
        .select(
            "pcode", "week", "intensity", "baseline_mean", "baseline_std", "z_score"
        )
    )


def find_gaps(scored_events: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` in each province's events, within the table's date range.

    `outage_days` counts the days of a gap on which no other province has a row either.
    """
    active_days, metrics = materialise_with_metrics(
        scored_events.select("province_name", "event_date").distinct(),
        days=collect_set("event_date"),
    )
    observed_days = date_array(metrics["days"])
    province_window = Window.partitionBy("province_name").orderBy("event_date")
    with_adjacent_dates = active_days.withColumns(
        {
            "before": lag("event_date").over(province_window),
            "after": lead("event_date").over(province_window),
        }
    )
    # Each active day ends the gap before it; the last one also starts a trailing gap.
    preceding_gap = struct(
        coalesce(date_add("before", 1), array_min(observed_days)).alias("gap_start"),
        date_sub("event_date", 1).alias("gap_end"),
    )
    trailing_gap = struct(
        date_add("event_date", 1).alias("gap_start"),
        when(isnull("after"), array_max(observed_days)).alias("gap_end"),
    )
    gaps = (
        with_adjacent_dates.select(
            "province_name", inline(array(preceding_gap, trailing_gap))
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= min_days)
    )
    observed_in_gap = F.filter(
        observed_days, lambda day: day.between(col("gap_start"), col("gap_end"))
    )
    return gaps.withColumn("outage_days", col("gap_days") - size(observed_in_gap))


def measure_escalation(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count a district's assaults and fights in the `window_days` either side of a protest day."""
    daily = (
        events.filter(isnotnull("adm2_pcode") & in_families([PROTEST, ASSAULT, FIGHT]))
        .groupBy("adm2_pcode", "event_date")
        .agg(
            count_if(in_families([PROTEST])).alias("protests"),
            count_if(in_families([ASSAULT, FIGHT])).alias("violent"),
        )
        .withColumn("countdown", -unix_date("event_date"))
    )
    # Order by date descending, so the next violent date is a cheap running minimum.
    descending_window = Window.partitionBy("adm2_pcode").orderBy("countdown")
    violent_date = when(col("violent") > 0, col("event_date"))
    future_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    escalation = daily.select(
        "adm2_pcode",
        col("event_date").alias("protest_date"),
        "protests",
        F.sum("violent")
        .over(descending_window.rangeBetween(1, window_days))
        .alias("violent_before"),
        F.sum("violent")
        .over(descending_window.rangeBetween(-window_days, -1))
        .alias("violent_after"),
        F.min(violent_date).over(future_window).alias("next_violent_date"),
    )
    return escalation.filter("protests > 0").fillna(
        0, ["violent_before", "violent_after"]
    )


def deduplicate_world_reports(feed: DataFrame, scope: Scope) -> DataFrame:
    """Keep the best report per country and geolocated event, in the scope's families and dates."""
    reports = feed.filter(
        isnotnull("actiongeo_countrycode")
        & in_families(scope.families)
        & (col("sqldate") >= date_to_int_key(scope.first_day))
        & has_coordinates()
    ).select(
        col("actiongeo_countrycode").alias("country"),
        *DEDUP_KEYS,
        "event_id",
        "numsources",
        "nummentions",
        "goldsteinscale",
    )
    deduplicated = keep_best_per_key(
        reports, ["country", *DEDUP_KEYS], report_priority()
    )
    return deduplicated.withColumn("event_date", try_parse_date_key("sqldate")).dropna(
        subset="event_date"
    )


def build_country_index(
    feed: DataFrame, scope: Scope, window_weeks: int = ROLLING_WEEKS
) -> DataFrame:
    """Build a deduplicated weekly series per country, for the scope's families and dates."""
    weekly = (
        deduplicate_world_reports(feed, scope)
        .groupBy("country", week_start(col("event_date")).alias("week"))
        .agg(
            count(expr(INTENSITY_SQL)).alias("events"),
            *sums_or_zero(intensity=INTENSITY_SQL),
        )
    )
    country_window = Window.partitionBy("country").orderBy("week")
    return weekly.withColumn(
        "rolling4", rolling_mean("intensity", country_window, window_weeks)
    )


def area_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly national, province and district totals in one table."""
    return roll_up_areas(load_scored_events(spark, data_dir))


def province_peak_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's total intensity, weekly mean and peak week."""
    return find_peak_weeks(load_scored_events(spark, data_dir))


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an area's intensity is far above its recent baseline."""
    return find_spikes(load_scored_events(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of a week or more in which a province has no events, such as feed outages."""
    return find_gaps(load_scored_events(spark, data_dir))


def protest_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether assaults or fights followed each protest day in a district within a week."""
    return measure_escalation(load(spark, data_dir, "district_events"))


def country_weekly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national weekly series for every country in the feed."""
    return build_country_index(load(spark, data_dir, "news_events"), SNAPSHOT_SCOPE)
