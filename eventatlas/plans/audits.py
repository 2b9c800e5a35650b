"""Data quality audits of the published metrics: the impact of cleaning and their main drivers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    expr,
    isnotnull,
    lower,
    max_by,
    regexp_extract,
)

from eventatlas.config import PERIOD_DAYS, SNAPSHOT_SCOPE, Scope
from eventatlas.functions.dates import date_literal, week_start
from eventatlas.functions.events import (
    FAMILY_SQL,
    INTENSITY_SQL,
    LAT,
    LONG,
    has_coordinates,
    in_box,
)
from eventatlas.functions.numbers import aliased_exprs, sums_or_zero
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.ranking import top_k
from eventatlas.plans.cleaning import (
    DEDUP_KEYS,
    assign_districts,
    best_reports,
    extract,
    load_district_index,
    report_priority,
)
from eventatlas.plans.periods import (
    get_latest_date,
    aggregate_periods,
    with_change_and_trend,
)
from eventatlas.plans.scoring import load_scored_events, score, sum_aggregates
from eventatlas.sources.tables import load

# Common geocoding errors, each mapped to the (x, y) expressions that correct it.
COORDINATE_FIXES = {
    "swapped": (LAT, LONG),
    "latitude_sign": (LONG, f"-{LAT}"),
    "longitude_sign": (f"-{LONG}", LAT),
    "both_signs": (f"-{LONG}", f"-{LAT}"),
}

# Captures the host of a URL, without a leading "www.".
_HOST_PATTERN = r"^[a-z]+://(?:www\.)?([^/:?#]+)"


def measure_deduplication_impact(raw: DataFrame, scope: Scope) -> DataFrame:
    """Compare report counts and intensity before and after deduplication, per week and family.

    Reports tied on source count may differ in mentions. `lowest_intensity` and `highest_intensity`
    are the minimum and maximum totals over all possible tie-breaks.
    """
    reports = raw.filter(in_box(scope.box)).withColumn(
        "score", expr(f"nvl({INTENSITY_SQL}, 0)")
    )
    events = reports.groupBy(*DEDUP_KEYS, "event_date").agg(
        max_by("score", report_priority()).alias("kept"),
        *aliased_exprs(
            reports="count(*)",
            reported="sum(score)",
            lowest="max_by(score, struct(numsources, -score))",
            highest="max_by(score, struct(numsources, score))",
        ),
    )
    weekly_groups = events.groupBy(
        week_start("event_date").alias("week"), expr(FAMILY_SQL).alias("family")
    )
    return weekly_groups.agg(
        *sums_or_zero(
            reports="reports",
            events="1",
            reported_intensity="reported",
            kept_intensity="kept",
            lowest_intensity="lowest",
            highest_intensity="highest",
        )
    )


def suggest_coordinate_fixes(
    raw: DataFrame, districts: ShapeIndex, scope: Scope
) -> DataFrame:
    """Return each coordinate fix that moves an event outside the bounding box into a district.

    `name_agrees` indicates whether the event's place name contains that district's province.
    """
    out_of_bounds = raw.filter(has_coordinates() & ~in_box(scope.box))
    stack_args = ", ".join(
        f"'{error_type}', {x}, {y}" for error_type, (x, y) in COORDINATE_FIXES.items()
    )
    candidates = (
        out_of_bounds.select("event_id", "actiongeo_fullname", LAT, LONG)
        .distinct()
        .selectExpr(
            "*", f"stack({len(COORDINATE_FIXES)}, {stack_args}) AS (slip, x, y)"
        )
    )
    return districts.locate(candidates, "x", "y", "inner").selectExpr(
        "event_id",
        "slip",
        "y AS repaired_lat",
        "x AS repaired_long",
        "adm2_pcode",
        "nvl(contains(lower(actiongeo_fullname), lower(adm1_en)), false) AS name_agrees",
    )


def measure_outlet_concentration(scored: DataFrame) -> DataFrame:
    """Compute each province's news outlet count and the top outlet's share of its intensity.

    `effective_outlets` is the inverse Herfindahl index: the number of equally sized outlets that
    would give the same concentration.
    """
    outlet = regexp_extract(lower("sourceurl"), _HOST_PATTERN, 1).alias("outlet")
    outlet_totals = sum_aggregates(scored, "province_name", outlet).filter(
        "outlet != '' AND intensity > 0"
    )
    return outlet_totals.groupBy("province_name").agg(
        *aliased_exprs(
            outlets="count(*)",
            top_outlet="min_by(outlet, struct(-intensity, outlet))",
            top_share="max(intensity) / sum(intensity)",
            effective_outlets="pow(sum(intensity), 2) / sum(intensity * intensity)",
        )
    )


def check_area_labels(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find area labels on stored events that would split, merge or misassign district metrics."""
    keys = ["adm2_pcode", "adm2_en", "adm1_en"]
    labels = (
        events.filter("adm2_pcode IS NOT NULL")
        .groupBy(*keys)
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    reference_labels = boundaries.selectExpr(
        "adm2_pcode", "adm2_en AS district", "adm1_en AS province"
    )
    name_window = Window.partitionBy("adm2_en")
    has_multiple_codes = F.min("adm2_pcode").over(name_window) != F.max(
        "adm2_pcode"
    ).over(name_window)
    flagged = labels.join(reference_labels, "adm2_pcode", "left").select(
        *keys,
        "row_count",
        (isnotnull("adm2_en") & has_multiple_codes).alias("shared_name"),
        *aliased_exprs(
            unlisted_code="district IS NULL",
            other_name="district IS NOT NULL AND adm2_en IS DISTINCT FROM district",
            other_province="province IS NOT NULL AND adm1_en IS DISTINCT FROM province",
        ),
    )
    issues = flagged.unpivot([*keys, "row_count"], None, "issue", "applies")
    return issues.filter("applies").select(*keys, "issue", "row_count")


def explain_rises(
    scored: DataFrame, k: int = 3, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the top `k` current-period incidents by intensity for each area trending up.

    A `share_of_rise` above 1 means the area's intensity would have fallen without that incident.
    """
    latest_date = get_latest_date(scored)
    rising_areas = with_change_and_trend(
        aggregate_periods(scored, ["pcode"], latest_date, period_days)
    ).filter("trend = 'up'")
    current_events = scored.filter(
        col("event_date") > date_sub(date_literal(latest_date), period_days)
    )
    incidents = sum_aggregates(current_events, "pcode", "incident_id").filter(
        "intensity > 0"
    )
    top_incidents = top_k(
        incidents, k, [desc("intensity"), "incident_id"], within=["pcode"]
    )
    return top_incidents.join(rising_areas, "pcode").selectExpr(
        "pcode",
        "rank",
        "incident_id",
        "intensity",
        "try_divide(intensity, intensity_change) AS share_of_rise",
    )


def deduplication_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reports and intensity removed by deduplication, and the effect of tie-breaks."""
    return measure_deduplication_impact(
        extract(load(spark, data_dir, "news_events"), SNAPSHOT_SCOPE), SNAPSHOT_SCOPE
    )


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped events that match a district after fixing swapped or negated coordinates."""
    raw = extract(load(spark, data_dir, "news_events"), SNAPSHOT_SCOPE)
    return suggest_coordinate_fixes(
        raw, load_district_index(spark, data_dir), SNAPSHOT_SCOPE
    )


def outlet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each province's intensity is among news outlets."""
    reports = extract(
        load(spark, data_dir, "news_events"), SNAPSHOT_SCOPE, also=["sourceurl"]
    )
    clean_events = assign_districts(
        best_reports(reports, SNAPSHOT_SCOPE.box), load_district_index(spark, data_dir)
    )
    return measure_outlet_concentration(score(clean_events))


def district_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored area labels that differ from the boundaries, and names with multiple codes."""
    boundaries = load(spark, data_dir, "district_boundaries")
    return check_area_labels(load(spark, data_dir, "district_events"), boundaries)


def incidents_behind_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three incidents that contribute most to each upward trend."""
    return explain_rises(load_scored_events(spark, data_dir))
