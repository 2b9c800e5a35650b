"""Named query registry. Each query takes a session and a data directory and returns a DataFrame."""

from eventatlas.jobs import (
    boundaries,
    clean,
    countries,
    extract,
    index,
    prepare,
    provinces,
    publish,
    refresh,
    revisions,
    updates,
)
from eventatlas.models import (
    alerts,
    forecast,
    gazetteer,
    growth,
    mentions,
    nowcast,
    profiles,
    rise,
)
from eventatlas.plans import (
    audits,
    cleaning,
    districts,
    documents,
    estimates,
    periods,
    places,
    profiling,
    releases,
    scoring,
    series,
    signals,
)
from eventatlas.streaming import feed, figures

QUERIES = {
    query.__name__: query
    for query in (
        extract.extract_events,
        extract.sample_recent_events,
        extract.validate_source_events,
        clean.clean_events,
        index.weekly_province_index,
        index.national_trend,
        index.pivot_weekly,
        prepare.prepare_dashboard_files,
        publish.publish_dashboard_bundle,
        publish.map_lookup,
        publish.map_lookup_by_family,
        publish.province_series,
        publish.district_series,
        publish.district_series_by_family,
        refresh.full_refresh,
        boundaries.ingest_boundary_archives,
        boundaries.export_boundaries_geojson,
        updates.incremental_extract,
        updates.upsert_clean_events,
        updates.restate_weekly_index,
        updates.upsert_boundary_releases,
        cleaning.dedup_keep_best,
        cleaning.cleaning_stage_counts,
        cleaning.spatial_join_within,
        cleaning.source_to_weekly_index,
        scoring.district_summary,
        scoring.score_events,
        periods.period_comparison,
        periods.district_table,
        periods.top_districts,
        periods.district_rank_movers,
        periods.backfill_trend_history,
        series.week_spine,
        series.national_series,
        series.national_series_by_family,
        series.district_weekly_totals,
        documents.summary_meta,
        signals.area_hierarchy_rollup,
        signals.province_peak_weeks,
        signals.weekly_spikes,
        signals.reporting_gaps,
        signals.country_weekly_index,
        signals.protest_escalation,
        profiling.null_counts,
        profiling.distinct_codes,
        profiling.feed_coverage,
        profiling.describe_measures,
        profiling.arrival_lag_profile,
        audits.deduplication_impact,
        audits.coordinate_repairs,
        audits.outlet_concentration,
        audits.district_label_audit,
        audits.incidents_behind_rises,
        estimates.approx_intensity_quantiles,
        estimates.approx_distinct_coverage,
        estimates.approx_top_places,
        estimates.stratified_review_sample,
        places.nearest_district_for_unmatched,
        places.grid_heatmap,
        places.dominant_places,
        places.place_hotspots,
        places.event_chains,
        districts.simplify_boundaries,
        districts.simplification_reassignments,
        districts.overlapping_districts,
        districts.district_adjacency,
        districts.choropleth_layer,
        districts.rising_district_clusters,
        districts.smoothed_district_intensity,
        releases.locate_events_worldwide,
        releases.validate_boundaries,
        releases.boundary_release_changes,
        feed.stream_extract_events,
        feed.stream_clean_events,
        feed.stream_feed_monitor,
        figures.stream_weekly_province_index,
        figures.stream_district_trends,
        figures.stream_sliding_family_totals,
        figures.stream_district_episodes,
        forecast.forecast_province_intensity,
        rise.predict_district_rise,
        mentions.impute_missing_mentions,
        gazetteer.locate_by_place_name,
        profiles.cluster_district_profiles,
        growth.district_growth_rates,
        nowcast.nowcast_weekly_events,
        alerts.space_time_alerts,
        provinces.province_outlines,
        revisions.rebase_district_history,
        revisions.reassign_after_boundary_change,
        countries.publish_country_dashboards,
    )
}
