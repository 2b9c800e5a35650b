"""Output file and table names, and metrics reporting for jobs.

Each job overwrites only its own outputs, so it can share a folder with other jobs and files.
"""

import logging
from typing import Any

RAW_EVENTS = "raw_events"
CLEAN_EVENTS = "clean_events"
CHECKED_EVENTS = "checked_events"
WEEKLY_INDEX = "weekly_province.csv"
WEEKLY_MATRIX = "weekly_matrix.csv"
NATIONAL_TREND = "national_trend.csv"
DISTRICT_SUMMARY = "district_summary.csv"
MAP_COMPARISON = "map_comparison.csv"
DISTRICT_MAP = "districts.geojson"
PROVINCE_MAP = "provinces.geojson"
COUNTRY_DASHBOARDS = "dashboards"
CROSSWALK = "district_crosswalk"
REBASED_HISTORY = "rebased_history"
BOUNDARIES = "boundaries"
BOUNDARY_MAPS = "boundary_maps"
REJECTED_ARCHIVES = "rejected_archives"

Report = dict[str, Any]

_log = logging.getLogger("eventatlas")


def report(job_name: str, **metrics: Any) -> Report:
    """Log and return a job's metrics."""
    _log.info("%s: %s", job_name, metrics)
    return metrics
