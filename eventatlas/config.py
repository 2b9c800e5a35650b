"""Monitoring scope and the constants used to compute published metrics."""

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime

# Event families: the first two characters of an event code.
PROTEST, ASSAULT, FIGHT = "14", "18", "19"
FAMILIES = (PROTEST, ASSAULT, FIGHT)

# Fallback labels for events that match no district.
UNKNOWN_NAME = "Unknown"
UNKNOWN_CODE = "UNKNOWN"

# Window sizes for period comparisons, the "last week" metric and the rolling mean.
PERIOD_DAYS = 30
RECENT_DAYS = 7
ROLLING_WEEKS = 4

# Thresholds on the current-to-previous intensity ratio: up above the first, down below the second.
TREND_UP_THRESHOLD = 1.15
TREND_DOWN_THRESHOLD = 0.85

# Geometry simplification tolerance for web maps, in degrees.
MAP_TOLERANCE = 0.01

# Default dashboard line colours, ordered by rank.
PALETTE = """
    #e74c3c #3498db #2ecc71 #f39c12 #9b59b6 #1abc9c #e67e22 #34495e #e91e63 #00bcd4
    #8bc34a #ff5722 #607d8b #795548 #9c27b0 #03a9f4 #4caf50 #ff9800 #c0392b #2980b9
    #27ae60 #d35400 #16a085 #8e44ad #e67e22
""".split()


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds."""

    south: float = -11.0
    north: float = 6.0
    west: float = 95.0
    east: float = 141.0

    def __post_init__(self) -> None:
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError(f"{self} is empty")


@dataclass(frozen=True)
class Scope:
    """Filters that select the monitored subset of the worldwide feed."""

    country: str = "ID"
    families: tuple[str, ...] = FAMILIES
    months: int = 24
    box: BoundingBox = BoundingBox()
    run_date: date | None = None

    def __post_init__(self) -> None:
        if not self.families or any(len(family) != 2 for family in self.families):
            raise ValueError(
                f"families must be two-character codes, got {self.families}"
            )
        if self.months < 0:
            raise ValueError(f"months must not be negative, got {self.months}")

    @property
    def today(self) -> date:
        """The configured run date, defaulting to the current UTC date."""
        return self.run_date or datetime.now(UTC).date()

    @property
    def first_day(self) -> date:
        """The run date minus `months`, clamped to the last day of the resulting month."""
        today = self.today
        year, month = divmod(today.year * 12 + today.month - 1 - self.months, 12)
        days_in_month = calendar.monthrange(year, month + 1)[1]
        return date(year, month + 1, min(today.day, days_in_month))


# Named queries use a fixed run date so their results are reproducible.
SNAPSHOT_SCOPE = Scope(run_date=date(2026, 6, 11))

# Models in the named queries are trained on events that arrived before this cutoff.
TRAINING_END = datetime(2026, 1, 1, tzinfo=UTC)
