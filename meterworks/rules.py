"""Validation rules and thresholds for input files and trips."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.errors import RowCountError
from meterworks.schema import DESTINATION, DISTANCE, FARE, MINUTES, ORIGIN, SPEED

# Pickups dated in any other year come from meters with an incorrect clock.
FEED_YEAR = 2018

# Models train on the trips before this date and are tested on the rest.
HOLDOUT_FROM = date(FEED_YEAR, 3, 1)

# A valid trip that is longer than this had its meter left running.
RUNNING_METER_MINUTES = 180


@dataclass(frozen=True)
class TripRules:
    """Validation thresholds for a single trip. Each check is true if it passes, and false or null if it fails."""

    max_fare: float = 500.0
    max_distance: float = 100.0
    first_zone: int = 1
    last_zone: int = 265
    min_minutes: float = 1.0
    max_speed: float = 80.0

    @property
    def zone_count(self) -> int:
        """The number of valid zones, an upper bound on the row count of any per-zone table."""
        return self.last_zone - self.first_zone + 1

    @property
    def route_count(self) -> int:
        """The number of valid routes, an upper bound on the row count of any per-route table."""
        return self.zone_count**2

    def fare_ok(self) -> Column:
        return _positive_up_to(FARE, self.max_fare)

    def distance_ok(self) -> Column:
        return _positive_up_to(DISTANCE, self.max_distance)

    def zone_ok(self, col_name: str) -> Column:
        return F.col(col_name).between(self.first_zone, self.last_zone)

    def zones_ok(self) -> Column:
        return self.zone_ok(ORIGIN) & self.zone_ok(DESTINATION)

    def ranges_ok(self) -> Column:
        """Return the range checks on stored columns, which can be pushed down to a columnar scan."""
        return self.fare_ok() & self.distance_ok() & self.zones_ok()

    def duration_ok(self) -> Column:
        return F.col(MINUTES) >= self.min_minutes

    def speed_ok(self) -> Column:
        return F.col(SPEED) <= self.max_speed

    def plausible(self) -> Column:
        """Return the checks on derived features, which also fail if either timestamp cannot be parsed."""
        return self.duration_ok() & self.speed_ok()


@dataclass(frozen=True)
class RowCountBounds:
    """Bounds on the number of data rows in one input. ``max_rows=None`` disables the upper bound."""

    min_rows: int = 100
    max_rows: int | None = None

    def verdict(self, row_count: Column) -> Column:
        status = F.when(row_count < self.min_rows, "too_few")
        if self.max_rows is not None:
            status = status.when(row_count > self.max_rows, "too_many")
        return status.otherwise("pass")

    def complaint(self, status: str) -> str:
        """Return a message describing the violated bound."""
        if status == "too_few":
            return f"under the minimum of {self.min_rows}"
        return f"over the maximum of {self.max_rows}"

    def enforce(self, row_count: int) -> None:
        if row_count < self.min_rows:
            raise RowCountError(f"{row_count} data rows, {self.complaint('too_few')}")
        if self.max_rows is not None and row_count > self.max_rows:
            raise RowCountError(f"{row_count} data rows, {self.complaint('too_many')}")


def _positive_up_to(col_name: str, upper_bound: float) -> Column:
    # Spark orders NaN above every number, so the upper bound rejects it along with infinity.
    value = F.col(col_name)
    return (value > 0) & (value <= upper_bound)


DEFAULT_RULES = TripRules()
DEFAULT_ROW_BOUNDS = RowCountBounds()

# Number of data rows in a trial extract.
TRIAL_ROWS = 1000
