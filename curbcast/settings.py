"""Job settings: the time period, event columns and time series columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """The wall-clock interval [start, end), divided into fixed-length time slots."""

    start: datetime
    end: datetime
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "A period is in wall-clock time; its bounds take no time zone"
            )
        if self.start >= self.end:
            raise ValueError(
                f"The period starts at {self.start}, not before its end {self.end}"
            )
        if (
            self.step <= timedelta(0)
            or self.step % timedelta(minutes=1)
            or DAY % self.step
        ):
            raise ValueError(
                f"The step must be whole minutes that divide a day, not {self.step}"
            )
        if (self.start - EPOCH) % self.step or (self.end - EPOCH) % self.step:
            raise ValueError(
                f"The period must start and end on a multiple of {self.step}"
            )

    @property
    def slot_count(self) -> int:
        """The number of time slots in the period."""
        return (self.end - self.start) // self.step

    @property
    def days(self) -> list[date]:
        """The dates covered by the period, in ascending order."""
        first = self.start.date()
        last = (self.end - self.step).date()
        return [first + offset * DAY for offset in range((last - first).days + 1)]


@dataclass(frozen=True)
class SeriesSpec:
    """Column names of a long-format table with at most one row per timestamp and key."""

    time: str = TIME_COL
    key: str = ZONE_COL
    value: str = COUNT_COL


@dataclass(frozen=True)
class EventSpec:
    """The timestamp and key columns of an event table, and their valid ranges.

    The defaults describe the taxi pickups of January 2025. `key_range` is inclusive;
    None allows every key.
    """

    time: str = "tpep_pickup_datetime"
    key: str = ZONE_COL
    period: Period = Period(datetime(2025, 1, 1), datetime(2025, 2, 1))
    key_range: tuple[int, int] | None = (1, 263)

    def __post_init__(self) -> None:
        if self.key_range and self.key_range[0] > self.key_range[1]:
            raise ValueError(f"The key range {self.key_range} is empty")


DEMAND = SeriesSpec()
PICKUPS = EventSpec()
DROPOFFS = EventSpec(time="tpep_dropoff_datetime", key="dolocationid")

# Start of the holdout week. Earlier rows form the training set and the rest form the test set.
TEST_START = date(2025, 1, 25)
