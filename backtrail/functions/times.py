"""Time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    make_dt_interval,
    when,
)

EPOCH = datetime(1970, 1, 1)
DAY_SECONDS = 86_400

# Data newer than this many days must never be purged.
MIN_RETENTION_DAYS = 16


@dataclass(frozen=True)
class TickScale:
    """A table's time encoding: whole ticks of `tick_seconds` since `epoch`."""

    epoch: datetime = EPOCH
    tick_seconds: int = 1

    def __post_init__(self) -> None:
        if self.tick_seconds <= 0:
            raise ValueError(
                f"a tick must have a positive length, not {self.tick_seconds}"
            )

    def tick(self, timestamp: Column) -> Column:
        """Return the tick that contains the timestamp."""
        return datetime_to_tick(timestamp, self.epoch, self.tick_seconds)

    def day(self, tick: Column) -> Column:
        """Return the start date of a tick."""
        seconds = tick * self.tick_seconds + (self.epoch - EPOCH) // timedelta(
            seconds=1
        )
        return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))

    def time(self, tick: int) -> datetime:
        """Return the start time of a tick."""
        return self.epoch + timedelta(seconds=tick * self.tick_seconds)


UNIX_SECONDS = TickScale()


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, which may be negative."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the floor of `seconds_between`."""
    return floor(seconds_between(start, end)).cast("long")


def datetime_to_tick(
    timestamp: Column, epoch: datetime = EPOCH, tick_seconds: int = 1
) -> Column:
    """Convert a timestamp to whole ticks since `epoch`, as stored in counter tables."""
    return floor(
        seconds_between(timestamp_literal(epoch), timestamp) / tick_seconds
    ).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, preserving sort order."""
    return (seconds_between(timestamp_literal(EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def retention_cutoff(
    end: Column, now: Column, min_age_days: int = MIN_RETENTION_DAYS
) -> Column:
    """Return `end` if it is older than `min_age_days`, otherwise `now` minus `min_age_days`.

    Age is measured in calendar days, so an `end` early on the oldest protected day is moved forward
    to the current time of day.
    """
    oldest_protected = now - make_dt_interval(lit(min_age_days))
    return when(datediff(now, end) > min_age_days, end).otherwise(oldest_protected)


def retention_cutoff_literal(now: datetime, end: datetime | None = None) -> Column:
    """Return `retention_cutoff` as a constant expression, allowing predicate pushdown."""
    return retention_cutoff(timestamp_literal(end), timestamp_literal(now))
