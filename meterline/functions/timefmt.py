"""Event-time parsing, day windows and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact wire form of an event time: yyyy-MM-dd HH:mm:ss, two-digit fields, no fraction.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The daily rollup window: one day, starting 22 hours after each UTC midnight.
DAY_SIZE = "1 day"
DAY_OFFSET = "22 hours"


def parse_event_time(text: Column) -> Column:
    """Event time text read as a UTC instant; null unless it is a real time in the exact form.

    Independent of the session time zone.
    """
    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(text.rlike(EVENT_TIME_REGEX), ts)


def day_window(ts: Column, size: str = DAY_SIZE, offset: str = DAY_OFFSET) -> Column:
    """Tumbling window struct (start, end) holding ``ts``; start included, end excluded."""
    return F.window(ts, size, startTime=offset)


def label(ts: Column) -> Column:
    """Text label 'yyyy-MM-dd HH:mm:ss' of a time (in the session zone; jobs set UTC)."""
    return F.date_format(ts, LABEL_FORMAT)


def arrival_order(prefix: str = "") -> list[Column]:
    """Arrival order of messages: broker time, then topic, partition, offset."""
    return [F.col(prefix + c) for c in ("arrived_at", "topic", "partition", "offset")]
