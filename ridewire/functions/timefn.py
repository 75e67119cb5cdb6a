"""Time helpers: epoch units, aligned windows and panes of sliding windows.

Windows are epoch-aligned and half-open, like Spark's ``window``.  A
sliding window whose length is a whole number of slides is the union of
``length / slide`` consecutive panes, so jobs sum each pane once and fan
the small pane table out to windows, instead of copying every input row
into every window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(as_col(ts))


def floor_div(c: Column, n: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def millis_floor(us: Column) -> Column:
    """Epoch milliseconds from epoch microseconds, truncated toward -inf."""
    return floor_div(us, 1000)


def seconds(duration: str | int | float) -> float:
    """Parse '60 seconds', '3 s', '1 minute', '45' into seconds."""
    if isinstance(duration, (int, float)):
        return float(duration)
    text = duration.strip().lower()
    parts = text.split()
    value = float(parts[0])
    unit = parts[1] if len(parts) > 1 else "s"
    scale = {
        "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
        "ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001,
        "m": 60, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
        "h": 3600, "hour": 3600, "hours": 3600,
    }[unit]
    return value * scale


def duration_micros(duration: str | int | float) -> int:
    return int(round(seconds(duration) * MICROS_PER_SECOND))


def bucket(us: Column, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` holding ``us``."""
    return floor_div(us, width_us)


def ts_from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def panes_per_window(length_us: int, slide_us: int) -> int:
    if length_us % slide_us:
        raise ValueError("window length must be a whole number of slides")
    return length_us // slide_us


def window_starts_of_pane(pane: Column, length_us: int, slide_us: int) -> Column:
    """Array of the start (in microseconds) of every window holding ``pane``."""
    n = panes_per_window(length_us, slide_us)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda k: (pane - k.cast("bigint")) * F.lit(slide_us),
    )
