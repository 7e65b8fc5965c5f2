"""Windowing strategies as small frozen specs, applied with ``window_into``.

A spec says how rows are assigned to event-time windows; ``window_into``
adds ``window_start`` and ``window_end`` columns (a row lands in several
windows for sliding specs, in a merged span for sessions, in none for the
global window).  Grouping operators then simply group by the window columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, add_micros, fixed_window_start, micros, sliding_window_starts
from tessera.operators.sessions import with_session_start


@dataclass(frozen=True)
class Fixed:
    """[k*size + offset, (k+1)*size + offset), 0 <= offset < size."""

    size_us: int
    offset_us: int = 0


@dataclass(frozen=True)
class Sliding:
    """[k*period + offset, k*period + offset + size); a row is in every window covering it."""

    size_us: int
    period_us: int
    offset_us: int = 0


@dataclass(frozen=True)
class Sessions:
    """Per key, spans [ts, ts + gap) that overlap merge; rows exactly a gap apart split."""

    gap_us: int
    keys: tuple[str, ...] = ()
    bucket_us: int = HOUR


@dataclass(frozen=True)
class Global:
    """One window holding everything; adds no columns."""


def window_into(df: DataFrame, ts: str, spec) -> DataFrame:
    """Assign rows to the windows of ``spec`` by event time ``ts``."""
    if isinstance(spec, Global):
        return df
    if isinstance(spec, Fixed):
        if not 0 <= spec.offset_us < spec.size_us:
            raise ValueError("a fixed window's offset must lie in [0, size)")
        start = fixed_window_start(ts, spec.size_us, spec.offset_us)
        return df.withColumn("window_start", start).withColumn("window_end", add_micros("window_start", spec.size_us))
    if isinstance(spec, Sliding):
        shifted = add_micros(ts, -spec.offset_us)
        starts = F.transform(
            sliding_window_starts(shifted, spec.size_us, spec.period_us), lambda s: add_micros(s, spec.offset_us)
        )
        out = df.withColumn("window_start", F.explode(starts))
        return out.withColumn("window_end", add_micros("window_start", spec.size_us))
    if isinstance(spec, Sessions):
        s = with_session_start(df, list(spec.keys), ts, spec.gap_us, spec.bucket_us, out="window_start")
        part = [*spec.keys, "window_start"]
        last = s.groupBy(*part).agg(F.max(micros(ts)).alias("__last"))
        s = s.join(last, part)
        return s.withColumn("window_end", F.timestamp_micros(F.col("__last") + F.lit(spec.gap_us))).drop("__last")
    raise TypeError(f"unknown window spec {spec!r}")


def side_window_start(main_window_end: Column | str, side_size_us: int) -> Column:
    """Start of the side-input window holding the main window's last instant."""
    return fixed_window_start(add_micros(main_window_end, -1), side_size_us)
