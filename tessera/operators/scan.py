"""Running (prefix) aggregates over ordered keyed rows, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; when one auction or bidder holds a third of all rows that task
becomes the whole job.  ``running`` splits each key's sequence into buckets
of a coarse, order-preserving value (for example the hour of the event
time), so a hot key is spread over as many tasks as it has buckets:

1. a window partitioned by ``(key, bucket)`` gives the prefix within the bucket;
2. a grouped aggregate gives one summary row per ``(key, bucket)``;
3. a window over those summaries (a key has one row per bucket, a bounded
   number) gives the carry from all earlier buckets;
4. the carry is joined back on ``(key, bucket)`` and combined with step 1.

The bucket must be non-decreasing in the order: rows of an earlier bucket
must come before rows of a later one.  Keys must be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


@dataclass(frozen=True)
class Prefix:
    """One running aggregate.

    name: str
        Output column.
    fn: 'max', 'min' or 'sum'.
    value: the column folded.
    inclusive: whether the current row is part of its own prefix.
    peers: rows equal in the (single, numeric) order column are treated
        alike: an inclusive prefix holds all of them, an exclusive prefix
        none of them.  Without it the order must be total.
    """

    name: str
    fn: str
    value: Column
    inclusive: bool = True
    peers: bool = False


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "max":
        return F.greatest(carry, local)
    if fn == "min":
        return F.least(carry, local)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column | None,
    specs: list[Prefix],
) -> DataFrame:
    """Add one column per ``Prefix`` holding the running aggregate per key.

    ``order`` must be a total order within a key unless every spec sets
    ``peers`` (then it must be one numeric column).  With
    ``bucket=None`` the scan is a single window per key (fine for keys known
    to be small).
    """
    tmp_vals = {s.name: f"__v_{s.name}" for s in specs}
    d = df
    for s in specs:
        d = d.withColumn(tmp_vals[s.name], s.value)

    def frame(part: list, s: Prefix):
        w = Window.partitionBy(*part).orderBy(*order)
        if s.peers:
            end = Window.currentRow if s.inclusive else -1
            return w.rangeBetween(Window.unboundedPreceding, end)
        end = Window.currentRow if s.inclusive else -1
        return w.rowsBetween(Window.unboundedPreceding, end)

    if bucket is None:
        for s in specs:
            agg = _AGG[s.fn](F.col(tmp_vals[s.name])).over(frame(keys, s))
            if s.fn == "sum" and not s.inclusive:
                agg = F.coalesce(agg, F.lit(0))
            d = d.withColumn(s.name, agg)
        return d.drop(*tmp_vals.values())

    b = "__bucket"
    d = d.withColumn(b, bucket)
    part = [*keys, b]
    local = d
    for s in specs:
        local = local.withColumn(
            f"__l_{s.name}", _AGG[s.fn](F.col(tmp_vals[s.name])).over(frame(part, s))
        )
    # The summary is aggregated map-side from the (column-pruned) input, so its
    # shuffle carries one row per key, bucket and map task, not the rows.
    summary = d.groupBy(*part).agg(
        *[_AGG[s.fn](F.col(tmp_vals[s.name])).alias(f"__t_{s.name}") for s in specs]
    )
    w_carry = (
        Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)
    ).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        *[_AGG[s.fn](F.col(f"__t_{s.name}")).over(w_carry).alias(f"__c_{s.name}") for s in specs],
    )
    out = local.join(summary, on=part, how="inner")
    for s in specs:
        out = out.withColumn(s.name, _combine(s.fn, F.col(f"__c_{s.name}"), F.col(f"__l_{s.name}")))
    drop = [b, *tmp_vals.values()]
    drop += [f"__l_{s.name}" for s in specs] + [f"__c_{s.name}" for s in specs]
    return out.drop(*drop)
