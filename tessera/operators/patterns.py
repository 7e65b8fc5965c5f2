"""Row-pattern matching for 'any row, then k or more rises, then one fall'.

Per key, rows are ordered; a row is UP when its value exceeds the previous
row's, DOWN when it is below.  The pattern ``A UP{k,} DOWN`` (greedy,
leftmost, resuming after each match's last row) is found without sending a
key's rows to one task:

1. each key's rows are cut into buckets and numbered there, once, and stored
   as a few numbers per row;
2. within a bucket every row that is not UP and the UP rows after it become
   one run; only long runs and those at a bucket's ends are kept;
3. runs that go on in the next bucket are put together;
4. a match is a run of at least k rises followed by a DOWN row.  The only
   sequential part is when a run's leading row is the fall that ended the
   previous match: that row is consumed, the run loses one rise.  This is
   settled over long runs, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

UP, DOWN, FLAT = 1, -1, 0


def classify_moves(df: DataFrame, key: str, order: list[str], time_col: str, value: str, bucket: Column) -> DataFrame:
    """(key, part, n, t, v, move) per row: its bucket, number in it, time, value, and 1 up, -1 down, 0 flat or first."""
    w = Window.partitionBy("key", "part").orderBy(*order)
    rows = df.withColumns({"key": F.col(key), "part": bucket}).select(
        "key", "part", F.row_number().over(w).alias("n"), F.unix_micros(time_col).alias("t"), F.col(value).alias("v"), F.lag(value).over(w).alias("prev")
    )
    rows = stored(rows, "numbered-rows")
    last = rows.groupBy("key", "part").agg(F.max_by("v", "n").alias("last"))
    before = last.select("key", "part", F.lag("last").over(Window.partitionBy("key").orderBy("part")).alias("before"))
    prev = F.when(F.col("n") == 1, F.col("before")).otherwise(F.col("prev"))
    move = F.when(F.col("v") > prev, UP).when(F.col("v") < prev, DOWN).otherwise(FLAT)
    return rows.join(before, ["key", "part"]).select("key", "part", "n", "t", "v", move.alias("move"))


def _runs(moves: DataFrame, min_rises: int) -> DataFrame:
    """Runs of at least ``min_rises`` rises, numbered per key, with the rows before and after them.

    Values rise within a run, so its first and last rise are the least and greatest.
    """
    is_up, within = F.col("move") == UP, Window.partitionBy("key", "part")
    up, lead = (lambda c: F.when(is_up, F.col(c))), (lambda c: F.when(~is_up, F.col(c)))
    runs = moves.withColumn("run", F.sum((~is_up).cast("long")).over(within.orderBy("n"))).groupBy("key", "part", "run").agg(
        F.max(lead("t")).alias("lead_t"), F.max(lead("v")).alias("lead_v"), F.max(lead("move")).alias("lead_move"), F.count(up("n")).alias("ups"),
        F.min(up("t")).alias("first_up_t"), F.min(up("v")).alias("first_up_v"), F.max(up("v")).alias("last_v"),
    )
    heads = ["t", "v", "move"]
    runs = runs.withColumns({f"next_{c}": F.lead(f"lead_{c}").over(within.orderBy("run")) for c in heads})
    # Run 0 goes on from an earlier bucket; run 1 begins with the row after it.
    runs = stored(runs.where((F.col("run") <= 1) | F.col("next_t").isNull() | (F.col("ups") >= min_rises)), "runs")
    carried = runs.groupBy("key", "part").agg(F.max("run").alias("begun")).select(
        "key", "part", F.coalesce(F.sum("begun").over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")
    )
    runs = runs.join(carried, ["key", "part"]).withColumn("run_pos", F.col("earlier") + F.col("run"))
    follows = runs.where("run = 1").select("key", (F.col("run_pos") - 1).alias("run_pos"), F.lit(0).cast("long").alias("ups"), *[F.col(f"lead_{c}").alias(f"next_{c}") for c in heads])
    whole = runs.drop("part", "run", "earlier").unionByName(follows, allowMissingColumns=True).groupBy("key", "run_pos").agg(
        F.sum("ups").alias("ups"), F.min("first_up_t").alias("first_up_t"), F.min("first_up_v").alias("first_up_v"),
        *[F.max(c).alias(c) for c in ["last_v", *(f"{side}_{c}" for side in ("lead", "next") for c in heads)]],
    )
    down = lambda c: F.coalesce(F.col(c) == DOWN, F.lit(False))
    return whole.where(F.col("ups") >= min_rises).withColumns({"lead_is_down": down("lead_move"), "next_is_down": down("next_move")}).drop("lead_move", "next_move")


def _resolve(runs: DataFrame, min_rises: int) -> DataFrame:
    """Runs that match; ``consumed`` if the match before took the leading row.

    Only a run with no rise to spare depends on the run before it: it matches
    if that one does not.  So each takes its turn from the last sure one.
    """
    w = Window.partitionBy("key").orderBy("run_pos")
    linked = F.col("lead_is_down") & F.coalesce(F.lag("run_pos").over(w) == F.col("run_pos") - 1, F.lit(False))
    sure = ~F.col("next_is_down") | (F.col("ups") > min_rises) | ~F.col("linked")
    last = F.last(F.when(sure, F.struct("run_pos", "next_is_down")), ignorenulls=True).over(w)
    even = (F.col("run_pos") - F.col("sure.run_pos")) % 2 == 0
    known = runs.withColumn("linked", linked).withColumn("sure", last).withColumn("matched", F.col("sure.next_is_down") == even)
    consumed = F.col("linked") & F.coalesce(F.lag("matched").over(w), F.lit(False))
    return known.withColumn("consumed", consumed).where("matched")


def rise_then_drop(
    df: DataFrame, key: str, order: list[str], time_col: str, value: str, bucket: Column, min_rises: int = 3
) -> DataFrame:
    """One row per match: key, start_time, end_time, rises, start/peak/drop values.

    ``order`` must be a total order per key whose first column is ``time_col``
    (a timestamp); ``value`` is a bigint column.
    """
    runs = _runs(classify_moves(df, key, order, time_col, value, bucket), min_rises)
    first = lambda c: F.when(F.col("consumed"), F.col(f"first_up_{c}")).otherwise(F.col(f"lead_{c}"))
    return _resolve(runs, min_rises).select(
        F.col("key").alias(key), F.timestamp_micros(first("t")).alias("start_time"), F.timestamp_micros("next_t").alias("end_time"),
        (F.col("ups") - F.col("consumed").cast("long")).alias("rises"),
        first("v").alias("start_price"), F.col("last_v").alias("peak_price"), F.col("next_v").alias("drop_price"),
    )
