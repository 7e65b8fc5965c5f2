"""Row patterns: find sequences of rows that match a regular expression over row conditions.

    matched = match_rows(events, ["user"], ["ts", "id"], "start (view | click)* buy",
                         {"start": F.col("kind") == "signup", ...}, bucket=F.to_date("ts"))

Matches are found from left to right, do not overlap, and prefer what the pattern
prefers (quantifiers take as many rows as they can, or as few if followed by '?').

A key's rows are cut into buckets, so that a busy key is shared by many tasks.
The pattern becomes two automata.  The first reads rows from the last to the
first and knows, at each row, which parts of the pattern can still be completed
from there on.  With that knowledge the second one reads forwards and never has
to go back.  For each bucket one pass works out where both would arrive from any
state; these summaries are chained per key; a second pass marks the rows.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDLE = 0  # between matches
DONE = -1  # the pattern is complete
MAX_NAMES = 10  # conditions of one pattern
_TOKEN = re.compile(r"\s*(?:(\w+)|([|()])|([*+?]|\{\d+(?:,\d*)?\})(\??))")


def _parse(pattern: str) -> tuple:
    """Nested tuples: ('row', name), ('then', parts), ('or', parts), ('times', part, least, most or None, lazy)."""
    at = 0

    def peek() -> re.Match | None:
        return _TOKEN.match(pattern, at)

    def choice() -> tuple:
        nonlocal at
        parts = [sequence()]
        while (token := peek()) and token[2] == "|":
            at = token.end()
            parts.append(sequence())
        return parts[0] if len(parts) == 1 else ("or", parts)

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while (token := peek()) and (token[1] or token[2] == "("):
            at = token.end()
            part = ("row", token[1])
            if not token[1]:
                part = choice()
                closing = peek()
                if not closing or closing[2] != ")":
                    raise ValueError(f"missing ')' in pattern {pattern!r}")
                at = closing.end()
            while (times := peek()) and times[3]:
                at = times.end()
                least, most = {"*": (0, None), "+": (1, None), "?": (0, 1)}.get(times[3], (None, None))
                if least is None:
                    bounds = times[3][1:-1].split(",")
                    least, most = int(bounds[0]), int(bounds[-1]) if bounds[-1] else None
                    if most is not None and most < least:
                        raise ValueError(f"quantifier {times[3]} of pattern {pattern!r} ends before it begins")
                part = ("times", part, least, most, bool(times[4]))
            parts.append(part)
        return ("then", parts)

    tree = choice()
    if pattern[at:].strip():
        raise ValueError(f"cannot read pattern {pattern!r} from {pattern[at:]!r}")
    return tree


class RowPattern(NamedTuple):
    """A compiled pattern.

    names: the conditions, in the order of the bits of a row's code.
    labels: for each state of the forward automaton the condition that its last row met.
    back: for each state of the backward automaton, its successor by a row's code.
    forth: for each state of the forward automaton and each one of the backward automaton
        at the row, (next state, whether a match starts with the row).
    """

    names: list[str]
    labels: list[str | None]
    back: list[list[int]]
    forth: list[list[tuple[int, bool]]]


def compile_pattern(pattern: str) -> RowPattern:
    labels: list[str | None] = [None]
    follow: dict[int, list[int]] = {}

    def build(part: tuple, after: Callable[[], list[int]]) -> list[int]:
        """The states that can read the first row of ``part``, in order of preference; ``after`` gives those that follow it."""
        kind = part[0]
        if kind == "row":
            state = len(labels)
            labels.append(part[1])
            pending.append((state, after))
            return [state]
        if kind == "or":
            return [state for option in part[1] for state in build(option, after)]
        if kind == "then":
            first = after
            for one in reversed(part[1]):
                first = (lambda one, rest: lambda: build_once(one, rest))(one, first)
            return first()
        _, inner, least, most, lazy = part
        if least:
            fewer = ("times", inner, least - 1, None if most is None else most - 1, lazy)
            return build(("then", [inner, fewer]), after)
        if most == 0:
            return after()
        if most is None:
            loop: list[int] = []

            def again() -> list[int]:
                return after() + loop if lazy else loop + after()

            loop += [s for s in build(inner, again) if s != DONE]
            return again()
        more = build(("then", [inner, ("times", inner, 0, most - 1, lazy)]), after)
        return after() + more if lazy else more + after()

    built: dict[tuple[int, int], list[int]] = {}
    kept: list = []

    def build_once(part: tuple, after: Callable[[], list[int]]) -> list[int]:
        key = (id(part), id(after))
        if key not in built:
            kept.append((part, after))  # keeps their ids from being given away
            built[key] = []
            built[key] = build(part, after)
        return built[key]

    pending: list[tuple[int, Callable[[], list[int]]]] = []
    start = build(_parse(pattern), lambda: [DONE])
    while pending:
        state, after = pending.pop()
        follow[state] = list(dict.fromkeys(after()))
    follow[IDLE] = [s for s in dict.fromkeys(start) if s != DONE]  # a match has one row at least
    names = list(dict.fromkeys(name for name in labels if name))
    if len(names) > MAX_NAMES:
        raise ValueError(f"pattern {pattern!r} has more than {MAX_NAMES} conditions")
    bit = {name: 1 << k for k, name in enumerate(names)}

    alive: list[frozenset[int]] = [frozenset()]
    number, back = {alive[0]: 0}, []
    for later in alive:  # grows as new states are met
        row = []
        for code in range(1 << len(names)):
            now = frozenset(s for s in follow if s != IDLE and code & bit[labels[s]] and any(n == DONE or n in later for n in follow[s]))
            if now not in number:
                number[now] = len(alive)
                alive.append(now)
            row.append(number[now])
        back.append(row)

    def step(state: int, here: frozenset[int]) -> tuple[int, bool]:
        for following in follow[state]:
            if following in here:
                return following, state == IDLE
            if following == DONE:
                break
        return next(((s, True) for s in follow[IDLE] if s in here), (IDLE, False))

    return RowPattern(names, labels, back, [[step(s, here) for here in alive] for s in range(len(labels))])


def _whole_groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Cut sorted rows into (table, bounds of its groups); the rows of a group agree in the first ``width`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(width))))
        starts = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]]
        if held and keys[0] != tuple(held[-1].column(k)[-1].as_py() for k in range(width)):
            starts = [0, *starts]
        if starts:
            before = sum(map(len, held))
            table = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            yield table, list(dict.fromkeys([0, *(before + s for s in starts)]))
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held), [0, sum(map(len, held))]


def _alive(pattern: RowPattern, codes: Sequence[int], end: int) -> list[int]:
    """The backward automaton's state at each row, if it is in ``end`` after the last one."""
    out, back = [], pattern.back
    for code in reversed(codes):
        end = back[end][code]
        out.append(end)
    return out[::-1]


def _summarise(pattern: RowPattern, codes: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Where the automata arrive from any state: (backward states at the first row, forward states after the last row, matches started).

    The last two are listed for each backward state after the last row, and within it for each forward state before the first.
    """
    firsts, lasts, starts = [], [], []
    for end in range(len(pattern.back)):
        alive = _alive(pattern, codes, end)
        firsts.append(alive[0])
        for state in range(len(pattern.forth)):
            begun = 0
            for here in alive:
                state, new = pattern.forth[state][here]
                begun += new
            lasts.append(state)
            starts.append(begun)
    return firsts, lasts, starts


def match_rows(df: DataFrame, keys: list[str], order: list[str], pattern: str, define: Mapping[str, Column], bucket: Column) -> DataFrame:
    """The rows of all matches: the columns of ``df``, ``match`` (from 1 per key, in order) and ``matched_as`` (the condition's name).

    ``pattern`` holds names, ``|``, parentheses and the quantifiers ``* + ? {n} {n,} {n,m}``.
    A name stands for one row that meets the condition in ``define``; a name without one
    stands for any row.  A null condition is not met, and a match has at least one row.

    ``keys`` must not be null and ``order`` must be total within a key (nulls come first).
    ``bucket`` must not fall in that order; a bucket's rows have to fit in a task.
    """
    compiled = compile_pattern(pattern)
    unknown = set(define) - set(compiled.names)
    if unknown:
        raise ValueError(f"conditions {sorted(unknown)} do not occur in pattern {pattern!r}")
    columns, width, part = df.columns, len(keys) + 1, [*keys, "__bucket"]
    codes = [F.when(F.coalesce(define[name], F.lit(False)), 1 << k).otherwise(0) if name in define else F.lit(1 << k) for k, name in enumerate(compiled.names)]
    coded = df.withColumns({"__bucket": bucket, "__code": sum(codes[1:], codes[0])})
    key_fields = [coded.schema[c] for c in part]
    long_list = T.ArrayType(T.LongType())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, width):
            codes = table.column("__code").to_pylist()
            found = [_summarise(compiled, codes[a:b]) for a, b in zip(bounds, bounds[1:])]
            firsts = table.select(part).take(bounds[:-1]).combine_chunks()
            yield from pa.table([*firsts.columns, *(pa.array(c, pa.list_(pa.int64())) for c in zip(*found))], [*part, "firsts", "lasts", "starts"]).to_batches()

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(compiled.forth)
        for table, bounds in _whole_groups(batches, width - 1):
            firsts, lasts, starts = (table.column(c).to_pylist() for c in ("firsts", "lasts", "starts"))
            ends, states, before = ([0] * len(table) for _ in range(3))
            for a, b in zip(bounds, bounds[1:]):
                for k in range(b - 2, a - 1, -1):
                    ends[k] = firsts[k + 1][ends[k + 1]]
                for k in range(a + 1, b):
                    way = ends[k - 1] * n + states[k - 1]
                    states[k], before[k] = lasts[k - 1][way], before[k - 1] + starts[k - 1][way]
            yield from pa.table([*table.select(part).columns, *(pa.array(c, pa.int64()) for c in (ends, states, before))], [*part, "__end", "__state", "__before"]).to_batches()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, width):
            codes, ends, states, before = (table.column(c).to_pylist() for c in ("__code", "__end", "__state", "__before"))
            match, label = [], []
            for a, b in zip(bounds, bounds[1:]):
                state, begun = states[a], before[a]
                for here in _alive(compiled, codes[a:b], ends[a]):
                    state, new = compiled.forth[state][here]
                    begun += new
                    match.append(begun)
                    label.append(compiled.labels[state])
            labels = pa.array(label, pa.string())
            marked = table.select(columns).append_column("match", pa.array(match, pa.int64())).append_column("matched_as", labels)
            yield from marked.filter(labels.is_valid()).to_batches()

    rows = coded.repartition(*part)
    summaries = rows.select(*part, *order, "__code").sortWithinPartitions(*part, *order).mapInArrow(
        summarise, T.StructType([*key_fields, *(T.StructField(c, long_list) for c in ("firsts", "lasts", "starts"))])
    )
    states = summaries.repartition(*keys).sortWithinPartitions(*part).mapInArrow(
        chain, T.StructType([*key_fields, *(T.StructField(c, T.LongType()) for c in ("__end", "__state", "__before"))])
    )
    placed = rows.join(states, part).select(*part, *(c for c in coded.columns if c not in part), "__end", "__state", "__before")
    return placed.repartition(*part).sortWithinPartitions(*part, *order).mapInArrow(
        mark, T.StructType([*df.schema, T.StructField("match", T.LongType()), T.StructField("matched_as", T.StringType())])
    )
