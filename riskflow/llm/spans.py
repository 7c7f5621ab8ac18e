"""Positions of regular-expression matches as Spark columns, without Python in the tasks.

A span is a struct ``(start, rank, end, kind, found)``: offsets in code points, the end
exclusive, ``rank`` the place of its kind in the caller's list.  Structs sort by start,
then kind.

A text may hold hundreds of thousands of matches, so nothing here copies all spans, or
reads the text from its beginning, for every span.  ``running`` gathers its results in
groups, and ``cut`` reads from a text that ``in_blocks`` has divided.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int, rank:int, end:int, kind:string, found:string>"
TEXT_BLOCK = 1024
GROUP = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, also where ``body`` loops over an array."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            result: str) -> Column:
    """Results of type ``result`` of a pass over ``items`` that carries an int; null ones are left out.

    ``step(state, item)`` returns the next state and the result.  Spark copies what an
    aggregation carries at every step, so a first pass only finds the state at the start of
    each group of items, and a second one gathers the results group by group.
    """
    none = F.array().cast(f"array<{result}>")

    def grouped(whole: Column) -> Column:
        last = F.greatest(F.floor((F.size(whole) - 1) / GROUP).cast("int"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * GROUP + 1, F.lit(GROUP)))

    def start_of_next(done: Column, group: Column) -> Column:
        state = F.aggregate(group, done["state"], lambda at, item: step(at, item)[0])
        return F.struct(state.alias("state"), F.array_append(done["starts"], done["state"]).alias("starts"))

    def gather(done: Column, item: Column) -> Column:
        state, value = step(done["state"], item)
        return F.struct(state.alias("state"), F.array_append(done["results"], value).alias("results"))

    def results(groups: Column) -> Column:
        zero = F.struct(first.alias("state"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(groups, zero, start_of_next, lambda done: done["starts"])
        return F.flatten(F.transform(F.arrays_zip(groups.alias("group"), starts.alias("start")), lambda g: F.aggregate(
            g["group"], F.struct(g["start"].alias("state"), none.alias("results")), gather, lambda done: done["results"])))

    return F.filter(let(let(items, grouped), results), lambda value: value.isNotNull())


def in_blocks(text: Column) -> Column:
    """``text`` as an array of strings of ``TEXT_BLOCK`` code points, the last one shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """The text from offset ``start`` up to ``end``; offsets outside the text are moved to its ends."""
    start = F.greatest(start, F.lit(0))
    size = F.greatest(end - start, F.lit(0))
    skipped = F.floor(start / TEXT_BLOCK).cast("int")
    inside = start - skipped * TEXT_BLOCK
    used = F.floor((inside + size) / TEXT_BLOCK).cast("int") + 1
    return F.substr(F.array_join(F.slice(blocks, skipped + 1, used), ""), inside + 1, size)


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    The matches and the gaps between them come from the same pattern, so their lengths add
    up to the offsets.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["gap"])
        end = begin + F.length(F.coalesce(pair["found"], F.lit("")))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["found"].alias("found"))
        return end, F.when(pair["found"].isNotNull(), span)

    return (F.when(F.regexp_like(text, F.lit(pattern)), running(pairs, F.lit(0), step, SPAN))
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def overlaps(spans: Column, others: Column) -> Column:
    """``spans`` in order as structs ``(span, meets)``: whether each overlaps one of ``others``.

    One pass compares each span with the furthest end among the others that start before it or
    with it, a pass in reverse with the nearest start among those that start after it.
    """
    entry = f"struct<start:int, later:boolean, meets:boolean, span:{SPAN}>"

    def tagged(side: Column, later: bool) -> Column:
        return F.transform(side, lambda s: F.struct(s["start"].alias("start"), F.lit(later).alias("later"),
                                                    F.lit(False).alias("meets"), s.alias("span")))

    def forward(far: Column, e: Column) -> tuple[Column, Column]:
        return (F.when(e["later"], far).otherwise(F.greatest(far, e["span"]["end"])),
                F.struct(e["start"].alias("start"), e["later"].alias("later"), (far > e["start"]).alias("meets"),
                         e["span"].alias("span")))

    def backward(near: Column, e: Column) -> tuple[Column, Column]:
        found = F.struct(e["span"].alias("span"), (e["meets"] | (near < e["span"]["end"])).alias("meets"))
        return F.when(e["later"], near).otherwise(e["start"]), F.when(e["later"], found)

    def both(merged: Column) -> Column:
        passed = running(merged, F.lit(0), forward, entry)
        return F.reverse(running(F.reverse(passed), F.lit(2**31 - 1), backward, f"struct<span:{SPAN}, meets:boolean>"))

    merged = F.array_sort(F.concat(tagged(spans, True), tagged(others, False)))
    none = F.array().cast(f"array<struct<span:{SPAN}, meets:boolean>>")
    return let(merged, lambda m: F.when(F.size(m) > 0, both(m)).otherwise(none))


def meeting(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap one of ``others``."""
    return F.transform(F.filter(overlaps(spans, others), lambda o: o["meets"]), lambda o: o["span"])


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.transform(F.filter(overlaps(spans, others), lambda o: ~o["meets"]), lambda o: o["span"])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
