"""Positions and replacement of pattern matches as column expressions.

A text may hold very many matches.  Folds that append to their result copy it each time, so
they run over blocks of bounded size; pieces are joined once, and cut from short chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Array elements per block, and code points per chunk of text.
BLOCK, CHUNK = 256, 4_096


def named(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)`` with the column computed once."""
    return F.transform(F.array(column), use)[0]


def part(array: Column, first: Column, n: Column) -> Column:
    """``n`` elements of an array from place ``first`` on, or nothing if ``n`` is 0.

    ``slice`` would read the whole array each time.
    """
    return F.when(n > 0, F.transform(F.sequence(first, first + n - 1), lambda i: F.get(array, i)))


def before_each(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of some integers, what ``add`` makes of all before it, beginning with 0."""
    start = lambda first: F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))
    step = lambda done, value: F.struct(add(done["at"], value).alias("at"), F.concat(done["out"], F.array(done["at"])).alias("out"))
    running = lambda array, first: F.aggregate(array, start(first), step, lambda done: done["out"])
    parts = lambda all_values: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_values) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.coalesce(part(all_values, i, F.least(F.lit(BLOCK), F.size(all_values) - i)), F.array().cast("array<int>"))
    )
    firsts = lambda blocks: running(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), add)), F.lit(0))
    return named(named(values, parts), lambda blocks: F.flatten(F.zip_with(blocks, firsts(blocks), running)))


def found(text: Column, pattern: str) -> Column:
    """Array of ``(start, end, value)`` of all matches of a pattern that never matches nothing.

    Offsets count code points; ``end`` is exclusive.  The array is empty without a match.
    """

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: s["gap"] + F.length(s["value"]))

        def span(step: Column, before: Column) -> Column:
            start = before + step["gap"]
            return F.struct(start.alias("start"), (start + F.length(step["value"])).alias("end"), step["value"].alias("value"))

        return F.zip_with(steps, before_each(lengths, lambda a, b: a + b), span)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.filter(F.zip_with(matches, gaps, lambda m, g: F.struct(g.alias("gap"), m.alias("value"))), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), named(steps, placed)).otherwise(F.array().cast(_SPANS))


def replaced(text: Column, pattern: str, change) -> Column:
    """The text with every match ``m`` of the pattern replaced by ``change(m)``."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda match: change(match))
    pieces = F.zip_with(F.split(text, pattern, -1), F.concat(matches, F.array(F.lit(""))), lambda gap, m: F.concat(gap, m))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with ``mask`` in place of each span; spans that overlap are masked as one."""

    def cut(chunks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        near = F.array_join(part(chunks, first, F.floor((end - 1) / CHUNK).cast("int") - first + 1), "")
        return F.when(start < end, F.substring(near, start - first * CHUNK + 1, end - start)).otherwise("")

    def pieces(chunks: Column, ordered: Column) -> Column:
        # A last span behind the text brings its end; it has no mask.
        ends = before_each(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        piece = lambda span, before: F.when(
            span["start"] >= before, F.concat(cut(chunks, before, span["start"]), F.when(span["last"], "").otherwise(mask))
        ).otherwise("")
        return F.array_join(F.zip_with(ordered, ends, piece), "")

    place = lambda start, end, last: F.struct(start.alias("start"), end.alias("end"), F.lit(last).alias("last"))
    length = F.length(text)
    ordered = F.concat(F.transform(F.array_sort(spans), lambda s: place(s["start"], s["end"], False)), F.array(place(length, length, True)))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return named(chunks, lambda chunks: named(ordered, lambda ordered: pieces(chunks, ordered)))
