"""Places of regular-expression matches, found with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chillgrid.llm.common import let

#: Running sums are taken within blocks of this many values, so that long lists stay fast.
BLOCK = 256
SPAN = "array<struct<start:bigint,end:bigint,hit:string>>"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_sum(values: Column) -> Column:
    """For each value of an array, the sum up to and including it."""

    def within(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int"))
        before = F.aggregate(
            blocks,
            F.array(F.lit(0).cast("long")),
            lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + _total(F.slice(v, b * BLOCK + 1, BLOCK)))),
        )
        return let(before, lambda base: F.transform(
            v, lambda x, i: F.get(base, F.floor(i / BLOCK).cast("int")) + x + _total(F.slice(v, i - i % BLOCK + 1, i % BLOCK))
        ))

    return let(values, within)


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, as ``SPAN``: code points from 0, end exclusive.

    The text between matches gives their places, so one long text with very
    many matches takes time in proportion to its length. A pattern must not
    match the empty string.
    """

    def place(hits: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
        steps = lambda gap: F.transform(
            hits, lambda h, i: F.get(gap, i) + F.when(i > 0, F.char_length(F.get(hits, i - 1))).otherwise(0)
        )
        spans = lambda starts: F.transform(hits, lambda h, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.char_length(h)).alias("end"), h.alias("hit")
        ))
        found = let(gaps, lambda gap: let(running_sum(steps(gap)), spans))
        return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans with the name and the place in the list of their kind."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["hit"].alias("hit")
    ))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
