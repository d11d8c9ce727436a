"""Locating and replacing spans of a text with built-in functions, within the text's own row.

A span has a ``start`` and an exclusive ``end``, in code points from 0.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a ``value`` that is computed once, however often a lambda within uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it. Doubling the reach takes n log n steps."""

    def double_reach(so_far: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            so_far,
            lambda own, at: F.when(
                at >= reach, combine(so_far[at - reach], own)
            ).otherwise(own),
        )

    def scan(bound: Column) -> Column:
        last_step = F.floor(F.log2(F.size(bound) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), bound, double_reach)

    return let(values, scan)


def split_on_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches, ``values``, and the ``gaps`` around them; null if there is none."""

    def with_gaps(values: Column) -> Column:
        parts = F.struct(values.alias("values"), F.split(text, pattern).alias("gaps"))
        return F.when(F.size(values) > 0, parts)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def locate_matches(parts: Column) -> Column:
    """For each match of a bound ``split_at``: its ``value``, ``start`` and ``end``.

    Each also has some of the text ``before`` and ``after`` it, up to the neighbouring matches.
    """
    values, gaps = parts["values"], parts["gaps"]
    strides = F.transform(
        values, lambda value, at: F.length(gaps[at]) + F.length(value)
    )
    return F.transform(
        prefix_scan(strides, add),
        lambda end, at: F.struct(
            values[at].alias("value"),
            (end - F.length(values[at])).alias("start"),
            end.alias("end"),
            F.right(gaps[at], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[at + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )


def preceding_max_ends(spans: Column) -> Column:
    """For each of the sorted spans, and for the place after them, the furthest earlier end."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of the sorted spans replaced. Overlapping ones are replaced as one."""

    def rewrite(found: Column, reach: Column, characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def lead_up_to(span: Column, at: Column) -> Column:
            lead = F.concat(between(reach[at], span["start"]), replacement(span))
            return F.when(span["start"] >= reach[at], lead)

        tail = between(reach[F.size(found)], F.size(characters))
        return F.concat(F.array_join(F.transform(found, lead_up_to), ""), tail)

    def rewrite_any(found: Column) -> Column:
        # A substring is sought from the start of the text, which is quadratic over many spans.
        parts = F.struct(
            preceding_max_ends(found).alias("reach"),
            F.split(text, "").alias("characters"),
        )
        rewritten = let(
            parts, lambda bound: rewrite(found, bound["reach"], bound["characters"])
        )
        return F.when(F.size(found) > 0, rewritten).otherwise(text)

    return let(spans, rewrite_any)
