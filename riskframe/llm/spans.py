"""Find patterns with their positions, in Spark expressions only.

A pattern's matches come from ``regexp_extract_all`` and the text between them
from ``split``; adding up both lengths gives each match's place in code points.
Patterns should use possessive quantifiers, so that long runs of one kind of
character cost time in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"
PLACE = "struct<start:int,rank:int,kind:string,end:int>"


@dataclass(frozen=True)
class Pattern:
    """A kind of span: its regular expression and a test that a match must pass."""

    kind: str
    regex: str
    accept: Callable[[Column], Column] | None = None


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Accepted matches of one pattern, leftmost first and without overlap."""

    def located(found: Column) -> Column:
        gaps = F.split(text, pattern.regex, -1)
        pieces = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))

        def step(state: Column, piece: Column) -> Column:
            start = state["at"] + F.length(piece["gap"])
            end = start + F.length(piece["value"])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(pattern.kind).alias("kind"),
                end.alias("end"), piece["value"].alias("value"),
            )
            keep = pattern.accept(piece["value"]) if pattern.accept else F.lit(True)
            return F.struct(
                end.alias("at"),
                F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.when(
            F.size(found) > 0, F.aggregate(pieces, start, step, lambda state: state["spans"])
        ).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)), located)


def find_all(text: Column, patterns: list[Pattern]) -> Column:
    """Spans of every pattern, by start and then in the patterns' order."""
    return F.array_sort(F.concat(*(find_spans(text, p, i) for i, p in enumerate(patterns))))


def places(spans: Column) -> Column:
    """The spans without what they hold, to be written where secrets must not be."""
    return F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
