"""Positions of pattern matches in texts, as built-in column expressions.

A span is a struct (kind, start, end) in code points, ``end`` exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
_MATCHES = "array<struct<gap:string,text:string,start:int,end:int>>"
_PART = 1024


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's own lambdas use it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each of the numbers, 0 and all numbers before it put together by ``step``, such as a sum.

    Growing an array copies it, so the numbers are taken in about as many
    parts as each part has numbers, and every part starts from the parts before.
    """
    def scan(part: Column, first: Column) -> Column:
        return F.aggregate(part, F.array(first), lambda done, x: F.concat(done, F.array(step(done[F.size(done) - 1], x))))

    def by_part(parts: Column) -> Column:
        firsts = scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), step)), F.lit(0))
        return F.flatten(F.zip_with(parts, F.slice(firsts, 1, F.size(parts)),
                                    lambda part, first: F.slice(scan(part, first), 1, F.size(part))))

    def cut(numbers: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(numbers))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), size)
        return F.transform(starts, lambda i: F.slice(numbers, i, size))

    return bound(bound(values, cut), by_part)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs (gap, text, start, end); ``gap`` is what lies before the match.

    Splitting by the pattern gives the text between matches, and with the
    matches' own lengths that gives their places.
    """
    # The last gap has no match after it.
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("text"))),
                     lambda pair: pair["text"].isNotNull())

    def place(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(pair["gap"].alias("gap"), pair["text"].alias("text"), start.alias("start"),
                        (start + F.length(pair["text"])).alias("end"))

    placed = bound(pairs, lambda found: F.zip_with(found, running(
        F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["text"])), lambda a, b: a + b), place))
    return F.when(text.rlike(pattern), placed.cast(_MATCHES)).otherwise(F.array().cast(_MATCHES))


def spans(kind: str, text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """The spans of one kind: the pattern's matches whose text is ``valid``."""
    found = matches(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: F.coalesce(valid(m["text"]), F.lit(False)))
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end"))).cast(SPANS)


def count_of(found: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_cuts(text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``body(cut)``, where ``cut(start, end)`` is that piece of ``text``.

    Pieces come from short parts of the text, which saves counting its
    characters from the start for each of them.
    """
    def cut_from(parts: Column) -> Callable[[Column, Column], Column]:
        def cut(start: Column, end: Column) -> Column:
            first, last = F.floor(start / _PART).cast("int"), F.floor(end / _PART).cast("int")
            return F.substring(F.array_join(F.slice(parts, first + 1, last - first + 1), ""), start % _PART + 1, end - start)

        return cut

    return bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0)), lambda parts: body(cut_from(parts)))


def replaced(text: Column, found: Column, mark: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with each span replaced by ``mark(kind, length, fresh)``.

    ``length`` is that of the part outside all earlier spans; ``fresh`` tells
    whether that is the whole span.
    """
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))

    def join(cut: Callable[[Column, Column], Column], spans: Column) -> Column:
        def piece(s: Column, at: Column) -> Column:
            start = F.greatest(at, s["start"])
            return F.concat(cut(at, start), mark(s["kind"], F.greatest(at, s["end"]) - start, s["start"] >= at))

        pieces = F.zip_with(spans, running(spans["end"], lambda a, b: F.greatest(a, b)), piece)
        return F.concat(F.array_join(pieces, ""), cut(F.array_max(spans["end"]), F.length(text)))

    whole = with_cuts(text, lambda cut: bound(ordered, lambda spans: join(cut, spans)))
    return F.when(F.size(found) > 0, whole).otherwise(text)


def masked(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans are cut as one."""
    return replaced(text, found, lambda kind, length, fresh: F.when(
        fresh, F.concat(F.lit("["), F.upper(kind), F.lit("]"))).otherwise(F.lit("")))
