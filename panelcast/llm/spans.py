"""Column expressions that find and replace pattern matches in texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:string,text:string>>"
# Matches whose places are added up together. Each step of an aggregate copies its state, so a state must stay short.
TOGETHER = 256


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, kind, text), in code points, end exclusive.

    What lies between matches is split off with the same pattern, so adding up lengths gives places.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    none = F.array().cast(SPAN)

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), F.lit(kind).alias("kind"),
                        span["text"].alias("text"))

    def add(state: Column, pair: Column) -> Column:
        end = pair["gap"] + F.char_length(pair["match"])
        span = F.struct(pair["gap"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("text"))
        return F.struct((state["at"] + end).alias("at"), F.concat(state["spans"], F.array(moved(span, state["at"]))).alias("spans"))

    def add_size(state: Column, part: Column) -> Column:
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def parts(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / TOGETHER).cast("int"))
        return F.transform(numbers, lambda number: F.aggregate(
            F.slice(pairs, number * TOGETHER + 1, F.lit(TOGETHER)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))

    def whole(parts: Column) -> Column:
        starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), add_size,
                             lambda state: state["starts"])
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.transform(part["spans"], lambda span: moved(span, start))))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))
    spans = once(once(pairs, parts), whole)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def replace_matches(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``replacement`` of it; null stays null."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    new = F.concat(F.transform(found, replacement), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with(between, new, lambda gap, match: F.concat(gap, match)), "")
    return F.when(F.regexp_like(text, F.lit(pattern)), replaced).otherwise(text)
