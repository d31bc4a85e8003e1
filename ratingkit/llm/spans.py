"""Spans of regular-expression matches in text columns, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"
CONTEXT = 40


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column of spans for each kind: its leftmost matches that don't overlap, in order.

    Positions are code points and ``end`` is exclusive. A span has up to 40 characters of the text
    before and after it, as far as the neighbouring matches of its kind. The parts between matches
    give the positions, so a text is searched twice only where it has a match.
    """
    for kind, pattern in patterns.items():
        rows = rows.withColumn(kind, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    for kind, pattern in patterns.items():
        rows = rows.withColumn(kind, F.when(F.size(kind) > 0, _placed(kind, F.col(kind), F.split(text, pattern, -1)))
                               .otherwise(F.expr(f"cast(array() as array<{SPAN}>)")))
    return rows


def _placed(kind: str, found: Column, between: Column) -> Column:
    start = F.expr(f"named_struct('at', 0, 'out', cast(array() as array<{SPAN}>))")

    def add(so_far: Column, part: Column) -> Column:
        first = so_far["at"] + F.length(part["gap"])
        last = first + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(CONTEXT)).alias("before"), F.left(part["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(last.alias("at"), F.concat(so_far["out"], F.array(span).cast(f"array<{SPAN}>")).alias("out"))

    parts = F.arrays_zip(found.alias("value"), F.slice(between, F.lit(1), F.size(found)).alias("gap"),
                         F.slice(between, F.lit(2), F.size(found)).alias("next"))
    return F.aggregate(parts, start, add, lambda end: end["out"])


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: str, kind: str) -> Column:
    """How many spans of a column are of a kind, as n_<kind>."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def redacted(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span, given in order of start, replaced by a mark; spans that overlap
    become one."""
    def replace(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        more = F.when(span["start"] >= so_far["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.concat(so_far["out"], more).alias("out"))

    return F.aggregate(spans, F.expr("named_struct('at', 0, 'out', '')"), replace,
                       lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))
