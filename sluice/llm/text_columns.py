"""Column expressions over texts that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays, unlike ``lower``."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def space_words(text: Column) -> Column:
    """The runs of anything but ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Items that a running fold takes together, and characters in one stretch of a long text.
BLOCK, STRETCH = 128, 512


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The state of type ``kind`` after each item: like ``aggregate``, but every state is kept.

    States are gathered in blocks, because adding to an array copies it; so the time grows with the number of items.
    """

    def through(before: Column, block: Column) -> Column:
        begin = F.struct(before.alias("state"), F.array().cast(f"array<{kind}>").alias("all"))

        def add(so_far: Column, item: Column) -> Column:
            return once(step(so_far["state"], item).cast(kind), lambda new: F.struct(new.alias("state"), F.concat(so_far["all"], F.array(new)).alias("all")))

        return F.aggregate(block, begin, add)

    def add_block(so_far: Column, block: Column) -> Column:
        return once(through(so_far["state"], block), lambda new: F.struct(new["state"].alias("state"), F.concat(so_far["all"], F.array(new["all"])).alias("all")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))
    begin = F.struct(start.cast(kind).alias("state"), F.array().cast(f"array<array<{kind}>>").alias("all"))
    return F.aggregate(blocks, begin, add_block, lambda s: F.flatten(s["all"]))


def stretches(text: Column) -> Column:
    """A text in pieces of ``STRETCH`` characters, for ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (from 0, exclusive) of a text in ``stretches``, without going over what lies before them."""
    first = F.floor(start / STRETCH).cast("int")
    touched = F.slice(pieces, first + 1, F.floor((end - 1) / STRETCH).cast("int") - first + 1)
    return F.when(end > start, F.substring(F.array_join(touched, ""), start - first * STRETCH + 1, end - start)).otherwise(F.lit(""))
