"""Finding and masking credentials in texts.

Three patterns catch credentials by their surroundings or their form.  Others are caught by their
randomness: in every long string without spaces, the Shannon entropy of a sliding window of ``SPAN``
characters is followed.  When the window moves by one, only the counts of the leaving and of the
entering character change, so the entropy is updated from those two.  Each character class has its
own threshold, and an allow-list keeps known harmless forms and parts out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_columns import once, part, running, stretches

#: Kind: pattern, the group whose length counts, and its least length.  Kinds rank in this order.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "entropy")
SPAN = 20
#: Windows followed in one go; a longer string is cut up, since reaching a character costs its distance from the start.
STRETCH = 250
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character class: what a whole candidate must look like, and the entropy in bits from which a window is random.
CLASSES = {
    "hexadecimal": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    "lower case and digits": (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", 3.5),
    "upper case and digits": (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", 3.4),
    "letters and digits": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$", 3.6),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])(?=.*[+/_=-])[A-Za-z0-9+/_=-]+$", 3.7),
}
#: Harmless forms of a whole candidate: UUIDs and paths of words.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^/?[A-Za-z]+([/_-][A-Za-z]+)++[0-9]{0,4}/?$",
)
_ORDERED = ("abcdefghijklmnopqrstuvwxyz", "0123456789")
#: Characters of harmless parts: placeholder words, words after "your", and runs of the alphabet or of digits in order.
#: They count as one repeated character, so they lower the entropy of windows over them and of no others.
HARMLESS = "|".join((
    *(rf"(?<={word[:k]}){word[k]}(?={word[k + 1 :]})" for word in ("example", "placeholder") for k in range(len(word))),
    r"(?<=your[_-][a-z_-]{0,40})[a-z_-]",
    *(f"{run[k]}(?={run[k + 1 : k + 3]})" for run in _ORDERED for k in range(len(run) - 2)),
))
MASK = "[secret]"


def _placed(text: Column, pattern: str) -> Column:
    """``start, end, found`` of every match, in code points: matches and the gaps between them add up."""
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def places(parts: Column) -> Column:
        ends = running(
            parts, F.struct(F.lit(0), F.lit(0)), lambda at, x: once(at["end"] + F.length(x["gap"]), lambda start: F.struct(start, start + F.coalesce(F.length(x["found"]), F.lit(0)))),
            "struct<start:int,end:int>",
        )
        placed = F.zip_with(ends, parts, lambda at, x: F.struct(at["start"].alias("start"), at["end"].alias("end"), x["found"].alias("found")))
        return F.filter(placed, lambda x: x["found"].isNotNull())

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    return F.when(text.rlike(pattern), once(parts, places)).otherwise(nothing)


def _spread(n: Column) -> Column:
    """n * log2(n), the part of a character with ``n`` occurrences in a window's entropy."""
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def _random_part(candidate: Column, least: Column) -> Column:
    """``first, last``: starts of the first and last window with an entropy of ``least`` or more; null if none.

    The entropy of a window is log2(SPAN) - total / SPAN, where total adds ``_spread`` over its characters.
    """

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    most = (F.lit(math.log2(SPAN)) - least) * SPAN + 1e-9
    opening = F.substring(candidate, 1, SPAN)
    chars = F.array_distinct(F.split(opening, ""))
    total = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda a, c: a + _spread(count(opening, c)))
    unset = F.lit(None).cast("int")
    begin = F.struct(total.alias("total"), F.when(total <= most, 0).otherwise(unset).alias("first"), F.when(total <= most, 0).otherwise(unset).alias("last"))

    def move(state: Column, k: Column) -> Column:
        # The window starts at character k - 1 and moves to k (from 0).
        window = F.substring(candidate, k, F.lit(SPAN))
        leaves, enters = F.substring(candidate, k, F.lit(1)), F.substring(candidate, k + SPAN, F.lit(1))
        n, m = count(window, leaves), count(window, enters)
        changed = state["total"] - _spread(n) + _spread(n - 1) + _spread(m + 1) - _spread(m)
        total = F.when(leaves == enters, state["total"]).otherwise(changed)
        hot = total <= most
        return F.struct(
            total.alias("total"),
            F.coalesce(state["first"], F.when(hot, k)).alias("first"),
            F.when(hot, k).otherwise(state["last"]).alias("last"),
        )

    steps = F.filter(F.sequence(F.lit(0), F.length(candidate) - SPAN), lambda k: k > 0)
    return F.aggregate(steps, begin, move)


def _random_range(candidate: Column, least: Column) -> Column:
    """``_random_part`` of a string of any length, from stretches that overlap by all but one character of a window."""
    stretches = F.regexp_extract_all(candidate, F.lit(f".{{1,{STRETCH}}}"), F.lit(0))

    def joined(found: Column) -> Column:
        ahead = F.transform(found, lambda x, i: F.concat(x, F.left(F.coalesce(F.get(found, i + 1), F.lit("")), F.lit(SPAN - 1))))
        return F.transform(ahead, lambda x, i: F.when(F.length(x) >= SPAN, F.struct(_random_part(x, least).alias("part"), (i * STRETCH).alias("at"))))

    def bounds(parts: Column) -> Column:
        return F.struct(
            F.array_min(F.transform(parts, lambda x: x["at"] + x["part"]["first"])).alias("first"),
            F.array_max(F.transform(parts, lambda x: x["at"] + x["part"]["last"])).alias("last"),
        )

    return once(once(stretches, joined), bounds)


def _random_spans(text: Column) -> Column:
    def class_bits(found: Column) -> Column:
        bits = F.lit(None).cast("double")
        for pattern, least in reversed(CLASSES.values()):
            bits = F.when(found.rlike(pattern), least).otherwise(bits)
        for pattern in ALLOWED:
            bits = F.when(~found.rlike(pattern), bits)
        return bits

    rated = F.transform(_placed(text, CANDIDATE), lambda x: F.struct(x["start"].alias("start"), x["found"].alias("found"), class_bits(x["found"]).alias("bits")))
    candidates = F.filter(rated, lambda x: x["bits"].isNotNull())
    judged = F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), _random_range(F.regexp_replace(x["found"], f"(?i){HARMLESS}", "="), x["bits"]).alias("part")))
    return F.transform(
        F.filter(judged, lambda x: x["part"]["first"].isNotNull()),
        lambda x: _span("entropy", x["start"] + x["part"]["first"], x["start"] + x["part"]["last"] + SPAN),
    )


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))


def _pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    found = F.filter(_placed(text, pattern), lambda x: F.length(F.regexp_extract(x["found"], pattern, group)) >= least)
    return F.transform(found, lambda x: _span(kind, x["start"], x["end"]))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def secret_spans(text: Column) -> Column:
    """All ``start, rank, end, kind`` in a text, sorted; places are code points, the end is exclusive.

    Matches of one kind do not overlap; spans of different kinds may.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*(_pattern_spans(text, kind) for kind in PATTERNS), _random_spans(text)))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_assign, n_access, n_hex, n_entropy, base_sha256, spans`` for every row of ``docs``.

    ``spans`` lists all findings as ``kind:start:end``, joined by commas; ``base_sha256`` hashes that list
    without those found by entropy.  Null and empty texts have no findings.  Repeated rows get equal
    results.  An empty table gives an empty result.  Other columns are not read.
    """
    found = docs.select(F.col(id_col).alias("id"), secret_spans(F.col(text_col)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    counts = [F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("found", lambda x: x["kind"] != "entropy")
    return found.select(F.col("id").alias(id_col), *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def masked(text: Column) -> Column:
    """The text with ``MASK`` in place of every finding; findings that overlap share one mask."""

    def rebuilt(spans: Column) -> Column:
        # Where each finding begins to add to those before it: ``clear`` is how far they reach.
        reached = running(
            spans, F.struct(F.lit(0), F.lit(0), F.lit(0)), lambda at, x: F.struct(at["reach"], x["start"], F.greatest(at["reach"], x["end"])), "struct<clear:int,start:int,reach:int>"
        )

        def joined(pieces: Column, found: Column) -> Column:
            apart = F.filter(found, lambda x: x["start"] >= x["clear"])
            end = F.element_at(found, -1)["reach"]
            return F.concat(F.array_join(F.transform(apart, lambda x: F.concat(part(pieces, x["clear"], x["start"]), F.lit(MASK))), ""), F.substring(text, end + 1, F.length(text)))

        return F.when(F.size(spans) == 0, text).otherwise(once(reached, lambda found: once(stretches(text), lambda pieces: joined(pieces, found))))

    return F.when(text.isNotNull(), once(secret_spans(text), rebuilt))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets(spark.read.parquet(f"{folder}/documents.parquet"))
