"""Document quality from weak rules that vote or abstain.

No rule rejects a document by itself.  Each of ``RULES`` votes good or bad, or abstains between its
two thresholds.  Expectation-maximisation estimates from the votes of all documents how often each
rule votes either way on good and on bad documents, and a document's quality is the posterior
probability that these rates give its votes.  A rule that abstains says nothing: neither the rates
nor the posterior count it.  The estimate needs only how often each combination of
votes occurs, at most 3 ** len(RULES) counts, however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_columns import SPACES, once, space_words
from sluice.session import workspace

SYMBOLS = "#*$%&|<>"
#: Name: a measure, and the values up to which it speaks for and from which it speaks against a document.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / word_chars", 0.01, 0.05),
    "capitals": ("n_capitals / word_chars", 0.15, 0.40),
    "exclamations": ("n_exclamations / n_words", 0.02, 0.20),
    "long_words": ("word_chars / n_words", 9.0, 13.0),
    "repeated_lines": ("n_dup_lines / n_lines", 0.10, 0.50),
    "repeated_words": ("n_repeat_words / n_words", 0.10, 0.35),
    "unended_lines": ("1 - n_ended_lines / n_lines", 0.50, 0.95),
}
GOOD, BAD, SILENT = 0, 1, 2
#: Thresholds against a document are extreme, so a rule speaks against at most this share of good ones.
#: Without the limit the estimate takes the commonest kind of junk alone for bad.
MOST_FALSE_ALARMS = 0.002
ROUNDS = 100


def _repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in ``words``, compared by 64-bit hashes."""
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        """From windows sorted by hash: the distinct words of those next to an equal one."""

        def spread(x: Column, k: Column) -> Column:
            again = (F.get(ordered, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(ordered, k - 1)["h"] == x["h"]))
            return F.when(again, F.array(x["i"], x["i"] + 1, x["i"] + 2)).otherwise(F.array().cast("array<int>"))

        return F.size(F.array_distinct(F.flatten(F.transform(ordered, spread))))

    def repeated(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(once(ordered, covered))

    return once(hashes, repeated)


def text_measures(texts: DataFrame) -> DataFrame:
    """``id, text`` with the counts that the rules use instead of the text, all of them ``long``."""

    def without(chars: str) -> Column:
        return F.length(F.translate("text", chars, ""))

    length, capitals = F.length("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = texts.withColumn("text", F.coalesce("text", F.lit("")))
    split = split.withColumn("words", space_words(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": without(SPACES),
        "n_symbols": length - without(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_window_words(F.col("words")),
        "n_capitals": length - without(capitals),
        "n_exclamations": length - without("!"),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(F.filter("lines", lambda line: F.right(F.btrim(line, F.lit(SPACES)), F.lit(1)).isin(".", "?", "!", "…"))),
    }
    return split.select("id", *(value.cast("long").alias(name) for name, value in measures.items()))


def _votes() -> list[Column]:
    """One vote per rule; a measure without a value (no words, no lines) abstains."""
    out = []
    for measure, good, bad in RULES.values():
        value = F.expr(measure.replace(" / ", " / nullif(") + ", 0)")
        out.append(F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(SILENT))
    return out


def estimate_rates(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[list[list[float]]]]:
    """The share of good documents, and ``rates[rule][is_bad][vote]`` among real votes, from counted vote combinations.

    Junk of one kind offends one rule and pleases the others, so a document starts as bad when any rule
    speaks against it.  Expectation and maximisation then alternate ``ROUNDS`` times, with one imagined
    document for every vote, so no rate is 0.  The rates of ``SILENT`` are 1 on both sides, which leaves the
    odds as they are.
    """
    posterior = [0.05 if BAD in votes else 0.95 for votes, _ in patterns]
    share, rates = 0.5, []
    for _ in range(ROUNDS):
        rates = [[[1.0] * 2, [1.0] * 2] for _ in RULES]
        good = total = 1.0
        for (votes, n), p in zip(patterns, posterior, strict=True):
            good, total = good + n * p, total + n
            for rule, vote in zip(rates, votes, strict=True):
                if vote != SILENT:
                    rule[0][vote] += n * p
                    rule[1][vote] += n * (1 - p)
        rates = [[[*(x / sum(side) for x in side), 1.0] for side in rule] for rule in rates]
        for on_good, _ in rates:
            alarms = min(on_good[BAD], MOST_FALSE_ALARMS)
            on_good[:BAD + 1] = 1 - alarms, alarms
        share = min(good / (total + 1), 1 - 1e-6)
        odds = [sum(math.log(r[0][v] / r[1][v]) for r, v in zip(rates, votes, strict=True)) for votes, _ in patterns]
        posterior = [1 / (1 + math.exp(min(700.0, -x - math.log(share / (1 - share))))) for x in odds]
    return share, rates


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``<id_col>``, its measures, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word windows.  Such
    documents are not kept; others are if their posterior quality is at least 0.5.  Words are runs of
    anything but ASCII white space.

    Null and empty texts have no words, so they fail.  Repeated rows get equal results.  An empty
    table gives an empty result.  Other columns are not read.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "quality-rules")
    measured = text_measures(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    measured.withColumn("votes", F.array(*_votes())).write.parquet(folder)
    measured = spark.read.parquet(folder)
    patterns = [(tuple(r["votes"]), r["count"]) for r in measured.groupBy("votes").count().collect()]
    share, rates = estimate_rates(sorted(patterns))
    odds = F.lit(math.log(share / (1 - share)))
    for k, (on_good, on_bad) in enumerate(rates):
        weights = F.array(*(F.lit(math.log(g / b)) for g, b in zip(on_good, on_bad, strict=True)))
        odds = odds + F.get(weights, F.get("votes", F.lit(k)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = measured.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).withColumnRenamed("id", id_col).drop("votes")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"))
