"""Mixing document sources to target weights by repeating and leaving out whole documents.

Method: tokens are summed per source, each source's target share is divided by its size to give a
repetition rate, and a document is taken floor(rate) times plus once more with a probability equal
to the remaining fraction.  That draw is a hash of the document's id and a seed, so reruns agree.
Among ``SEEDS`` seeds each source uses the one whose words come nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_columns import space_words
from sluice.session import workspace

#: Weights of the sources in code point order of their names, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows: words that each source should give.

    Targets add up to all words.  Each is its weight times a common level, or ``most`` times the
    source's size where that is less: what a full source cannot give goes to the others by weight.
    The level is found over one row per source, in order of how soon a source is full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rest_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))
    leveled = sources.withColumn("weight", weight).withColumn("level", rest_words / rest_weight)
    # The first source that is not full at its own level sets the level of all that follow.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= full, F.struct(full / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(full.cast("double"), F.coalesce(open_level * F.col("weight"), full.cast("double")))
    return leveled.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, row_id: Column, seed: Column) -> Column:
    """Whole repeats of the rate, and one more if the document's draw falls below its fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, row_id), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, folder: str, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Every document's ``id, source, size``, and ``source, source_size, target, rate, seed``, both stored."""
    spark = docs.sparkSession
    size = F.size(space_words(F.col(text_col).cast("string"))).cast("long")
    docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    source_targets(sizes, weights, most).withColumn("rate", rate).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    rated = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(sizes["source"])
    tried = rated.groupBy("source").agg(
        F.first("target").alias("target"), *(F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(k))).alias(f"w{k}") for k in range(SEEDS))
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"w{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)))
    seeds = tried.select(F.col("source").alias("name"), F.array_min(misses)["seed"].alias("seed"))
    targets.join(seeds, F.col("source").eqNullSafe(F.col("name"))).drop("name").write.parquet(f"{folder}/rates")
    return sizes, spark.read.parquet(f"{folder}/rates")


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS,
) -> DataFrame:
    """``<id_col>, size, source_size, target, taken``: how many words of each document the mix takes.

    ``size`` counts words (runs of anything but ASCII white space); a null or empty text has none.  A
    null source is a source of its own.  Rows with the same id share their draw, so repeated rows are
    repeated alike.  An empty table gives an empty plan.  Other columns are not read.
    """
    sizes, rates = source_rates(docs, id_col, text_col, source_col, workspace(docs.sparkSession, "mix"), weights, most)
    named = rates.withColumnRenamed("source", "name")
    taken = F.col("size") * _copies(F.col("rate"), F.col("id"), F.col("seed"))
    planned = sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
    return planned.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS,
) -> DataFrame:
    """The rows of ``docs`` as often as ``mixing_plan`` takes them, with their columns unchanged."""
    _, rates = source_rates(docs, id_col, text_col, source_col, workspace(docs.sparkSession, "mix"), weights, most)
    inner = rates.select(F.struct(F.col("source").alias("name"), "rate", "seed").alias("__mix"))
    repeats = F.col("__copies") > 0
    copies = _copies(F.col("__mix.rate"), F.col(id_col), F.col("__mix.seed"))
    taken = docs.join(inner, F.col(source_col).eqNullSafe(F.col("__mix.name"))).withColumn("__copies", copies).where(repeats)
    again = taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return again.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing_plan(spark.read.parquet(f"{folder}/documents.parquet"))
