"""Choosing documents that read like a target text, by importance resampling.

Two bags of hashed word n-grams are modelled: one of target documents (labelled as good), one of all
documents.  A document's weight is the log ratio of its probability under the two.  Resampling draws
documents without replacement in proportion to their weights: a Gumbel draw, seeded by the
document's id, is added to each log weight, and the largest ``k`` sums are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sluice.llm.words import ALNUM, NOT_SPACE, mixed, pieces
from sluice.session import workspace

BUCKETS = 1 << 14
#: Target documents that are counted at most, chosen by a hash of their ids.
TARGET_DOCUMENTS = 20_000
#: Imagined n-grams spread over all buckets as all documents have them, so that rare ones say little.
SMOOTHING = 20_000
#: Added to the log weight for every word: the target sample lacks many rare words of good documents.
ALLOWANCE = 0.4


def _buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Piece by piece: its first row, words per text, the buckets of all n-grams and their texts.

    N-grams are words, runs of punctuation, and pairs of neighbouring words.  Pairs of one word with
    itself share a bucket, whatever the word.
    """
    for words, marks in zip(pieces(texts, ALNUM), pieces(texts, NOT_SPACE & ~ALNUM), strict=True):
        hashes, rows = words.hashes(), words.rows
        inside = rows[1:] == rows[:-1]
        pairs = mixed((hashes[1:] ^ hashes[:-1]) + np.uint64(1))[inside]
        found = np.concatenate([hashes, marks.hashes(), pairs]) % np.uint64(BUCKETS)
        yield words.first_row, words.counts, found.astype(np.int64), np.concatenate([rows, marks.rows, rows[1:][inside]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each of the ``BUCKETS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _ in _buckets(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    rows = counted.toPandas()  # one row per bucket at most
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return counts


def log_weights(texts: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``row, n_words, log_weight`` from ``row, text``: the sum of ``ratio`` over a text's n-grams, with the allowance."""
    shared = texts.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, buckets, rows in _buckets(batch["text"]):
                weight = np.bincount(rows, shared.value[buckets], minlength=len(counts)) + ALLOWANCE * counts
                columns = [batch["row"].slice(first, len(weight)), pa.array(counts), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "log_weight"])

    return texts.mapInArrow(run, StructType([texts.schema["row"], StructField("n_words", LongType()), StructField("log_weight", DoubleType())]))


def gumbel(row_id: Column, seed: int) -> Column:
    """A standard Gumbel draw from a hash of the id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The ``k``-th largest of the column ``rank`` (non-negative longs), or null if there are fewer.

    Counts by 16 bits at a time, so the Spark driver sees at most 65,536 counts.
    """
    prefix, low = 0, 48
    while low >= 0:
        part = values.where(F.shiftright("rank", low + 16) == prefix) if low < 48 else values
        counts = part.groupBy(F.shiftright("rank", low).alias("bits")).count().toPandas().sort_values("bits", ascending=False)
        place = int(np.searchsorted(counts["count"].cumsum().to_numpy(), k))
        if place == len(counts):
            return None
        prefix = int(counts["bits"].iloc[place])
        k -= int(counts["count"].iloc[:place].sum())
        low -= 16
    return prefix


class Choice(NamedTuple):
    """What a choice of documents needs: n-gram ratios and the last rank taken (null: none)."""

    ratio: np.ndarray
    last: int | None
    seed: int

    def rated(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``row`` (all columns of ``docs``), ``n_words, log_weight, rank, kept``."""
        rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).cast("string").alias("text"))
        drawn = F.col("log_weight") + gumbel(F.col("row")[id_col], self.seed)
        # Ranks are whole numbers and not negative, in the order of the sums.
        rank = ((F.greatest(F.lit(-1e9), F.least(F.lit(1e9), drawn)) + 1e9) * 1e9).cast("long")
        rated = log_weights(rows, self.ratio).withColumn("rank", F.when(F.col("n_words") > 0, rank))
        kept = F.lit(False) if self.last is None else F.coalesce(F.col("rank") >= self.last, F.lit(False))
        return rated.withColumn("kept", kept)


def choose(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, seed: int = 1) -> tuple[Choice, DataFrame]:
    """The choice among ``docs``, and its stored ``id, n_words, log_weight, rank``.

    ``labels`` has ``<id_col>`` and ``quality``; documents of quality 1 are the target.  As many documents are
    taken as have a log weight that is not negative.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    good = labels.where("quality = 1").select(F.col(id_col).alias("id")).where("id is not null").distinct()
    target_ids = good.orderBy(F.xxhash64("id"), "id").limit(TARGET_DOCUMENTS)
    target = ngram_counts(texts.join(F.broadcast(target_ids), "id", "left_semi"))
    everything = ngram_counts(texts)
    share = (everything + 1) / (everything.sum() + BUCKETS)
    choice = Choice(np.log((target + SMOOTHING * share) / (target.sum() + SMOOTHING) / share), None, seed)
    folder = workspace(docs.sparkSession, "resampling")
    choice.rated(texts, "id", "text").select("row.id", "n_words", "log_weight", "rank").write.parquet(folder)
    weighted = docs.sparkSession.read.parquet(folder)
    likelier = weighted.where("n_words > 0 and log_weight >= 0").count()
    last = kth_largest(weighted.where("rank is not null").select("rank"), likelier) if likelier else None
    return choice._replace(last=last), weighted


def resampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, log_weight, kept`` for every row of ``docs``; see ``choose`` for ``labels``.

    Words are runs of ASCII letters and digits and of everything outside ASCII, A-Z in lower case.  Null,
    empty and blank texts have no words and are never kept.  Rows with the same id share their draw.  Ties
    at the last place are all kept.  Without any target document all that have words are kept.  An empty
    table gives an empty result.  Other columns are not read.
    """
    choice, weighted = choose(docs, labels, id_col, text_col)
    kept = F.lit(False) if choice.last is None else F.coalesce(F.col("rank") >= choice.last, F.lit(False))
    return weighted.select(F.col("id").alias(id_col), "n_words", "log_weight", kept.alias("kept"))


def resampled_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``resampled`` keeps, with their columns unchanged."""
    choice, _ = choose(docs, labels, id_col, text_col)
    return choice.rated(docs, id_col, text_col).where("kept").select("row.*")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    return resampled(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
