"""Distributed positional inverted index over documents, searched for benchmark phrases.

The index is split by document: each row covers a stretch of documents and holds, sorted by term,
the places of every word.  It is stored once and searched where it lies.  A phrase is found by
taking the places of its rarest word in the stretch, shifted to where the phrase would begin, and
checking the other words at their own offsets; most stretches lack the rarest word and are passed over.

The searched phrases are windows of ``WINDOW`` consecutive words of an item; an item of fewer words
is one window.  Proximity matches let every word lie up to ``slop`` places from where it belongs.
Words are runs of ASCII letters and digits and of everything outside ASCII, A-Z in lower case, and
are compared by 64-bit hashes.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import ALNUM, pieces
from sluice.session import workspace

WINDOW = 10
#: Empty places between documents, so that no match crosses from one into the next.
GAP = 16
#: Items read to the Spark driver and searched for in one pass over the index.
ITEMS_PER_PASS = 100_000

INDEX_NAMES = ["stretch", "ids", "n_words", "first", "terms", "starts", "places"]
MATCH_SCHEMA = "stretch long, doc int, item int, start long, end long, exact boolean"


def build_index(texts: DataFrame, folder: str) -> DataFrame:
    """The index of ``id, text``, written to ``folder``: one row per stretch of about a megabyte.

    ``stretch`` is a random number; a text is known by it and by its place in ``ids``.
    """
    id_type = texts.schema["id"].dataType
    schema = f"stretch long, ids array<{id_type.simpleString()}>, n_words array<long>, first array<long>, terms binary, starts binary, places binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], ALNUM):
                counts = piece.counts
                first = piece.first[:-1] + GAP * np.arange(1, len(counts) + 1)
                hashes = piece.hashes()
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                places = (np.arange(len(hashes)) + np.repeat(first - piece.first[:-1], counts))[order]
                ids = batch["id"].slice(piece.first_row, len(counts))
                stored = (terms.tobytes(), starts.astype(np.uint32).tobytes(), places.astype(np.uint32).tobytes())
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, pa.array(counts), pa.array(first))]
                columns = [pa.array([secrets.randbits(62)]), *lists, *(pa.array([x], pa.binary()) for x in stored)]
                yield pa.RecordBatch.from_arrays(columns, INDEX_NAMES)

    texts.mapInArrow(run, schema).write.option("compression", "zstd").parquet(folder)
    return texts.sparkSession.read.schema(schema).parquet(folder)


def _item_windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all distinct windows (0 beyond a short window's end), their lengths and items."""
    hashes, lengths, items = [np.zeros((0, WINDOW), np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    for piece in pieces(pa.array(texts, pa.string()), ALNUM):
        words = np.append(piece.hashes(), np.zeros(WINDOW, np.uint64))
        n = np.where(piece.counts >= WINDOW, piece.counts - WINDOW + 1, np.minimum(piece.counts, 1))
        start = np.arange(n.sum()) + np.repeat(piece.first[:-1] - np.cumsum(n) + n, n)
        length = np.repeat(np.minimum(piece.counts, WINDOW), n)
        inside = np.arange(WINDOW) < length[:, None]
        hashes.append(np.where(inside, words[start[:, None] + np.arange(WINDOW)], 0))
        lengths.append(length)
        items.append(np.repeat(np.arange(len(n)) + piece.first_row, n))
    return np.concatenate(hashes), np.concatenate(lengths), np.concatenate(items)


def _search(stretch: dict, hashes: np.ndarray, lengths: np.ndarray, items: np.ndarray, slop: int) -> list[np.ndarray]:
    """Matches in one stretch: document place, item, first word, end and whether the phrase is exact."""
    terms = np.frombuffer(stretch["terms"], np.uint64)
    starts = np.append(np.frombuffer(stretch["starts"], np.uint32), len(stretch["places"]) // 4).astype(np.int64)
    places = np.frombuffer(stretch["places"], np.uint32).astype(np.int64)
    if not len(terms) or not len(hashes):
        return [np.zeros(0, np.int64)] * 5
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    within = np.arange(WINDOW) < lengths[:, None]
    counts = np.where(within, np.where(terms[at] == hashes, starts[at + 1] - starts[at], 0), len(places) + 1)
    rarest = counts.argmin(axis=1)
    n = counts[np.arange(len(counts)), rarest]
    found = np.flatnonzero(n)
    n, rarest = n[found], rarest[found]
    begin = np.repeat(starts[at[found, rarest]] - np.cumsum(n) + n, n) + np.arange(n.sum())
    window, base = np.repeat(found, n), places[begin] - np.repeat(rarest, n)
    term_at = np.full(int(places.max()) + GAP + WINDOW + 1, -1, np.int64)
    term_at[places] = np.repeat(np.arange(len(terms)), np.diff(starts))
    exact = np.ones(len(base), bool)
    for k in range(WINDOW):
        if not slop:
            window, base, exact = window[exact], base[exact], exact[exact]
        beyond = lengths[window] <= k
        near = beyond | (term_at[base + k] == at[window, k])
        exact &= near
        if slop:
            for shift in range(1, slop + 1):
                near = near | (term_at[base + k + shift] == at[window, k]) | (term_at[base + k - shift] == at[window, k])
            window, base, exact = window[near], base[near], exact[near]
    if not slop:
        window, base, exact = window[exact], base[exact], exact[exact]
    first = np.array(stretch["first"])
    doc = np.maximum(np.searchsorted(first, base + slop, side="right") - 1, 0)
    start = np.maximum(base - first[doc], 0)
    end = np.minimum(base - first[doc] + lengths[window], np.array(stretch["n_words"])[doc])
    return [doc, items[window], start, end, exact]


def _spans(found: list[np.ndarray]) -> list[np.ndarray]:
    """Overlapping matches of one item in one document as one span."""
    doc, item, start, end, exact = found
    order = np.lexsort((start, exact, item, doc))
    doc, item, start, end, exact = (x[order] for x in (doc, item, start, end, exact))
    if not len(doc):
        return found
    new = np.ones(len(doc), bool)
    same = (doc[1:] == doc[:-1]) & (item[1:] == item[:-1]) & (exact[1:] == exact[:-1])
    new[1:] = ~same | (start[1:] > end[:-1])  # windows of one item have one length, so ends are sorted too
    first = np.flatnonzero(new)
    return [doc[first], item[first], start[first], np.maximum.reduceat(end, first), exact[first]]


def find_phrases(index: DataFrame, items: list[str | None], slop: int = 0) -> DataFrame:
    """``stretch, doc, item, start, end, exact``: where windows of ``items`` occur, in words from 0, end exclusive.

    ``doc`` is a place in the stretch's ``ids``, ``item`` one in the list.  Matches of one item that touch are one span.  With ``slop``
    (below ``GAP`` - ``WINDOW``), matches whose words are displaced follow with ``exact`` false.
    """
    windows = index.sparkSession.sparkContext.broadcast(_item_windows(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in batch.to_pylist():
                doc, item, start, end, exact = _spans(_search(stretch, *windows.value, slop))
                columns = [np.full(len(doc), stretch["stretch"]), doc.astype(np.int32), item.astype(np.int32), start, end, exact.astype(bool)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["stretch", "doc", "item", "start", "end", "exact"])

    return index.drop("ids").mapInArrow(run, MATCH_SCHEMA)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", slop: int = 2
) -> DataFrame:
    """``<id_col>, n_words, n_hit, n_items, items_sha256, contaminated, n_near`` for every row of ``docs``.

    ``n_hit`` counts words inside any occurrence of a benchmark window, ``n_items`` the distinct
    ``item_id`` values with such windows, ``items_sha256`` hashes those ids, sorted as text and joined by
    commas, and ``n_near`` counts items found only with words displaced by up to ``slop`` places.

    Null and empty texts have no words and match nothing, on either side.  Repeated rows each get
    their own result.  An item without an id still hits words but is not counted or listed.  Other
    columns are not read.  Items are searched for ``ITEMS_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "phrase-index")
    index = build_index(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), f"{folder}/index")

    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    matches = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        named = F.element_at(F.array(*(F.lit(r.item_id) for r in part)), F.col("item") + 1) if len(part) < 500 else None
        found = find_phrases(index, [r.text for r in part], slop)
        if named is None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(part)], "item int, item_id string")
            found = found.join(names, "item")
        elif part:
            found = found.withColumn("item_id", named)
        else:
            found = found.withColumn("item_id", F.lit(None).cast("string"))
        matches = found if matches is None else matches.unionByName(found)

    exact = F.col("exact")
    spans = F.array_sort(F.collect_set(F.when(exact, F.struct("start", "end"))))
    key = ["stretch", "doc"]
    per_row = matches.groupBy(*key).agg(
        spans.alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
        F.collect_set("item_id").alias("near"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.reach))).alias("n"), F.greatest(a.reach, s.end).alias("reach")
        ),
        lambda a: a.n,
    )
    per_row = per_row.select(*key, covered.alias("n_hit"), "items", (F.size("near") - F.size("items")).cast("long").alias("n_near"))
    rows = index.select("stretch", F.posexplode(F.arrays_zip("ids", "n_words")).alias("doc", "x")).select(*key, F.col("x.ids").alias("id"), "x.n_words")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        rows.join(per_row, key, "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            n_hit.alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark window, with their columns unchanged.

    Rows are told apart by id and text.  The keys of rows to drop are stored first, so that Spark knows how many they are.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    folder = workspace(docs.sparkSession, "contaminated")
    benchmark_overlap(keyed, benchmark, "key", "text", slop=0).where("contaminated").select("key").distinct().write.parquet(folder)
    return keyed.join(docs.sparkSession.read.parquet(folder), "key", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages of ten words or more."""
    return benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
