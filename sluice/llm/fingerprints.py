"""Near-duplicate classes of documents by SimHash fingerprints that differ in few bits.

Method: BK-trees.  A node's children are keyed by their Hamming distance to it, and a search
follows only edges that differ from its own distance to the node by at most the radius.

1. Every text gets a 64-bit fingerprint; equal ones become one node, so exact copies cost nothing later.
2. Fingerprints are cut into blocks.  Two within the radius agree in all but ``radius`` blocks, so each
   choice of that many blocks to leave out puts them into one shard: no link can be lost.
3. Each shard is a tree that its own members search.  A member within the radius of a node is linked
   with everything at edges up to the radius there and need not follow those, so a cluster of near
   copies costs about as much as its size.
4. A large shard is split into pages with a tree each.  Members of the other pages are sent to a page's
   tree, but only those farther than the radius from the shard's commonest fingerprint: the others
   are all linked through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.jaccard_join import classes_of_links, saved
from sluice.llm.words import NOT_SPACE, pieces
from sluice.session import workspace

BITS, SEED = 64, 42
#: Fingerprints in one tree, at most about.
PAGE = 200_000
#: Steps of a search that are taken together.
STEPS = 1_000_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(words: list[bytes], size: int) -> int:
    """Bits that are set in the hashes of more than half of the shingles, repeated ones included."""
    if not words:
        return 0
    text, at = b" ".join(words), np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    size = min(size, len(words))
    hashes = [xxh64_intdigest(text[a : b - 1], SEED) for a, b in zip(at, at[size:], strict=False)]
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        counts += np.unpackbits(np.array(hashes[k : k + 65536], ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], NOT_SPACE):
                text = piece.data.tobytes().translate(_LOWER)
                words = [text[a:b] for a, b in zip(piece.start.tolist(), piece.end.tolist(), strict=True)]
                codes = [fingerprint(words[a:b], size) for a, b in zip(piece.first[:-1], piece.first[1:], strict=True)]
                ids = batch["id"].slice(piece.first_row, len(codes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.array(codes, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return run


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Trees:
    """BK-trees of several shards at once, built level by level.

    ``edges`` holds ``node * (BITS + 1) + distance`` in order, ``children`` the node at each edge's end;
    nodes are places in ``codes``.
    """

    def __init__(self, codes: np.ndarray, shards: np.ndarray):
        """``codes`` are unsigned; ``shards`` numbers each code's tree, from 0 and in order."""
        self.codes = codes
        _, self.roots = np.unique(shards, return_index=True)
        edges, children = [], []
        rest, above = np.arange(len(codes)), self.roots[shards]
        while True:
            apart = rest != above
            rest, above = rest[apart], above[apart]
            if not len(rest):
                break
            edge = above * (BITS + 1) + _distance(codes[rest], codes[above])
            keys, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(rest[first])
            above = rest[first][which]
        edge, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edge)
        self.edges, self.children = edge[order], child[order]

    def links(self, codes: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``codes`` with nodes of their shard's tree within the radius, as far as links need them."""
        found, open_steps = [], [(np.arange(len(codes)), self.roots[shards])]
        while open_steps:
            who, node = open_steps.pop()
            if len(who) > STEPS:
                half = len(who) // 2
                open_steps += [(who[:half], node[:half]), (who[half:], node[half:])]
                continue
            distance = _distance(codes[who], self.codes[node])
            near = distance <= radius
            found.append((who[near], node[near]))
            # What hangs at edges up to the radius is linked with the node, and so with who is near it.
            least = np.where(near, radius + 1, distance - radius)
            first = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(least, 0))
            after = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            n = np.maximum(after - first, 0)
            if n.any():
                places = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                open_steps.append((np.repeat(who, n), self.children[places]))
        return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1))


def _page_links(radius: int):
    """Links from partitions sorted by shard and page; whole pages are taken together."""

    def links(key: np.ndarray, page: np.ndarray, asks: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        shards = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (page[1:] != page[:-1])]))
        # Pages that nobody but their only member would search have no link.
        busy = np.bincount(shards)[shards] > 1
        _, shards = np.unique(shards[busy], return_inverse=True)
        code, member = code[busy].view(np.uint64), ~asks[busy]
        a = b = np.zeros(0, np.int64)
        if len(code):
            trees = Trees(code[member], shards[member])
            who, node = trees.links(code, shards, radius)
            a, b = code[who].view(np.int64), trees.codes[node].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("key", "page", "asks", "fingerprint")]
            if not len(rows[0]):
                continue
            new = (rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1])
            start = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0  # of the page that may go on
            if held and (start or (held[-1][0][-1], held[-1][1][-1]) != (rows[0][0], rows[1][0])):
                yield links(*(np.concatenate(c) for c in zip(*held, [r[:start] for r in rows], strict=True)))
                held = []
            elif start:
                yield links(*(r[:start] for r in rows))
            held.append([r[start:] for r in rows])
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held, strict=True)))

    return run


def _masks(fingerprints: int, radius: int) -> list[int]:
    """Bits of the blocks that make a shard, for every choice of ``radius`` blocks to leave out.

    Just enough blocks that evenly spread fingerprints would share a shard with about one other.
    """
    blocks = next(b for b in range(radius + 2, BITS + 1) if b == BITS or 2 ** (BITS * (b - radius) // b) >= fingerprints)
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(whole, blocks - radius)]
    return [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in masks]


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    A text's fingerprint (16 hexadecimal digits) sums up its shingles of ``words`` consecutive words:
    runs of anything but ASCII white space, A-Z in lower case, joined by one space.  A text of fewer words
    is one shingle.  Two documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own included.

    Null, empty and blank texts have the fingerprint 0 and link like any other.  Repeated rows are copies
    of each other and each gets its row.  A row whose id is null links others but is never the smallest.
    An empty table gives an empty one.  Other columns are not read.
    """
    folder = workspace(docs.sparkSession, "fingerprints")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = saved(texts.mapInArrow(_fingerprints(words), f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long"), f"{folder}/signed")
    nodes = saved(signed.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")), f"{folder}/nodes")

    masks = _masks(nodes.count(), radius)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)]
    placed = nodes.select("fingerprint", "copies", F.explode(F.array(*keys)).alias("key"))
    shards = placed.groupBy("key").agg(F.count("*").alias("n"), F.max_by("fingerprint", "copies").alias("leader")).where("n > 1")
    member = placed.join(shards, "key").withColumn("pages", F.ceil(F.col("n") / PAGE).cast("int"))
    member = member.withColumn("page", F.pmod(F.hash("fingerprint"), "pages")).select("key", "page", "pages", "fingerprint", "leader")
    member = saved(member, f"{folder}/members")
    far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("leader"))) > radius
    split = member.where("pages > 1")
    asking = split.where(far).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))).where("other <> page")
    cells = member.select("key", "page", F.lit(False).alias("asks"), "fingerprint").unionByName(
        asking.select("key", F.col("other").alias("page"), F.lit(True).alias("asks"), "fingerprint")
    )
    cells = cells.repartition("key", "page").sortWithinPartitions("key", "page", "asks")
    links = cells.mapInArrow(_page_links(radius), "a long, b long")
    led = split.where(~far).select(F.col("fingerprint").alias("a"), F.col("leader").alias("b"))

    labels = classes_of_links(links.unionByName(led), folder)
    named = nodes.select(F.col("fingerprint").alias("node"), "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "label").select(F.col("node").alias("fingerprint"), "component_id")
    return signed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: 4-word shingles, at most 4 differing bits."""
    return fingerprint_classes(spark.read.parquet(f"{folder}/documents.parquet"))
