"""Exact near-duplicate classes of documents by Jaccard similarity of word n-grams.

Method: a token-group matrix.  Similar documents are partitioned into groups, each group keeps the
union of its members' shingles, the union bounds how much a query can share with any member, and
only groups whose bound reaches the threshold are opened and compared with their members.

1. Documents with the same set of shingles become one node, so exact copies cost nothing later.
2. ``BANDS`` keys of ``ROWS`` min-hashes are drawn from each set.  A node's group is the key
   that most nodes share among those its neighbours favour; a node is a query to every other group with which it shares two keys.
   Two documents at the threshold share fewer than two keys with a probability of 1e-9.
3. Each group is one stretch of a sorted partition: its members, then its queries, which stream
   by.  Bound and comparison use exact set sizes and intersections.  A large group is split into
   pages, which different tasks compare, and every query meets every page.  One leader stands on all
   pages of its group.  Members that links lead to their leader are in one class already; only the
   others are queries to the group's other pages, so no link between classes is lost and the work on
   a group of near copies grows with its size, not with the square of it.
4. Verified links become classes by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import NOT_SPACE, mixed, pieces, windows
from sluice.session import workspace

BANDS, ROWS = 64, 4
#: Shingles on one page of a group, about; a task holds one page in memory.
PAGE_SHINGLES = 100_000
#: What a node is on a page, in the order of reading.
LEADER, MEMBER, QUERY = 0, 1, 2
_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece of the column: its first row, all distinct shingles by text, and the offsets."""
    for piece in pieces(texts, NOT_SPACE):
        hashes, at = windows(piece.hashes(), piece.first, words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield piece.first_row, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _node(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit identity for each set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(at)
    return np.where(sizes > 0, mixed(total[at[1:]] - total[at[:-1]] + sizes.astype(np.uint64)), 0).view(np.int64)


def _band_keys(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each non-empty set, in rows."""
    starts = at[:-1][np.diff(at) > 0]
    keys = np.zeros((BANDS, len(starts)), np.uint64)
    if len(starts):
        for k, factor in enumerate(_FACTORS):
            band = keys[k // ROWS]
            band[:] = mixed(band + np.minimum.reduceat(shingles * factor, starts) + np.uint64(k + 1))
    return keys.T.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, at in _sets(batch["text"], words):
                sizes = np.diff(at)
                filled = np.cumsum(np.concatenate([[0], np.where(sizes > 0, BANDS, 0)])).astype(np.int32)
                keys = pa.ListArray.from_arrays(filled, _band_keys(shingles, at).ravel())
                ids = batch["id"].slice(row, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(_node(shingles, at)), keys], ["id", "size", "node", "keys"])

    return run


def _node_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, at in _sets(batch["text"], words):
                wanted = batch["node"].slice(row, len(at) - 1).to_numpy()
                keep = np.flatnonzero(_node(shingles, at) == wanted)
                sets = pa.array([shingles[at[i] : at[i + 1]].tobytes() for i in keep], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(wanted[keep]), sets], ["node", "shingles"])

    return run


class _Group:
    """One page of a group: its members' shingles as an inverted index over their union."""

    def __init__(self, nodes: np.ndarray, sets: list[np.ndarray], part: int, whole: int):
        self.part, self.whole, self.nodes = part, whole, nodes
        self.sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owner = owner[order]
        self.union, self.first, self.counts = np.unique(tokens[order], return_index=True, return_counts=True)
        self.label = np.arange(len(sets))
        self._join_members(sets)

    def _reaches(self, shared: np.ndarray | int, total: np.ndarray | int) -> np.ndarray | bool:
        """Whether ``shared / (total - shared) >= part / whole``, in whole numbers."""
        return shared * (self.part + self.whole) >= self.part * total

    def _linked(self, shingles: np.ndarray, own: int) -> np.ndarray:
        """Members similar to a set; opened only if the union shares enough with the set.

        ``own`` is 1 for a member, whose shingles are in the union anyway and count only if another has them.
        """
        at = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        at = at[(self.union[at] == shingles) & (self.counts[at] > own)]
        least = max(int(self.sizes.min()), -(-len(shingles) * self.part // self.whole))
        if not self._reaches(len(at), len(shingles) + least):
            return at[:0]
        n = self.counts[at]
        if not len(n):
            return n
        places = np.arange(n.sum()) + np.repeat(self.first[at] - np.cumsum(n) + n, n)
        shared = np.bincount(self.owner[places], minlength=len(self.nodes))
        return np.flatnonzero((shared > 0) & self._reaches(shared, len(shingles) + self.sizes))

    def _join_members(self, sets: list[np.ndarray]) -> None:
        """Labels members by class.  Those linked with the most typical member need no look of their own."""
        if len(sets) < 2:
            return
        weight = [int(self.counts[np.searchsorted(self.union, s)].sum()) * 1.0 / len(s) for s in sets]
        leader = int(np.argmax(weight))
        settled = np.zeros(len(sets), bool)
        settled[self._linked(sets[leader], 1)] = True
        settled[leader] = True
        self.label[settled] = np.flatnonzero(settled)[0]
        for i in np.flatnonzero(~settled):
            found = np.unique(self.label[np.append(self._linked(sets[i], 1), i)])
            if len(found) > 1:
                self.label[np.isin(self.label, found)] = found[0]

    def member_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member with the first of its class on this page: the leader, if that is in the class."""
        apart = np.flatnonzero(self.label != np.arange(len(self.label)))
        return self.nodes[apart], self.nodes[self.label[apart]]

    def query_links(self, node: int, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.unique(self.label[self._linked(shingles, 0)])
        return np.full(len(found), node), self.nodes[found]


def _links(part: int, whole: int):
    """Verified links from partitions sorted by cell, members before queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, group, nodes, sets = None, None, [], []

        def closed() -> _Group:
            return _Group(np.array(nodes), sets, part, whole)

        for batch in batches:
            found = []
            rows = zip(*(batch[c].to_numpy(zero_copy_only=False) for c in ("key", "page", "role", "node", "shingles")), strict=True)
            for key, page, role, node, data in rows:
                shingles = np.frombuffer(data, np.uint64)
                if (key, page) != cell:
                    if group is None and len(nodes) > 1:
                        found.append(closed().member_links())
                    cell, group, nodes, sets = (key, page), None, [], []
                if role != QUERY:
                    nodes.append(node)
                    sets.append(shingles)
                elif nodes:
                    if group is None:
                        group = closed()
                        found.append(group.member_links())
                    found.append(group.query_links(node, shingles))
            a, b = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if group is None and len(nodes) > 1:
            a, b = closed().member_links()
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def saved(frame: DataFrame, folder: str) -> DataFrame:
    """``frame`` written to a shared folder and read back: its lineage ends there."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def classes_of_links(links: DataFrame, folder: str) -> DataFrame:
    """``node, label``: for every node of the links ``a, b``, the smallest node it can reach.

    Alternates large-star (a node's larger neighbours move to its smallest) and small-star (its
    smaller ones do), which ends after about log(n) rounds; each round is written to ``folder``.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        near = edges.join(least, "a")
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = saved(edges, f"{folder}/links-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            )
        before, step = state, step + 1
        edges = saved(star(star(edges, larger=True), larger=False), f"{folder}/links-{step}")


def _compared(cells: DataFrame, texts: DataFrame, first: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` from comparing every page, ``key, page`` in ``cells``, with the nodes on it."""
    # A page with one node has nothing to compare.
    busy = cells.groupBy("key", "page").agg(F.count("*").alias("n")).where("n > 1").select("key", "page")
    cells = cells.join(busy, ["key", "page"])
    wanted = cells.select("node").distinct().join(first, "node")
    sets = texts.join(wanted, "id").select("node", "text").mapInArrow(_node_sets(words), "node long, shingles binary")
    placed = cells.join(sets, "node").repartition("key", "page").sortWithinPartitions("key", "page", "role")
    step = gcd(percent, 100)
    return placed.select("key", "page", "role", "node", "shingles").mapInArrow(_links(percent // step, 100 // step), "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct shingles of ``words`` consecutive words (runs of anything but
    ASCII white space, A-Z in lower case); one of fewer words has its whole sequence as its only shingle.
    Two documents link when their sets' Jaccard similarity reaches ``percent`` hundredths.
    ``component_id`` is the smallest id that links lead to, the row's own included.

    Shingles are compared by 64-bit hashes.  Null, empty and blank texts have size 0 and link with
    nothing.  Repeated rows are copies of each other and each gets its row.  A row whose id is null
    keeps a null id and gets the class its text belongs to, or null.  Other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    folder = workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = saved(texts.mapInArrow(_signatures(words), f"id {id_type}, size long, node long, keys array<long>"), f"{folder}/signatures")

    first = signed.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("keys").alias("keys"))
    keys = first.where("id is not null").select("node", "size", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    near = saved(keys.join(shared, "key"), f"{folder}/keys")

    favourite = near.groupBy("node").agg(F.max(F.struct("n", "key")).alias("top"))
    # Copies of one text favour a few keys.  Each takes over the most shared one that a neighbour favours.
    favoured = near.join(favourite, "node").groupBy("key").agg(F.max("top").alias("top"))
    member = near.join(favoured, "key").groupBy("node").agg(F.max("top")["key"].alias("own"), F.first("size").alias("size"))
    groups = member.groupBy("own").agg(F.ceil(F.sum("size") / PAGE_SHINGLES).cast("int").alias("pages"))
    member = saved(
        member.join(groups, "own").withColumn("page", F.pmod(F.hash("node"), "pages")).select("node", "own", "page", "pages"),
        f"{folder}/groups",
    )
    # The groups that hold a key, each once, however many members bring it.
    placed = near.join(member, "node").select("key", "node", "own", "pages")
    holders = placed.groupBy("key", "own").agg(F.first("pages").alias("pages"))
    # A key that only one group holds leads nowhere; of two groups, the smaller key's members ask.
    crossing = holders.groupBy("key").agg(F.max("own").alias("last"), F.min("own").alias("least")).where("least < last")
    asking = placed.join(crossing, "key").where("own < last").select("key", "node", "own")
    other = holders.select("key", F.col("own").alias("group"), F.col("pages").alias("group_pages"))
    across = (
        asking.join(other, "key")
        .where("own < group")
        .groupBy("node", "group")
        .agg(F.count("*").alias("n"), F.first("group_pages").alias("pages"))
        .where("n > 1")
    )
    to_pages = F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page")
    members = member.select("node", F.col("own").alias("key"), "page", F.lit(MEMBER).alias("role"))
    split = member.where("pages > 1")
    leaders = split.groupBy("own").agg(F.min("node").alias("leader"), F.first("pages").alias("pages"))
    # On its own page a leader is a member too; the two copies link, which changes nothing.
    cells = (
        members.unionByName(leaders.select(F.col("leader").alias("node"), F.col("own").alias("key"), to_pages, F.lit(LEADER).alias("role")))
        .unionByName(across.select("node", F.col("group").alias("key"), to_pages, F.lit(QUERY).alias("role")))
    )
    sources = texts, first.select("node", "id")
    links = saved(_compared(saved(cells, f"{folder}/cells"), *sources, words, percent), f"{folder}/found")

    led = links.join(leaders.select(F.col("leader").alias("b"), "own"), "b").select(F.col("a").alias("node"), "own")
    apart = split.join(leaders.select(F.col("leader").alias("node"), "own").unionByName(led), ["node", "own"], "left_anti")
    asking = apart.select("node", F.col("own").alias("key"), F.col("page").alias("home"), to_pages, F.lit(QUERY).alias("role"))
    asking = saved(asking.where("page <> home").drop("home"), f"{folder}/apart")
    if not asking.isEmpty():
        asked = members.join(asking.select("key", "page").distinct(), ["key", "page"], "left_semi")
        links = links.unionByName(_compared(asking.unionByName(asked), *sources, words, percent))

    labels = classes_of_links(links, folder)
    named = first.select("node", "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "label").select("node", "component_id")
    rows = signed.select("id", "size", "node").join(named, "node", "left")
    return rows.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate class, with its columns unchanged: that of the smallest id.
    A row without an id stays only where no other of its class has one.

    Rows are told apart by id and text, so of repeated rows one stays, and of different texts under one id
    each is judged by itself.  Rows without words are no one's duplicates.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    classes = near_duplicate_classes(keyed, "key", "text")
    stay = classes.where("key = component_id").select("key").distinct()
    return keyed.select("row", "key").join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: 5-word shingles, similarity of 0.75 or more."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
