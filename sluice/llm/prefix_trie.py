"""The prefix trie of conversations: which openings conversations share, and what sharing saves.

Method: whole sequences are collapsed before any prefix is counted.

1. Every conversation becomes a path of nodes, each named by a 128-bit digest of its turns so far.
2. Conversations that end at one node are one sequence with a weight, however many they are.
3. Sequences that another one continues are dropped by an anti-join; those that stay are the leaves.
4. Only the paths of leaves are walked.  A node belongs to one leaf under it, and so do the
   conversations that end there, so sums from the end of each path backwards, added up by node,
   give every node what lies under it.  The work grows with the paths' lengths, not their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.jaccard_join import saved
from sluice.llm.text_columns import space_words
from sluice.session import workspace

ROOT = bytes(16)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's path, root first, from turns sorted by conversation and order."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("words", pa.int64()), ("total", pa.int64()), ("last", pa.bool_())])
    held = None  # a node is the last one if the next row is of another conversation
    for batch in batches:
        found = []
        for conv, mark, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "mark", "words")), strict=True):
            if held and held[0] == conv:
                found.append((*held, False))
            else:
                if held:
                    found.append((*held, True))
                held = (conv, 0, ROOT, None, 0, 0)
                found.append((*held, False))
            _, depth, node, _, _, total = held
            held = (conv, depth + 1, blake2b(node + mark, digest_size=16).digest(), node, words, total + words)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema) if found else pa.RecordBatch.from_pylist([], schema)
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*held, True), strict=True))], schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids sorted by node, comma-joined; each batch gives a piece for every node in it."""
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        starts = [i for i in range(len(ids)) if i == 0 or nodes[i] != nodes[i - 1]]
        text = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[a] for a in starts], pa.binary()), pa.array([ids[a] for a in starts], pa.int64()), pa.array(text, pa.string())],
            ["node", "first_id", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, read in order; only the state of the hash is held."""
    node, state = None, sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "digest"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "digest"])


def end_list_digests(ends: DataFrame) -> DataFrame:
    """``node, digest``: lowercase SHA-256 of the ids ending at each node, ascending and comma-joined.

    ``ends`` is the second table of ``prefix_trie``.  The ids of a node where very many conversations
    end are joined in many tasks; one then hashes the pieces in order, without holding them.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.select("node", "conv_id").mapInArrow(_pieces, "node binary, first_id long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(_digests, "node binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of the conversations in ``turns`` (``conv_id, turn, role, text``), as two tables.

    The first has a row for each distinct sequence of first turns (role and text), from the root without turns:
    ``node`` (its digest), ``parent``, ``depth``, ``conv_id`` (the smallest that starts with it),
    ``parent_conv_id``, ``n_convs`` (that start with it), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree) and ``saved_tokens`` (words that need not be processed again if each
    node of its subtree is processed once).  A node's last turn is number ``depth`` of its ``conv_id``.
    The second, ``node, conv_id``, tells where each conversation ends.

    Turns are ordered by ``turn``, null first; equal numbers in a fixed order of their contents, and
    repeated rows are turns of their own.  A null role or text is an empty one.  Rows without a
    ``conv_id`` are left out.  ``conversations`` may list further ``conv_id`` values: those without
    turns end at the root.  Without any conversation both tables are empty.  Other columns are not read.
    """
    folder = workspace(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("mark"), F.size(space_words(text)).alias("words")
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "mark")
    columns = "conv_id long, depth long, node binary, parent binary, words long, total long, last boolean"
    paths = ordered.select("conv_id", "mark", "words").mapInArrow(_paths, columns)
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(marked, "conv_id", "left_anti")
        at_root = (F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(True))
        paths = paths.union(silent.select("conv_id", *at_root))
    paths = saved(paths, f"{folder}/paths")

    ends = paths.where("last").select("node", "conv_id")
    sequences = saved(ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("first_id")), f"{folder}/sequences")
    continued = paths.where("not last").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select(F.col("first_id").alias("conv_id"))
    walked = saved(paths.join(leaves, "conv_id").select(F.col("conv_id").alias("leaf"), "depth", "node", "parent", "words", "total"), f"{folder}/leaves")

    owners = walked.groupBy("node", "depth").agg(F.min("leaf").alias("leaf")).join(sequences, "node", "left").withColumn("owned", F.lit(True)).drop("node")
    back = Window.partitionBy("leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = walked.join(owners, ["leaf", "depth"], "left").select(
        "node", "parent", "depth",
        (F.col("total") - F.col("words")).alias("before"),
        F.coalesce(F.sum("weight").over(back), F.lit(0)).alias("n"),
        F.min("first_id").over(back).alias("conv_id"),
        F.coalesce(F.sum(F.col("weight") * F.col("total")).over(back), F.lit(0)).alias("read"),
        F.coalesce(F.sum(F.when(F.col("owned"), F.col("words"))).over(back), F.lit(0)).alias("once"),
    )
    nodes = below.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n").alias("n_convs"),
        F.count("*").alias("n_leaves"),
        F.sum(F.col("read") - F.col("n") * F.col("before") - F.col("once")).alias("saved_tokens"),
    )
    nodes = saved(nodes, f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
    )
    return trie, ends
