"""The prefix trie against one built in plain Python.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from sluice.llm.prefix_trie import end_list_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def conversations() -> dict[int, list[tuple]]:
    """Few distinct turns, so that openings meet; copies, one conversation that others continue, odd turns."""
    rng = random.Random(3)
    out = {i: [(k, rng.choice(("user", "tool")), rng.choice(("yes", "go on then", ""))) for k in range(rng.randint(1, 6))] for i in range(60)}
    out |= {100 + i: [(0, "user", "same words here")] for i in range(40)}
    out[200] = [(0, "user", "same words here"), (1, "tool", "and more")]
    out[201] = [(None, None, None), (4, "user", None), (9, "", "words " * 5000)]
    out[202] = [(7, "user", "yes")] * 3  # a repeated row
    return out


def expected(paths: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}
    leaves, kept = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[c] for c in children[n]) or 1
        kept[n] = (len(members[n]) - 1) * (len(n[-1][1].split()) if n else 0) + sum(kept[c] for c in children[n])
    digest = {n: ",".join(str(c) for c in sorted(m) if len(paths[c]) == len(n)) for n, m in members.items()}
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], kept[n],
         hashlib.sha256(digest[n].encode()).hexdigest() if digest[n] else None)
        for n, m in members.items()
    }


def result(trie, ends) -> set[tuple]:
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "digest"]
    rows = trie.join(end_list_digests(ends), "node", "left").select(columns).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_same_as_a_plain_trie(spark):
    made = conversations()
    rows = [(c, *t, "x", 1) for c, turns in made.items() for t in turns] + [(None, 0, "user", "lost", "x", 1)]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(300,), (301,), (100,), (None,)], "conv_id long")
    paths = {c: [(r or "", t or "") for _, r, t in turns] for c, turns in made.items()} | {300: [], 301: []}
    assert result(*prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), silent)) == expected(paths)


@pytest.mark.parametrize("silent", [[], [5]])
def test_no_turns_at_all(spark, silent):
    none = spark.createDataFrame([], SCHEMA)
    found = result(*prefix_trie(none, spark.createDataFrame([(c,) for c in silent], "conv_id long")))
    assert found == {(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest()) for _ in silent}
