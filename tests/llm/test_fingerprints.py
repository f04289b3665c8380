"""SimHash classes against all pairs, and searches of trees against all distances."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sluice.llm import fingerprints
from sluice.llm.fingerprints import Trees, fingerprint, fingerprint_classes


def classes(codes: list[int], radius: int) -> list[int]:
    """For each code the place of the first one that links lead to, by comparing all pairs."""
    label = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def near_codes(seed: int, n: int) -> np.ndarray:
    """Random codes, clusters around some, and chains that drift away from one."""
    rng = np.random.default_rng(seed)
    codes = [int(x) for x in rng.integers(0, 2**63, n)]
    for _ in range(n):
        codes.append(codes[rng.integers(len(codes)) if rng.random() < 0.5 else 0] ^ sum(1 << int(b) for b in rng.integers(0, 64, 3)))
    return np.array(list(dict.fromkeys(codes)), np.uint64)


def test_fingerprint_counts_repeated_shingles():
    words = b"a b c d a b c d a b c d e".split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(10)]
    assert fingerprint(words, 4) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint(words[:2], 4) == xxh64_intdigest(b"a b", 42)
    assert fingerprint([], 4) == 0


@pytest.mark.parametrize("steps", [7, 10**6])
def test_searched_links_join_what_all_pairs_join(monkeypatch, steps):
    monkeypatch.setattr(fingerprints, "STEPS", steps)
    codes = near_codes(4, 150)
    shards = np.sort(np.arange(len(codes)) % 2)
    who, node = Trees(codes, shards).links(codes, shards, 4)
    assert (np.bitwise_count(codes[who] ^ codes[node]) <= 4).all() and (shards[who] == shards[node]).all()
    for shard in (0, 1):
        places = np.flatnonzero(shards == shard)
        label = {int(p): int(p) for p in places}
        for a, b in zip(who.tolist(), node.tolist(), strict=True):
            if shards[a] == shard and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
        assert [label[int(p)] - places[0] for p in places] == classes([int(c) for c in codes[places]], 4)


@pytest.mark.parametrize("page", [5, 200_000])
def test_classes_of_documents(spark, docs, monkeypatch, page):
    monkeypatch.setattr(fingerprints, "PAGE", page)  # small pages split every shard of some size
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    codes = [fingerprint([w.lower().encode() for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")], 4) for r in rows]
    label = classes(codes, 4)
    first = {k: min(r.doc_id for r, x in zip(rows, label, strict=True) if x == k) for k in label}
    wanted = sorted((r.doc_id, f"{c:016x}", first[k]) for r, c, k in zip(rows, codes, label, strict=True))
    found = fingerprint_classes(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(tuple(r) for r in found.collect() if r.doc_id is not None) == wanted


def test_no_documents(empty):
    assert fingerprint_classes(empty).collect() == []
