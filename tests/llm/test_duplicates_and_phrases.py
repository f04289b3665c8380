"""Near-duplicate classes and benchmark phrases against plain versions of both."""

import hashlib
import random
import re

from sluice.llm import jaccard_join
from sluice.llm.jaccard_join import near_duplicate_classes, without_near_duplicates
from sluice.llm.phrase_index import benchmark_overlap, build_index, find_phrases, without_benchmark


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(rows):
    """For each id, the smallest one that links lead to, from all pairs of ``id, shingles``."""
    links = [(i, j) for i, a in rows for j, b in rows if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    label, before = {i: i for i, _ in rows}, None
    while label != before:
        before = dict(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_large_groups_are_compared_across_pages(spark, monkeypatch):
    rng, text, texts = random.Random(5), [f"w{k}" for k in range(120)], []
    for k in range(150):  # a chain of small edits, with near copies of each link and of the first text
        text = list(text)
        text[rng.randrange(120)] = f"new{k}"
        texts.append(" ".join(text))
        near = (text if k % 2 else texts[0].split()).copy()
        near[rng.randrange(120)] = f"other{k}"
        texts.append(" ".join(near))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    label = smallest_reachable([(k, shingles(t)) for k, t in enumerate(texts)])
    for size in (1_000_000, 1500):
        monkeypatch.setattr(jaccard_join, "PAGE_SHINGLES", size)
        assert {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()} == label


def test_classes_match_all_pairs(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    label = smallest_reachable(rows)
    found = near_duplicate_classes(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(i, len(s), label[i]) for i, s in rows}
    assert [r.component_id for r in found if r.doc_id is None] == [4]


def test_one_row_of_each_class_stays(docs, empty):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None)
    assert ids == [i for i in range(37) if i not in (30, 31)]
    assert near_duplicate_classes(empty).count() == 0


def test_windows_inside_documents_are_found(spark, docs, empty):
    text = {r.doc_id: r.text for r in docs.collect()}
    words = text[5].split()
    items = [("a", " ".join(words[10:25])), ("b", "12 34"), ("c", None), (None, "absent " * 12), ("d", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_overlap(docs, benchmark).collect()}
    assert (found[5].n_words, found[5].n_hit, found[5].n_items) == (65, 15, 1)
    assert found[5].items_sha256 == hashlib.sha256(b"a").hexdigest()
    assert {i for i, r in found.items() if r.contaminated} == {5, 35}
    assert found[32].n_words == 0
    assert benchmark_overlap(empty, benchmark).count() == 0
    assert without_benchmark(docs, benchmark).count() == docs.count() - 2


def test_displaced_words_are_near_matches(spark, tmp_path):
    texts = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a b c X d e f g h i j")], "id long, text string")
    index = build_index(texts, str(tmp_path / "index"))
    found = find_phrases(index, ["a b c d e f g h i j"], slop=1).collect()
    assert sorted((r.start, r.end, r.exact) for r in found if r.exact) == [(0, 10, True)]
    assert any(not r.exact for r in found)
