"""The language model against a plain Kneser-Ney version that keeps every sequence in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.language_model import discounts, find_in_table, scored, store_table, train

END = None


def counted(texts):
    """Counts by order: triples, then different words before each pair and before each word."""
    triples = Counter()
    for text in texts:
        tokens = [END, END, *(text or "").lower().split(), END]
        triples.update(zip(tokens, tokens[1:], tokens[2:], strict=False))
    pairs = Counter((b, c) for _, b, c in triples)
    return triples, pairs, Counter(c for _, c in pairs)


def plain_model(texts):
    orders = [{k if isinstance(k, tuple) else (k,): n for k, n in order.items()} for order in counted(texts)]
    taken = [discounts(*(sum(n == k for n in order.values()) for k in range(1, 5))) for order in orders]
    around = [defaultdict(list) for _ in orders]
    for order, groups in zip(orders, around, strict=True):
        for key, n in order.items():
            groups[key[:-1]].append(n)

    def probability(key, level=0):
        if level == 3:
            return 1 / (len(orders[2]) + 1)
        lower, beside = probability(key[1:], level + 1), around[level].get(key[:-1])
        if not beside:
            return lower
        off = [0, *taken[level]]
        n = orders[level].get(key, 0)
        return (max(n - off[min(n, 3)], 0) + sum(off[min(x, 3)] for x in beside) * lower) / sum(beside)

    return probability


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices("the the the a b c d e f g".split(), k=rng.randrange(1, 25))) for _ in range(60)]
    return [*made, made[0], "The THE the " * 200, "", None, "only once"]


@pytest.mark.parametrize("tokens_per_range", [20, 300, 4_000_000])
def test_scores_equal_those_of_a_plain_model(spark, texts, tokens_per_range):
    """However many ranges the words have, and whether or not frequent words are split."""
    probability = plain_model(texts)
    asked = [*texts, "a the unseen b", "g g g g", "unseen"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in scored(docs, F.col("doc_id") < len(texts), tokens_per_range=tokens_per_range).collect()}
    for k, text in enumerate(asked):
        tokens = [END, END, *(text or "").lower().split(), END]
        expected = sum(math.log10(probability(key)) for key in zip(tokens, tokens[1:], tokens[2:], strict=False))
        assert math.isclose(found[k], expected, rel_tol=1e-9), text


def test_plain_probabilities_sum_to_one(texts):
    probability = plain_model(texts)
    words = [END, "unseen", *{w for t in texts for w in (t or "").lower().split()}]
    for before in ((END, END), ("the", "a"), ("only", "once"), ("unseen", "the"), ("a", "unseen")):
        assert math.isclose(sum(probability((*before, w)) for w in words), 1)


def test_tables_return_small_and_large_counts(tmp_path):
    keys = np.arange(5000, dtype=np.uint64) * np.uint64(7)
    counts = np.stack([keys % np.uint64(300), keys * np.uint64(10**9)], axis=1)
    store_table(str(tmp_path), "t", keys, counts)
    assert (find_in_table(str(tmp_path), "t", keys, 2) == counts).all()
    assert not find_in_table(str(tmp_path), "t", keys + np.uint64(1), 2).any()
    assert not find_in_table(str(tmp_path), "absent", keys, 2).any()


def test_nothing_to_learn_from(spark, empty, tmp_path):
    assert train(empty.select("text"), str(tmp_path)) is None
    assert scored(empty, F.lit(True)).count() == 0
