"""Language of texts, word by word, by a linear-chain conditional random field.

A word's features are itself (a lexicon learned from labelled texts), its first and last bytes and the
n-grams between, all hashed.  Transitions between the languages of neighbouring words are learned with
them, from labelled texts and from sequences spliced of two of them, so that words of text that switches
languages are labelled in context.  Forward-backward gives each word's probabilities; a text's language is
the one its words are expected to have most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import ALNUM, Words, mixed, pieces

#: Labelled texts per language that the model is fitted to, chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 300
#: Words in one chain.  Longer texts are several chains; all their words are labelled.
CHAIN = 32
FEATURES, BUCKETS = 8, 1 << 16
EPOCHS, BATCH = 6, 256
UNKNOWN = "und"

LETTERS = ALNUM.copy()
LETTERS[48:58] = False


def _features(words: Words) -> np.ndarray:
    """``FEATURES`` buckets for each word, by row."""
    start, end = words.start, words.end
    ranges = [(start, end)]
    ranges += [(start, np.minimum(start + k, end)) for k in (2, 3, 4)]
    ranges += [(np.maximum(end - k, start), end) for k in (2, 3, 4)]
    ranges.append((np.minimum(start + 2, end), np.minimum(start + 5, end)))
    all_hashes = words.range_hashes(np.concatenate([a for a, _ in ranges]), np.concatenate([b for _, b in ranges]))
    salted = mixed(all_hashes.reshape(FEATURES, -1) + np.arange(1, FEATURES + 1, dtype=np.uint64)[:, None])
    return (salted % np.uint64(BUCKETS)).astype(np.int64).T


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words in chains of ``CHAIN``, -1 where a chain is shorter, and each chain's text."""
    counts = words.counts
    n = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), n)
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = (words.first[:-1][text] + number * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(place < words.first[1:][text][:, None], place, -1), text


def marginals(emission: np.ndarray, present: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: probabilities of each word's label, and expected transitions.

    ``emission`` is chains x words x labels of log scores; words that are not ``present`` end a chain.
    """
    chains, length, labels = emission.shape
    score = np.exp(emission - emission.max(axis=2, keepdims=True))
    score[~present] = 1.0
    move = np.exp(transition - transition.max())
    forward, backward = np.empty_like(score), np.ones_like(score)
    forward[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, length):
        step = (forward[:, k - 1] @ move) * score[:, k]
        forward[:, k] = step / step.sum(axis=1, keepdims=True)
    for k in range(length - 2, -1, -1):
        step = (backward[:, k + 1] * score[:, k + 1]) @ move.T
        step = step / step.sum(axis=1, keepdims=True)
        backward[:, k] = np.where(present[:, k + 1, None], step, 1.0)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * move * (score * backward)[:, 1:, None, :] if chains <= BATCH else None
    if pairs is None:
        return single, transition
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return single, (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))


def fit(texts: list[str], labels: np.ndarray, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions by AdaGrad on the chains' log likelihood."""
    rng = np.random.default_rng(3)
    found, targets = [], []
    for words in pieces(pa.array(texts, pa.string()), LETTERS):
        place, text = _chains(words)
        features = np.concatenate([_features(words), np.zeros((1, FEATURES), np.int64)])
        found.append(np.where((place >= 0)[:, :, None], features[place], -1))
        targets.append(np.repeat(labels[text + words.first_row][:, None], CHAIN, axis=1))
    features, target = np.concatenate(found), np.concatenate(targets)
    # A quarter of the chains go on in another text, mostly of another language.
    spliced = rng.permutation(len(features))[: len(features) // 4]
    other, cut = rng.permutation(len(features))[: len(spliced)], rng.integers(1, CHAIN, len(spliced))
    later = np.arange(CHAIN) >= cut[:, None]
    features = np.concatenate([features, np.where(later[:, :, None], features[other], features[spliced])])
    target = np.concatenate([target, np.where(later, target[other], target[spliced])])
    present = np.logical_and.accumulate(features[:, :, 0] >= 0, axis=1)
    weights, moves = np.zeros((BUCKETS, n_labels)), np.zeros((n_labels, n_labels))
    seen, seen_moves = np.full_like(weights, 1e-2), np.full_like(moves, 1.0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(features))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            x, y, here = np.maximum(features[chosen], 0), target[chosen], present[chosen]
            expected, pairs = marginals(weights[x].sum(axis=2), here, moves)
            error = (np.eye(n_labels)[y] - expected) * here[:, :, None]
            each = np.repeat(error.reshape(-1, n_labels), FEATURES, axis=0)
            slope = np.stack([np.bincount(x.ravel(), each[:, k], BUCKETS) for k in range(n_labels)], axis=1) / len(chosen)
            seen += slope**2
            weights += 0.3 * slope / np.sqrt(seen)
            both = here[:, 1:]
            actual = np.bincount((y[:, :-1] * n_labels + y[:, 1:])[both], minlength=n_labels**2).reshape(n_labels, n_labels)
            slope_moves = (actual - pairs) / len(chosen)
            seen_moves += slope_moves**2
            moves += 0.3 * slope_moves / np.sqrt(seen_moves)
    return weights.astype(np.float32), moves.astype(np.float32)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list:
    """``text, lang`` of up to ``TEXTS_PER_LANGUAGE`` texts of each language."""
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    languages = sorted(r[0] for r in named.select(lang_col).distinct().collect())
    picks = [named.where(F.col(lang_col) == x).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(TEXTS_PER_LANGUAGE) for x in languages]
    if not picks:
        return []
    ids = reduce(DataFrame.unionByName, picks).distinct()
    rows = named.join(F.broadcast(ids), id_col, "left_semi").select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"))
    return sorted(rows.collect(), key=lambda r: (r.order, r.text))


def languages(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``<id_col>, lang_pred, score, n_words, n_other`` for every row of ``docs``.

    The model learns from ``text`` and ``lang`` of rows where ``learn_from`` holds; predictions use only the
    text.  ``score`` is the mean probability of the predicted language over all words, ``n_other`` counts
    words labelled with another one.  Words are runs of ASCII letters and of everything outside ASCII.

    A text that is null, empty or has no letter is ``und`` with score 0; so is every text when no row
    can be learned from.  Rows without id or language are predicted but not learned from.  Repeated
    rows get equal results.  Other columns are not read.
    """
    sample = labelled_sample(docs.where(learn_from), id_col, text_col, lang_col)
    known = sorted({r.lang for r in sample})
    index = {x: k for k, x in enumerate(known)}
    model = fit([r.text for r in sample], np.array([index[r.lang] for r in sample]), len(known)) if known else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in pieces(batch["text"], LETTERS):
                n, best = len(words.counts), np.full(len(words.counts), -1)
                score, other = np.zeros(n), np.zeros(n, np.int64)
                if shared.value is not None and len(words):
                    weights, moves = shared.value
                    features = _features(words)
                    emission = sum(weights[features[:, k]] for k in range(FEATURES))
                    place, text = _chains(words)
                    present = place >= 0
                    single = marginals(emission[place], present, moves)[0][present]
                    owner = np.repeat(text, present.sum(axis=1))
                    totals = np.stack([np.bincount(owner, single[:, k], n) for k in range(len(known))], axis=1)
                    filled = words.counts > 0
                    best[filled] = totals.argmax(axis=1)[filled]
                    score[filled] = np.clip(totals.max(axis=1)[filled] / words.counts[filled], 0, 1)
                    other = np.bincount(owner, single.argmax(axis=1) != best[owner], n).astype(np.int64)
                names = pa.array([known[k] if k >= 0 else None for k in best], pa.string())
                columns = [*(batch[c].slice(words.first_row, n) for c in ("id", "lettered")), names, pa.array(score), pa.array(words.counts), pa.array(other)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lettered", "found", "score", "n_words", "n_other"])

    text = F.col(text_col).cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    read = docs.select(F.col(id_col).alias("id"), lettered.alias("lettered"), text.alias("text"))
    id_type = read.schema["id"].dataType.simpleString()
    found = read.mapInArrow(run, f"id {id_type}, lettered boolean, found string, score double, n_words long, n_other long")
    named = F.col("lettered") & F.col("found").isNotNull()
    return found.select(
        F.col("id").alias(id_col), F.when(named, F.col("found")).otherwise(UNKNOWN).alias("lang_pred"), F.when(named, F.col("score")).otherwise(0.0).alias("score"), "n_words", "n_other"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words", "n_other")
