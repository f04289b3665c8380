"""Perplexity of texts under an interpolated modified Kneser-Ney model of three-word sequences.

The model is counted in Spark: tasks count words, then triples, of their share of the texts, and counts are
merged by ranges of each triple's middle word.  All that the two lower orders need follows from the different
triples of one middle word, so triples are shuffled once.  A frequent middle word has ranges of its own, and
what its triples add up to is merged afterwards.  Each range is stored as a file of sorted hashes with their
counts in a folder that all workers can reach.  To score texts, workers map these files into memory and look up
what they need, so neither the Spark driver nor any worker ever holds the model.

A text's tokens are its words (runs of anything but ASCII white space, A-Z in lower case) and one end.  Two
ends also stand before the first word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import NOT_SPACE, Words, mixed, pieces
from sluice.session import workspace

#: The end's hash among words' hashes.
END = np.uint64(2**64 - 59)
#: Tokens that a task counts before it hands counts on, and tokens per stored range of triples.
TOKENS_AT_ONCE, TOKENS_PER_RANGE = 4_000_000, 4_000_000
DOCUMENTS_PER_RANGE = 20_000
#: Ranges that one frequent word may have.
MOST_SHARES = 2**20

WORD = np.dtype([("hash", "u8"), ("n", "u8")])
LOW = np.uint64(2**32 - 1)
#: Tables by what their keys are, and the counts they hold.
#: A triple: how often it occurs.
#: A context, the first two words: all triples, and different ones that occur once, twice and more often.
#: A pair, the last two words: different words before it.
#: A word: different words before it; as the first of pairs, their sum and different ones with 1, 2 and more.
WIDTHS = {"triple": 1, "context": 4, "pair": 1, "word": 5}


def _path(folder: str) -> str:
    """The plain path of a folder that every worker has mounted."""
    if folder.startswith("file:"):
        return "/" + folder[5:].lstrip("/")
    if "://" in folder:
        raise ValueError(f"the model needs a folder that workers can map into memory, not {folder}")
    return folder


def _store(folder: str, name: str, rows: np.ndarray) -> None:
    """Writes a file at once, so that a repeated task replaces it by the same rows."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    rows.tofile(part)
    os.replace(part, f"{folder}/{name}")


def _mapped(path: str, dtype: np.dtype | str) -> np.ndarray:
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, dtype)
    return np.memmap(path, dtype, mode="r")


def _row(width: int) -> np.dtype:
    """A key's 32 bits after those that tell its bucket, and its counts; 255 stands for a row of the large ones."""
    return np.dtype([("rest", "u4"), ("counts", "u1", (width,))])


def _large(width: int) -> np.dtype:
    return np.dtype([("place", "u8"), ("counts", "u8", (width,))])


def _bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.uint64(buckets.bit_length() - 1)
    return (hashes >> (np.uint64(64) - bits)).astype(np.int64), ((hashes << bits) >> np.uint64(32)).astype(np.uint32)


def store_table(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Different keys and their rows of counts, as sorted hashes in buckets of about 16."""
    hashes = mixed(keys)
    order = np.argsort(hashes)
    buckets = 2 << (len(keys) // 32).bit_length()
    bucket, rest = _bucket(hashes[order], buckets)
    counts = counts.reshape(len(keys), -1)[order]
    rows = np.zeros(len(keys), _row(counts.shape[1]))
    rows["rest"], rows["counts"] = rest, np.minimum(counts, 255)
    place = np.flatnonzero((counts >= 255).any(axis=1))
    large = np.zeros(len(place), _large(counts.shape[1]))
    large["place"], large["counts"] = place, counts[place]
    _store(folder, f"{name}.large", large)
    _store(folder, f"{name}.starts", np.searchsorted(bucket, np.arange(buckets + 1)).astype(np.uint32))
    _store(folder, name, rows)


def find_in_table(folder: str, name: str, keys: np.ndarray, width: int) -> np.ndarray:
    """The rows of counts of ``keys``; zeros for keys not stored, but for one in 2 ** 28."""
    out, rows = np.zeros((len(keys), width)), _mapped(f"{folder}/{name}", _row(width))
    if not len(rows):
        return out
    starts = _mapped(f"{folder}/{name}.starts", "u4")
    bucket, rest = _bucket(mixed(keys), len(starts) - 1)
    low, stop = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high, known = stop.copy(), rows["rest"]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = known[np.minimum(middle, len(rows) - 1)] < rest
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    found = np.flatnonzero((low < stop) & (known[np.minimum(low, len(rows) - 1)] == rest))
    counts = rows["counts"][low[found]].astype(float)
    big = np.flatnonzero((counts == 255).any(axis=1))
    if len(big):
        large = _mapped(f"{folder}/{name}.large", _large(width))
        counts[big] = large["counts"][np.searchsorted(large["place"], low[found[big]])]
    out[found] = counts
    return out


def _triple(contexts: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    return mixed(contexts) + thirds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


class Model(NamedTuple):
    """Where a model lies, how its files divide the words, and its totals."""

    folder: str
    first_ids: np.ndarray  # of each range of words; the last is the number of words
    per_range: int  # tokens
    tokens: int
    discounts: dict[str, tuple[float, float, float]]  # of triples, pairs and words
    pairs: int  # different ones
    left: float  # probability that the order of single words leaves to all words alike

    @property
    def ranges(self) -> int:
        return 1 + self.tokens // self.per_range

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1 if unknown) and counts of sorted hashes."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for k, at in _runs(_word_range(hashes, len(self.first_ids) - 1)):
            known = _mapped(f"{self.folder}/words-{k}", WORD)
            if len(known):
                place = np.minimum(np.searchsorted(known["hash"], hashes[at]), len(known) - 1)
                found = known[place]
                same = found["hash"] == hashes[at]
                ids[at] = np.where(same, place + self.first_ids[k], -1)
                counts[at] = np.where(same, found["n"], 0)
        return ids, counts

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """How often the words of known ids occur."""
        different, place = np.unique(ids, return_inverse=True)
        counts = np.zeros(len(different), np.int64)
        for k, at in _runs(np.searchsorted(self.first_ids, different, side="right") - 1):
            counts[at] = _mapped(f"{self.folder}/words-{k}", WORD)["n"][different[at] - self.first_ids[k]]
        return counts[place]

    def range_of(self, ids: np.ndarray) -> np.ndarray:
        return ids * self.ranges // max(1, int(self.first_ids[-1]))

    def parts(self, ids: np.ndarray, counts: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The file for each word and what stands around it: a frequent word's ``others`` divide its files."""
        parts, shares = self.range_of(ids), np.minimum(1 + counts // self.per_range, MOST_SHARES)
        many = np.flatnonzero(shares > 1)
        parts[many] = self.ranges + ids[many] * MOST_SHARES + (mixed(others[many].astype(np.uint64)) % shares[many].astype(np.uint64)).astype(np.int64)
        return parts

    def find(self, kind: str, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        out, order = np.zeros((len(keys), WIDTHS[kind])), np.argsort(parts, kind="stable")
        for part, at in _runs(parts[order]):
            out[order[at]] = find_in_table(self.folder, f"{kind}-{part}", keys[order[at]], WIDTHS[kind])
        return out


def _word_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each key of a sorted array and where it stands."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    for a, b in zip(starts, np.append(starts, len(keys))[1:], strict=True):
        yield int(keys[a]), slice(a, b)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end after its words, and where each text's tokens begin."""
    counts = words.counts
    hashes = np.full(len(words) + len(counts), END, np.uint64)
    hashes[np.arange(len(words)) + words.rows] = words.hashes()
    return hashes, np.concatenate([[0], np.cumsum(counts + 1)])


def _before(ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; the end before a text's first."""
    before = np.concatenate([[end], ids[:-1]])
    before[first[:-1]] = end
    return before


#: Counted keys on their way to the task that merges them.
BLOCK = "kind string, part long, size long, keys binary, thirds binary, counts binary, frequencies array<long>"
BLOCK_COLUMNS = [column.split()[0] for column in BLOCK.split(", ")]


def _packed(rows: np.ndarray) -> bytes:
    """Compressed by places of bytes, as most high bytes are 0."""
    return pa.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, dtype: str, width: int = 1) -> np.ndarray:
    row_bytes = width * np.dtype(dtype).itemsize
    flat = np.frombuffer(pa.decompress(packed, size * row_bytes, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(row_bytes, size).T).view(dtype).reshape(size, width)


def _blocks(kind: str, parts: np.ndarray, keys: np.ndarray, counts: np.ndarray, thirds: np.ndarray | None = None) -> Iterator[tuple]:
    """Sorted keys and their counts, as one block for each part."""
    order = np.argsort(parts, kind="stable")
    for part, at in _runs(parts[order]):
        chosen = order[at]
        steps = np.diff(keys[chosen], prepend=np.uint64(0))
        third = b"" if thirds is None else _packed(thirds[chosen])
        yield kind, part, len(chosen), _packed(steps), third, _packed(counts[chosen].astype(np.uint64)), None


def _all(blocks: pd.DataFrame, column: str, dtype: str, width: int = 1) -> list[np.ndarray]:
    return [_unpacked(x, n, dtype, width) for x, n in zip(blocks[column], blocks["size"], strict=True)]


def _keys(blocks: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.cumsum(x[:, 0], dtype=np.uint64) for x in _all(blocks, "keys", "u8")])


def _merged(blocks: pd.DataFrame, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of all blocks, sorted, and their summed counts."""
    keys, counts = _keys(blocks), np.concatenate(_all(blocks, "counts", "u8", width))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _summed_triples(contexts: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((thirds, contexts))
    contexts, thirds = contexts[order], thirds[order]
    starts = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (thirds[1:] != thirds[:-1])]))
    return contexts[starts], thirds[starts], np.add.reduceat(counts[order], starts)


def _count(texts: DataFrame, keys_of, handed_on) -> DataFrame:
    """Blocks that ``handed_on`` makes of ``keys_of`` the pieces of ``texts``, as many at once as memory allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, size = [], 0

        def ready() -> Iterator[pa.RecordBatch]:
            if counted:
                for block in handed_on(*map(np.concatenate, zip(*counted, strict=True))):
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(block, types, strict=True)], BLOCK_COLUMNS)

        types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        for batch in batches:
            for words in pieces(batch["text"], NOT_SPACE):
                counted.append(keys_of(words))
                size += len(counted[-1][0])
                if size >= TOKENS_AT_ONCE:
                    yield from ready()
                    counted, size = [], 0
        yield from ready()

    return texts.mapInArrow(run, BLOCK)


def discounts(ones: float, twos: float, threes: float, fours: float) -> tuple[float, float, float]:
    """What is taken off counts of one, two and more, from how many keys occur one to four times."""
    if not ones or not twos:
        return 0.5, 0.5, 0.5
    y = ones / (ones + 2 * twos)
    third = 3 - 4 * y * fours / threes if threes else 1.5
    return tuple(min(max(d, 0.01), k - 0.01) for k, d in ((1, 1 - 2 * y * twos / ones), (2, 2 - 3 * y * threes / twos), (3, third)))


def _off(counts: np.ndarray, taken: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *taken])[np.minimum(counts, 3).astype(np.int64)]


def _frequencies(kind: str, counts: np.ndarray) -> tuple:
    """How many keys have a count of one to four, of more than two, and any."""
    found = [*(int((counts == k).sum()) for k in range(1, 5)), int((counts > 2).sum()), len(counts)]
    return f"{kind} frequencies", 0, 0, b"", b"", b"", found


def _by_size(counts: np.ndarray) -> np.ndarray:
    """A row per count: itself, and whether it is one, two or more."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.uint64)


def _store_pairs(model: Model, part: int, pairs: np.ndarray, before: np.ndarray) -> list[tuple]:
    """Stores all pairs of a part and returns what they add to their words' counts."""
    store_table(model.folder, f"pair-{part}", pairs, before)
    firsts = pairs >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], firsts[1:] != firsts[:-1]]))
    seconds, n = np.unique(pairs & LOW, return_counts=True)
    counts = np.zeros((len(seconds) + len(starts), WIDTHS["word"]), np.uint64)
    counts[: len(seconds), 0] = n
    counts[len(seconds) :, 1:] = np.add.reduceat(_by_size(before), starts)
    ids = np.concatenate([seconds, firsts[starts]])
    return [_frequencies("pair", before), *_blocks("word", model.range_of(ids.astype(np.int64)), ids, counts)]


def train(texts: DataFrame, folder: str, tokens_per_range: int = TOKENS_PER_RANGE) -> Model | None:
    """A model of the column ``text``, stored in ``folder``; nothing for an empty table."""
    spark, path, documents = texts.sparkSession, _path(folder), texts.count()
    if not documents:
        return None
    word_ranges = 16 + documents // DOCUMENTS_PER_RANGE

    def counted_words(hashes: np.ndarray) -> Iterator[tuple]:
        hashes, counts = np.unique(hashes, return_counts=True)
        return _blocks("words", _word_range(hashes, word_ranges), hashes, counts)

    def store_words(key, blocks: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _merged(blocks)
        rows = np.zeros(len(hashes), WORD)
        rows["hash"], rows["n"] = hashes, counts[:, 0]
        _store(path, f"words-{key[0]}", rows)
        return pd.DataFrame({"part": [key[0]], "words": [len(rows)], "tokens": [int(counts.sum())]})

    words = _count(texts, lambda words: _tokens(words)[:1], counted_words)
    stored = words.groupBy("part").applyInPandas(store_words, "part long, words long, tokens long").collect()
    sizes = np.zeros(word_ranges, np.int64)
    for row in stored:
        sizes[row.part] = row.words
    if sizes.sum() >= 2**32:
        raise ValueError("the model numbers words by 32 bits; these texts have more different words")
    model = Model(path, np.concatenate([[0], np.cumsum(sizes)]), tokens_per_range, sum(row.tokens for row in stored), {}, 0, 0.0)

    def triples_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, first = _tokens(words)
        different, place = np.unique(hashes, return_inverse=True)
        ids = model.words(different)[0][place]
        end = ids[first[1] - 1]
        middle = _before(ids, first, end)
        return _joined(middle, _before(middle, first, end)), ids.astype(np.uint32)

    def counted_triples(contexts: np.ndarray, thirds: np.ndarray) -> Iterator[tuple]:
        contexts, thirds, counts = _summed_triples(contexts, thirds, np.ones(len(thirds), np.uint64))
        middle = (contexts >> np.uint64(32)).astype(np.int64)
        parts = model.parts(middle, model.counts_of(middle), _triple(contexts, thirds))
        return _blocks("triple", parts, contexts, counts, thirds)

    def store_triples(key, blocks: pd.DataFrame) -> pd.DataFrame:
        thirds, counts = (np.concatenate(_all(blocks, *x))[:, 0] for x in (("thirds", "u4"), ("counts", "u8")))
        contexts, thirds, counts = _summed_triples(_keys(blocks), thirds, counts)
        store_table(path, f"triple-{key[0]}", _triple(contexts, thirds), counts)
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        sums = np.add.reduceat(_by_size(counts), starts)
        pairs, before = np.unique((contexts & ~LOW) | thirds, return_counts=True)
        out = [_frequencies("triple", counts)]
        if key[0] < model.ranges:
            store_table(path, f"context-{key[0]}", contexts[starts], sums)
            out += _store_pairs(model, key[0], pairs, before)
        else:  # other parts hold triples of the same contexts and pairs
            for kind, keys, found in (("context", contexts[starts], sums), ("pair", pairs, before)):
                middle = (keys >> np.uint64(32)).astype(np.int64)
                out += _blocks(kind, model.parts(middle, model.counts_of(middle), keys & LOW), keys, found)
        return pd.DataFrame(out, columns=BLOCK_COLUMNS)

    def store_shared(key, blocks: pd.DataFrame) -> pd.DataFrame:
        kind, part = key
        keys, counts = _merged(blocks, WIDTHS[kind])
        if kind == "pair":
            return pd.DataFrame(_store_pairs(model, part, keys, counts[:, 0]), columns=BLOCK_COLUMNS)
        store_table(path, f"context-{part}", keys, counts)
        return pd.DataFrame(columns=BLOCK_COLUMNS)

    def store_word_counts(key, blocks: pd.DataFrame) -> pd.DataFrame:
        ids, counts = _merged(blocks, WIDTHS["word"])
        store_table(path, f"word-{key[0]}", ids, counts)
        return pd.DataFrame([_frequencies("word", counts[:, 0])], columns=BLOCK_COLUMNS)

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(BLOCK).parquet(f"{folder}/{name}")

    triples = _count(texts, triples_of, counted_triples)
    found = kept(triples.groupBy("part").applyInPandas(store_triples, BLOCK), "of-triples")
    shared = found.where(F.col("kind").isin("context", "pair")).groupBy("kind", "part")
    found = found.unionByName(kept(shared.applyInPandas(store_shared, BLOCK), "of-frequent-words"))
    of_words = found.where("kind = 'word'").groupBy("part").applyInPandas(store_word_counts, BLOCK)
    totals = found.where("frequencies is not null").unionByName(of_words).groupBy("kind")
    frequencies = {r[0].split()[0]: r[1:] for r in totals.agg(*(F.sum(F.get("frequencies", F.lit(k))) for k in range(6))).collect()}
    taken = {kind: discounts(*n[:4]) for kind, n in frequencies.items()}
    (once, twice, _, _, more, _), pairs = frequencies["word"], frequencies["pair"][5]
    left = float(np.dot(taken["word"], (once, twice, more))) / pairs
    return model._replace(discounts=taken, pairs=pairs, left=left)


def _interpolated(counts: np.ndarray, around: np.ndarray, taken: tuple[float, float, float], lower: np.ndarray) -> np.ndarray:
    """Probabilities from counts and their contexts' sums and numbers of ones, twos and more; ``lower`` has the rest."""
    total = np.maximum(around[:, 0], 1)
    left = np.where(around[:, 0] > 0, around[:, 1:] @ np.array(taken) / total, 1.0)
    return np.maximum(counts - _off(counts, taken), 0) / total + left * lower


def log_probabilities(model: Model, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every token: its count in the training texts, and log10 of its probability after the two before."""
    different, place = np.unique(np.append(hashes, END), return_inverse=True)
    ids, counts = model.words(different)
    known = np.flatnonzero(ids >= 0)
    of_word = np.zeros((len(ids), WIDTHS["word"]))
    of_word[known] = model.find("word", ids[known].astype(np.uint64), model.range_of(ids[known]))
    before = of_word[:, 0]
    one = np.maximum(before - _off(before, model.discounts["word"]), 0) / model.pairs + model.left / (int(model.first_ids[-1]) + 1)

    end, third = place[-1], place[:-1]
    second = _before(third, first, end)
    a, b, c, n = ids[_before(second, first, end)], ids[second], ids[third], counts[second]

    def found(kind: str, seen: np.ndarray, keys: np.ndarray, others: np.ndarray) -> np.ndarray:
        out, at = np.zeros((len(keys), WIDTHS[kind])), np.flatnonzero(seen)
        out[at] = model.find(kind, keys[at], model.parts(b[at], n[at], others[at]))
        return out

    contexts, triples = _joined(b, a), _triple(_joined(b, a), c)
    of_context = found("context", (a >= 0) & (b >= 0), contexts, a)
    of_pair = found("pair", (b >= 0) & (c >= 0), _joined(b, c), c)[:, 0]
    of_triple = found("triple", (of_context[:, 0] > 0) & (of_pair > 0), triples, triples)[:, 0]
    two = _interpolated(of_pair, of_word[second, 1:], model.discounts["pair"], one[third])
    return counts[third], np.log10(_interpolated(of_triple, of_context, model.discounts["triple"], two))


def scored(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", tokens_per_range: int = TOKENS_PER_RANGE
) -> DataFrame:
    """``<id_col>, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for every row of ``docs``.

    The model learns from rows where ``learn_from`` holds.  ``n_known`` counts tokens seen there, ``train_tokens``
    all tokens there.  ``score`` is the model's log10 probability of the text, ``base_score`` that of a
    model of single words with one added to every count, and ``perplexity`` is per token of ``score``.

    A null or empty text is one end.  Repeated rows get equal results and count as often as they stand.  Without
    rows to learn from, every token has probability 1.  An empty table gives an empty result.  Other
    columns are not read.
    """
    spark, text = docs.sparkSession, F.col(text_col).cast("string").alias("text")
    model = train(docs.where(learn_from).select(text), workspace(spark, "language-model"), tokens_per_range)
    read = docs.select(F.col(id_col).alias("id"), text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in pieces(batch["text"], NOT_SPACE):
                hashes, first = _tokens(words)
                owner, n = np.repeat(np.arange(len(first) - 1), np.diff(first)), len(first) - 1
                counts, logs, base = np.zeros(len(hashes)), np.zeros(len(hashes)), np.zeros(len(hashes))
                if model:
                    counts, logs = log_probabilities(model, hashes, first)
                    base = np.log10((counts + 1) / (model.tokens + 1.0 * (int(model.first_ids[-1]) + 1)))
                columns = [np.diff(first), np.bincount(owner, counts > 0, n).astype(np.int64), np.bincount(owner, base, n), np.bincount(owner, logs, n)]
                ids = batch["id"].slice(words.first_row, n)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = read.schema["id"].dataType.simpleString()
    found = read.mapInArrow(run, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return found.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens if model else 0).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = scored(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
