"""Whitening of embeddings: uncorrelated components of variance 1, from exact integer arithmetic.

Method: every eigenvalue is a root of the exact characteristic polynomial of the scatter matrix.

1. Entries become whole numbers, so the scatter matrix of all vectors is summed without rounding.
2. Spark tasks reduce it to Hessenberg form modulo one prime each and read off the polynomial there;
   Chinese remaindering joins the residues to the polynomial's integer coefficients.
3. Its roots are real, so Descartes' rule counts those above any number exactly.  Counting isolates
   the largest roots, bisection narrows them to ``FRACTION_BITS`` binary places.
4. Inverse iteration in wide fixed-point numbers finds the null space of scatter minus root.

Only sums of a size set by the vectors' dimension leave the tasks, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import accumulate
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are counted in steps of 1 / UNITS.
UNITS = 1024
FRACTION_BITS = 128
#: Digits in which whole numbers are multiplied as doubles, and rows at once: sums stay exact.
DIGIT_BITS, ROWS = 20, 8192
_LARGEST = 2.0**62
_LOW = 2**40


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``directions`` are unit eigenvectors in columns, largest eigenvalue first."""

    n: int
    sums: list[int]
    directions: np.ndarray = field(repr=False)
    variances: np.ndarray
    explained: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.sums)


def _whole_vectors(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and whole entries of a batch's vectors that have ``dimension`` finite entries."""
    vectors = batch["vector"]
    right = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimension)
    entries = vectors.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    finite = np.isfinite(entries).all(axis=1)
    with np.errstate(over="ignore"):
        return right[finite], np.clip(np.floor(UNITS * entries[finite]), -_LARGEST, _LARGEST).astype(np.int64)


def _products(whole: np.ndarray) -> np.ndarray:
    """``whole.T @ whole`` in exact Python integers."""
    digits, rest, half = [], whole, 1 << (DIGIT_BITS - 1)
    while rest.any():
        digit = ((rest + half) & (2 * half - 1)) - half
        digits.append(digit.astype(float))
        rest = (rest - digit) >> DIGIT_BITS
    total = np.zeros((whole.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def _sums(dimension: int):
    """Sums of a partition's vectors extended by a 1, multiplied entry by entry: count, sums and products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1,) * 2, object)
        for batch in batches:
            _, whole = _whole_vectors(batch, dimension)
            whole = np.hstack([np.ones((len(whole), 1), np.int64), whole])
            for at in range(0, len(whole), ROWS):
                total += _products(whole[at : at + ROWS])
        i, j = np.triu_indices(dimension + 1)
        high, low = zip(*(divmod(int(v), _LOW) for v in total[i, j]), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(map(Decimal, high), pa.decimal128(38, 0)), pa.array(low)], ["i", "j", "high", "low"])

    return run


def scatter(vectors: DataFrame, dimension: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums by dimension, and n times their scatter matrix, all exact."""
    parts = vectors.mapInArrow(_sums(dimension), "i long, j long, high decimal(38,0), low long")
    total = np.zeros((dimension + 1,) * 2, object)
    for r in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        total[r.i, r.j] = total[r.j, r.i] = int(r.high) * _LOW + r.low
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, [int(s) for s in sums], n * total[1:, 1:] - np.outer(sums, sums)


def _primes(least_product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``least_product``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= least_product:
        # Enough bases for numbers of this size (Miller and Rabin).
        odd, twos = (n - 1) >> ((n - 1) & (1 - n)).bit_length() - 1, ((n - 1) & (1 - n)).bit_length() - 1
        if all((x := pow(a, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for a in (2, 3, 5, 7)):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of det(x - matrix), constant first, by Hessenberg reduction."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        other = m + below[0]
        h[[m, other]] = h[[other, m]]
        h[:, [m, other]] = h[:, [other, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(d):
        chain = np.ones(k + 1, np.int64)  # products of the entries below the diagonal, from row i to row k
        for i in range(k - 1, -1, -1):
            chain[i] = chain[i + 1] * h[i + 1, i] % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - ((h[: k + 1, k] * chain % p)[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), constant first, for a positive semidefinite integer matrix."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Of all such matrices with this trace, a multiple of the identity has the largest coefficients.
    primes = _primes(2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = [primes[i] for i in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(mine, pa.int64()), pa.array([polynomial_modulo(matrix, p).tolist() for p in mine], pa.list_(pa.int64()))], ["prime", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "prime long, residues array<long>").collect()
    product, total = 1, [0] * (d + 1)
    for p in primes:
        product *= p
    for r in rows:
        rest = product // r.prime
        unit = rest * pow(rest, -1, r.prime)
        total = [t + c * unit for t, c in zip(total, r.residues, strict=True)]
    return [c - product if 2 * c > product else c for c in (t % product for t in total)]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots are above ``at`` > 0: with real roots only, as many as signs change around it."""
    shifted = [c * at**k for k, c in enumerate(coefficients)][::-1]
    for end in range(len(shifted), 1, -1):  # x becomes x + 1, which stands for (x + 1) * at
        shifted[:end] = accumulate(shifted[:end])
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots with their multiplicities, in units of 2**-FRACTION_BITS, rounded up.

    ``coefficients`` (constant first) belong to a polynomial with real roots only; roots closer than
    a unit count as one.  They are given until their multiplicities reach ``count``.
    """
    d = len(coefficients) - 1
    fine = [c << (FRACTION_BITS * (d - k)) for k, c in enumerate(coefficients)]
    top = 1 + max(-fine[d - 1], 0)  # the sum of all roots
    found, open_ranges = [], [(0, top, _roots_above(fine, 1) if d else 0, 0)]
    while open_ranges and sum(m for _, m in found) < count:
        low, high, over_low, over_high = open_ranges.pop()
        if over_low == over_high:
            continue
        if high - low == 1:
            found.append((high, over_low - over_high))
            continue
        middle = (low + high) // 2
        if over_low - over_high == 1:  # isolated: a sign tells the side
            while high - low > 1:
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                low, high = (middle, high) if (value > 0) == (over_high % 2 == 1) and value else (low, middle)
                middle = (low + high) // 2
            found.append((high, 1))
            continue
        over = _roots_above(fine, middle)
        open_ranges += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def null_space(matrix: np.ndarray, root: int, multiplicity: int) -> np.ndarray:
    """Unit vectors, in columns, that ``matrix`` multiplies by ``root`` (in units of 2**-FRACTION_BITS)."""
    d, bits = len(matrix), 4 * FRACTION_BITS
    scale = int(np.trace(matrix)) << FRACTION_BITS
    left = (((matrix << FRACTION_BITS) - np.diag([root] * d)) << bits) // scale
    start = np.random.default_rng(5).integers(-(2**30), 2**30, (d, multiplicity)).astype(object) << (bits - 30)
    order = np.arange(d)
    for k in range(d):  # factors stay below the diagonal
        pivot = k + int(np.argmax(np.abs(left[k:, k])))
        left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
        left[k, k] = left[k, k] or 1
        left[k + 1 :, k] = (left[k + 1 :, k] << bits) // left[k, k]
        left[k + 1 :, k + 1 :] -= np.outer(left[k + 1 :, k], left[k, k + 1 :]) >> bits
    for _ in range(3):
        start = start[order]
        for k in range(d):
            start[k + 1 :] -= np.outer(left[k + 1 :, k], start[k]) >> bits
        for k in range(d - 1, -1, -1):
            start[k] = (start[k] << bits) // left[k, k]
            start[:k] -= np.outer(left[:k, k], start[k]) >> bits
        for j in range(multiplicity):  # orthogonal to those before, of length 1
            for i in range(j):
                start[:, j] -= start[:, i] * (int(start[:, i] @ start[:, j]) >> bits) >> bits
            start[:, j] = (start[:, j] << bits) // max(isqrt(int(start[:, j] @ start[:, j])), 1)
    directions = (start >> (bits - 100)).astype(float) / 2.0**100
    return directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(multiplicity)])


def _vectors(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return frame.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def fit_whitening(frame: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """The whitening of all vectors in ``frame``, with up to ``components`` components.

    A component of variance 0 cannot be whitened and is left out; without any other one there is no
    whitening, and the result is None, as for an empty table.  A vector counts if all its entries are
    finite numbers and it has as many as most vectors (of equally common lengths, the longer).
    Repeated vectors each count.
    """
    lengths = frame.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("d")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    if usual is None:
        return None
    n, sums, matrix = scatter(frame.select(F.col(vector_col).cast("array<double>").alias("vector")), usual.d)
    trace = int(np.trace(matrix))
    if not trace:
        return None
    roots = largest_roots(characteristic_polynomial(frame.sparkSession, matrix), components)
    directions = np.hstack([null_space(matrix, root, m) for root, m in roots])[:, :components]
    values = [root for root, m in roots for _ in range(m)][:components]
    return Whitening(
        n, sums, directions,
        np.array([v / (n * n << FRACTION_BITS) for v in values]),
        np.array([v / (trace << FRACTION_BITS) for v in values]),
    )


def _deviations(whole: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """For each row the sum of ``(n * entry - sum) ** 2``, exact."""
    reach = n * int(np.abs(whole).max(initial=0)) + max(map(abs, sums))
    if reach * reach * len(sums) >= 2**63:
        whole = whole.astype(object)
    return ((n * whole - np.array(sums, whole.dtype)) ** 2).sum(axis=1).tolist()


def whitened(frame: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``<id_col>, deviation, whitened`` for every vector that counts (see ``fit_whitening``).

    ``whitened`` holds the vector's components, each with mean 0 and variance 1 over the fitted vectors;
    ``deviation`` is n squared times its squared distance from their mean, in whole units.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / model.n for s in model.sums])
        for batch in batches:
            places, whole = _whole_vectors(batch, model.dimension)
            points = (whole - mean) @ model.directions / np.sqrt(model.variances)
            offsets = pa.array(np.arange(len(points) + 1, dtype=np.int32) * points.shape[1])
            deviations = pa.array(map(Decimal, _deviations(whole, model.n, model.sums)), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(places)), deviations, pa.ListArray.from_arrays(offsets, points.ravel())], ["id", "deviation", "whitened"])

    rows = _vectors(frame, id_col, vector_col)
    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    return out.withColumnRenamed("id", id_col)


def identity_error(points: DataFrame, components: int, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1,) * 2)
        for batch in batches:
            rows = batch[column].flatten().to_numpy().reshape(-1, components)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "s"])

    total = np.zeros((components + 1,) * 2)
    for r in points.select(column).mapInArrow(run, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        total[r.i, r.j] = r.s
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(components)).max())


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components, in rows, with the whitening's own figures."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    points = whitened(vectors, model)
    error = identity_error(points, len(model.variances))
    return points.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
