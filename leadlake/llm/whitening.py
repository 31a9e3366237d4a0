"""Whitening of integer vectors from the exact characteristic polynomial of their scatter.

Spark adds up the integer scatter matrix M = n * sum(x x') - sum(x) sum(x)', which is n^2 times
the covariance, without rounding. Its characteristic polynomial is computed modulo many
primes, each by reduction to Hessenberg form in a task of its own, and put together by the
Chinese remainder theorem. All roots are real, so the sign changes of the shifted polynomial
count the roots above any point, and bisection isolates the largest ones to high precision.
Inverse iteration on the nearly singular M - root then gives each component.

The driver and every task hold a few matrices of the vectors' length, whatever the number of
vectors. Time grows with about the fourth power of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

DIGIT_BITS = 60
ROOT_BITS = 80
SOLVE_BITS = 256


# Scatter ------------------------------------------------------------------------------------

def _exact_gram(rows: np.ndarray) -> np.ndarray:
    """``rows' @ rows`` in whole numbers: products of 16-bit pieces, which doubles hold exactly."""
    size, sign, pieces = np.abs(rows).astype(np.uint64), np.sign(rows), []
    while size.any():
        pieces.append((size & np.uint64(0xFFFF)).astype(float) * sign)
        size >>= np.uint64(16)
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for i, a in enumerate(pieces):
        for j, b in enumerate(pieces):
            total += (a.T @ b).astype(np.int64).astype(object) << (16 * (i + j))
    return total


def integer_moments(vectors: DataFrame) -> np.ndarray | None:
    """The exact sums of products of (1, x) with itself over ``vector``, a column of BIGINT arrays.

    The first row holds the number of vectors and their sum. None without vectors.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy())
                total = total + _exact_gram(np.column_stack([np.ones(len(x), np.int64), x]))
        if isinstance(total, np.ndarray):
            row, column = np.triu_indices(len(total))
            left, digit = total[row, column], 0
            sign = np.where(left < 0, -1, 1).astype(object)
            left = np.abs(left)
            while left.any():
                part = (left & ((1 << DIGIT_BITS) - 1)) * sign
                yield pd.DataFrame({"row": row, "column": column, "digit": digit, "part": part.astype(np.int64)})
                left, digit = left >> DIGIT_BITS, digit + 1

    sums = (vectors.select("vector").mapInPandas(partial, "row int, column int, digit int, part bigint")
            .groupBy("row", "column", "digit").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect())
    if not sums:
        return None
    size = 1 + max(s["column"] for s in sums)
    moments = np.zeros((size, size), dtype=object)
    for s in sums:
        moments[s["row"], s["column"]] += int(s["part"]) << (DIGIT_BITS * s["digit"])
    return np.triu(moments) + np.triu(moments, 1).T


# Characteristic polynomial ------------------------------------------------------------------

def _is_prime(number: int) -> bool:
    """Miller-Rabin; these four bases leave no doubt below 3 * 10^9."""
    odd = number - 1
    twos = (odd & -odd).bit_length() - 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd >> twos, number)
        if power not in (1, number - 1) and all(pow(power, 1 << i, number) != number - 1 for i in range(1, twos)):
            return False
    return True


def large_primes(bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than ``bits`` bits."""
    primes, number = [], 1 << 31
    while len(primes) * 30.9 <= bits:
        number -= 1
        if number % 2 and _is_prime(number):
            primes.append(number)
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The coefficients of det(x - matrix) modulo a prime below 2^31, constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        other = k + below[0]
        h[[k, other]] = h[[other, k]]
        h[:, [k, other]] = h[:, [other, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(size):
        weights, product = [int(h[k, k])], 1
        for i in range(k, 0, -1):
            product = product * int(h[i, i - 1]) % prime
            weights.append(product * int(h[i - 1, k]) % prime)
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] -= (leading[k::-1] * np.array(weights)[:, None] % prime).sum(axis=0)
        leading[k + 1] %= prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - matrix), constant first, for a positive semidefinite
    matrix of whole numbers. Each prime is a row of a Spark job."""
    trace = int(np.trace(matrix))
    # The k-th coefficient is the k-th elementary symmetric function of the roots, at most trace^k / k!.
    bits = max(k * math.log2(max(trace, 1)) - math.lgamma(k + 1) / math.log(2) for k in range(len(matrix) + 1))
    primes = large_primes(int(bits) + 8)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(matrix, prime) for prime in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "rests": found})

    rows = (spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(min(len(primes), 32))
            .mapInPandas(reduce, "prime bigint, rests array<bigint>").collect())
    whole = math.prod(primes)
    total = [0] * (len(matrix) + 1)
    for prime, rests in rows:
        others = whole // prime
        factor = others * pow(others, -1, prime)
        total = [t + r * factor for t, r in zip(total, rests)]
    return [t - whole if t > whole // 2 else t for t in (t % whole for t in total)]


# Roots and components -------------------------------------------------------------------------

def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """The largest positive roots, repeated by multiplicity, of a polynomial with real roots only,
    none negative. A root is ``(m, s)`` for m / 2^s, right to about ``ROOT_BITS`` binary digits."""
    degree = len(polynomial) - 1
    positive = degree - next(k for k, c in enumerate(polynomial) if c)

    @lru_cache(maxsize=None)
    def above(m: int, s: int) -> int:
        # x = (z + 1) m / 2^s; by Descartes' rule, exact for real roots, sign changes count those with z > 0.
        c = np.array([a * m ** k << (s * (degree - k)) for k, a in enumerate(polynomial)][::-1], dtype=object)
        for end in range(len(c), 1, -1):
            c[:end] = np.add.accumulate(c[:end])
        signs = [a > 0 for a in c if a]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    roots = []
    top = -polynomial[-2] if degree else 0  # the sum of all roots
    for number in range(1, min(most, positive) + 1):
        s, low, high = 0, 0, top + 1
        while (high - low) << ROOT_BITS > high:
            if high - low < 2:
                s, low, high = s + 1, 2 * low, 2 * high
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle, s) >= number else (low, middle)
        roots.append((low + high, s + 1))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination in whole numbers that stand for fixed-point ones; a zero pivot counts as the smallest number."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        other = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, other]] = rows[[other, k]]
        rows[k, k] = rows[k, k] or 1
        rows[k + 1:, k:] -= rows[k + 1:, k:k + 1] * rows[k, k:] // rows[k, k]
    found = np.zeros((size, right.shape[1]), dtype=object)
    for k in range(size - 1, -1, -1):
        rest = (rows[k, size:] << SOLVE_BITS) - (rows[k, k + 1:size] @ found[k + 1:] if k + 1 < size else 0)
        found[k] = rest // rows[k, k]
    return found


def null_vectors(matrix: np.ndarray, root: tuple[int, int], number: int) -> np.ndarray:
    """``number`` orthogonal unit vectors, as columns, that ``matrix`` nearly multiplies by ``root``."""
    m, s = root
    shifted = (matrix << SOLVE_BITS) - (np.eye(len(matrix), dtype=np.int64).astype(object) * m << SOLVE_BITS >> s)
    vectors = np.random.default_rng(0).integers(-1 << 40, 1 << 40, (len(matrix), number)).astype(object) << (SOLVE_BITS - 40)
    for _ in range(3):
        vectors = _solve(shifted, vectors)
        vectors = (vectors << SOLVE_BITS) // np.abs(vectors).max(axis=0)
    return np.linalg.qr((vectors >> (SOLVE_BITS - 62)).astype(float) / 2.0 ** 62)[0]


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with sum ``sums``; components as columns, by falling ``variances``."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, most_components: int = 32) -> Whitening | None:
    """Fit on the whole column ``vector`` (BIGINT arrays of one length, none null); None if it is empty.

    Directions without any variance have no component, so there may be fewer than asked for.
    """
    moments = integer_moments(vectors)
    if moments is None:
        return None
    n, sums = int(moments[0, 0]), moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, sums.tolist(), np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    spark = vectors.sparkSession
    roots = largest_roots(characteristic_polynomial(spark, scatter), most_components)
    groups = [(root, len(list(same))) for root, same in groupby(roots)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place in batch["id"].tolist():
                for vector in null_vectors(scatter, *groups[place]).T:
                    yield pd.DataFrame({"place": [place], "vector": [vector]})

    found = (spark.range(len(groups), numPartitions=len(groups))
             .mapInPandas(find, "place bigint, vector array<double>").collect())
    components = np.array([row["vector"] for row in sorted(found, key=lambda row: row["place"])]).T
    return Whitening(n, sums.tolist(), components, np.array([m / (n * n << s) for m, s in roots]),
                     np.array([m / (trace << s) for m, s in roots]))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` for every row of ``id, vector``.

    ``whitened`` holds the centred vector's projection on each component over the component's
    standard deviation. ``deviation`` is the sum over dimensions of (n * x - sum)^2, exactly;
    null if it doesn't fit a BIGINT.
    """
    centre = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums])
    scaled = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["vector"].to_numpy()) - centre
            largest = model.n * (int(np.abs(x).max()) + 1)
            exact = x if largest ** 2 * x.shape[1] < 1 << 63 else x.astype(object)
            deviation = ((exact * model.n - rest) ** 2).sum(axis=1)
            yield pd.DataFrame({
                "id": batch["id"], "deviation": [int(v) if v < 1 << 63 else None for v in deviation],
                "whitened": list((x - rest / model.n) @ scaled)}).astype({"deviation": "Int64"})

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInPandas(project, f"id {id_type}, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, size: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity matrix."""
    def products(centre: np.ndarray):
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n, total, product = 0, np.zeros(size), np.zeros((size, size))
            for batch in batches:
                if len(batch):
                    values = np.stack(batch["whitened"].to_numpy()) - centre
                    n, total, product = n + len(values), total + values.sum(axis=0), product + values.T @ values
            sums = np.column_stack([total, product])
            row, column = np.indices(sums.shape).reshape(2, -1)
            yield pd.DataFrame({"row": row, "column": column, "n": n, "total": sums.ravel()})

        rows = (whitened.select("whitened").mapInPandas(partial, "row int, column int, n bigint, total double")
                .groupBy("row", "column").agg((F.sum("total") / F.sum("n")).alias("mean")).collect())
        means = np.zeros((size, size + 1))
        for row in rows:
            means[row["row"], row["column"]] = row["mean"]
        return means[:, 0], means[:, 1:]

    centre, _ = products(np.zeros(size))
    _, covariance = products(centre)
    return float(np.abs(covariance - np.eye(size)).max(initial=0))
