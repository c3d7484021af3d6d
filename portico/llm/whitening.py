"""Whitening of embeddings along their principal components, found exactly.

Every entry c of a vector becomes the whole number floor(1024 * c) + 100000, so the scatter
matrix of all vectors is a matrix of whole numbers, summed without rounding however many rows
there are. Its characteristic polynomial is found exactly, too: modulo many primes the matrix is
brought to Hessenberg form and the polynomial read off, and the remainders are put together.
All roots of that polynomial are real, so the sign changes of its coefficients, after a shift by
t, count the roots above t; halving finds each of the largest roots to far more digits than a
double has, and how often it occurs. The components are the null spaces of the matrix less its
roots, by inverse iteration in long decimals.

Spark sums the scatter matrix, shares out the primes, and projects the rows. The driver holds
matrices whose size depends on the length of the vectors only.

Vectors that are null or have null or non-finite entries take no part. Shorter vectors count as
ending in zeros. Repeated rows count as often as they occur. Directions without any variance have
no component, so a table of equal vectors, like an empty one, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.vectors import exact_product, is_complete, scaled_integers

SCALE = 1024
#: Added to every scaled entry; centring takes it out again, so sums are made without it.
OFFSET = 100_000
COMPONENTS = 8
#: Binary digits of a root after the point, and decimal digits of a component's arithmetic.
ROOT_BITS, DIGITS = 160, 120


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, per-dimension sums and summed products of the scaled `embedding`, without OFFSET."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            own = scaled_integers(batch["embedding"], SCALE)
            own = np.hstack([np.ones((len(own), 1), np.int64), own])
            if own.shape[1] > len(total):
                total = np.pad(total, (0, own.shape[1] - len(total)))
            for k in range(0, len(own), 1024):
                part = own[k : k + 1024]
                total[: own.shape[1], : own.shape[1]] += exact_product(part.T, part)
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38))
        yield pa.record_batch({"i": i, "j": j, "value": values})

    parts = vectors.select("embedding").mapInArrow(add_up, "i long, j long, value decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max((r.j for r in sums), default=0) + 1
    total = np.zeros((size, size), object)
    for r in sums:
        total[r.i, r.j] = total[r.j, r.i] = int(r.value)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def _is_prime(n: int) -> bool:
    """For odd n below 2**32, by strong pseudoprime tests."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    powers = ([pow(base, (n - 1 >> twos) << k, n) for k in range(twos)] for base in (2, 3, 5, 7))
    return all(found[0] == 1 or n - 1 in found for found in powers)


def primes_beyond(bits: float) -> list[int]:
    """Primes below 2**31, largest first, whose product has more than so many bits."""
    found, n = [], 2**31 - 1
    while bits >= 0:
        if _is_prime(n):
            found.append(n)
            bits -= log2(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if pivot := below[0]:
            h[[k, k + pivot]] = h[[k + pivot, k]]
            h[:, [k, k + pivot]] = h[:, [k + pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(1)) % prime
    # The polynomials of the leading blocks, each from those before it.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for m in range(size):
        weights, product = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = product * int(h[i, m]) % prime
            product = product * int(h[i, i - 1]) % prime
        leading[m + 1, 1:] = leading[m, :-1]
        leading[m + 1] = (leading[m + 1] - (weights[:, None] * leading[: m + 1] % prime).sum(0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), constant first, of a scatter matrix of whole numbers."""
    # The roots are positive and add up to the trace, so this bounds every coefficient.
    bound = len(matrix) * log2(1 + int(np.trace(matrix)) // len(matrix) + 1) + 2
    primes = primes_beyond(bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["prime"].to_pylist()]
            yield pa.record_batch({"prime": batch["prime"], "rest": pa.array(found, pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    shared = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    product, found = 1, np.zeros(len(matrix) + 1, object)
    for r in shared.mapInArrow(reduce, "prime long, rest array<long>").collect():
        step = (np.array(r.rest, object) - found) * pow(product, -1, r.prime) % r.prime
        found += product * step
        product *= r.prime
    return [int(c) if 2 * c < product else int(c - product) for c in found]


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots, times 2**ROOT_BITS and rounded up, each with how often it occurs.

    All roots must be real and none negative. At least `count` are found, repeats included, if there are as many.
    """
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]

    def above(t: int) -> int:
        """Roots greater than t: the sign changes of the polynomial in x + t."""
        shifted = scaled.copy()
        for i in range(size):
            for k in range(size - 1, i - 1, -1):
                shifted[k] += t * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(t: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * t + c
        return (value > 0) - (value < 0)

    found: list[tuple[int, int]] = []
    top = -scaled[-2] + 1
    open_ = [(0, top, above(0), 0)]  # roots in (low, high], and those above each end; the highest last
    while open_ and sum(n for _, n in found) < count:
        low, high, above_low, above_high = open_.pop()
        inside = above_low - above_high
        while inside == 1 and high - low > 1:
            # One simple root: the sign between the ends tells on which side it lies.
            middle = low + high >> 1
            if sign(middle) == (-1) ** above_low:
                low = middle
            else:
                high = middle
        if high - low <= 1 and inside:
            found.append((high, inside))
        elif inside:
            middle = low + high >> 1
            between = above(middle)
            open_ += [(low, middle, above_low, between), (middle, high, between, above_high)]
    return found


def null_space(matrix: np.ndarray, root: Decimal, size: int) -> np.ndarray:
    """`size` orthonormal vectors v, as columns, with matrix @ v = root * v, in decimals."""
    n = len(matrix)
    tiny = Decimal(10) ** -(DIGITS - 20)
    lu = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    lu[np.arange(n), np.arange(n)] -= root
    order, scale = np.arange(n), max(abs(lu).max(), Decimal(1))
    for k in range(n):
        pivot = k + int(np.argmax(abs(lu[k:, k])))
        lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
        if not abs(lu[k, k]) > scale * tiny:
            lu[k, k] = scale * tiny
        lu[k + 1 :, k] /= lu[k, k]
        lu[k + 1 :, k + 1 :] -= np.multiply.outer(lu[k + 1 :, k], lu[k, k + 1 :])
    start = np.random.default_rng(7).integers(-1000, 1000, (n, size))
    found = np.array([[Decimal(int(v)) for v in row] for row in start], object).reshape(n, size)
    for _ in range(3):
        found = found[order]
        for k in range(n):
            found[k] -= lu[k, :k] @ found[:k] if k else 0
        for k in range(n - 1, -1, -1):
            found[k] = (found[k] - (lu[k, k + 1 :] @ found[k + 1 :] if k + 1 < n else 0)) / lu[k, k]
        for c in range(size):
            for earlier in range(c):
                found[:, c] -= (found[:, earlier] @ found[:, c]) * found[:, earlier]
            found[:, c] /= (found[:, c] @ found[:, c]).sqrt()
    return found


@dataclass
class Whitening:
    """What `fit` learns: n rows with sums `total`; component k is column k of `axes`."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    #: Variance along each component, and its share of all variance.
    variances: np.ndarray
    explained: np.ndarray

    def project(self, scaled: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Whitened rows of scaled vectors, and the squared size of n times each row's deviation."""
        scaled = np.pad(scaled, ((0, 0), (0, len(self.total) - scaled.shape[1])))
        wide = self.n * (float(np.abs(scaled).max(initial=0)) + float(np.abs(self.total).max(initial=0)) / self.n)
        kind = np.int64 if wide**2 * len(self.total) < 2**62 else object
        deviation = self.n * scaled.astype(kind) - self.total.astype(kind)
        squares = (deviation**2).sum(1)
        whitened = deviation.astype(float) / self.n @ (self.axes / np.sqrt(self.variances))
        return whitened, pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The first principal components of `embedding`; none without any variance."""
    n, total, products = scatter(vectors)
    matrix = n * products - np.multiply.outer(total, total)
    trace = int(np.trace(matrix)) if matrix.size else 0
    if not trace:
        return None
    axes, variances, shares = [], [], []
    with localcontext(prec=DIGITS):
        for scaled, times in largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components):
            root = Decimal(scaled) / (1 << ROOT_BITS)
            for axis in null_space(matrix, root, times).T[: components - len(axes)]:
                axes.append(axis.astype(float) * (1 if axis[np.argmax(abs(axis))] > 0 else -1))
                variances.append(float(root / n / n))
                shares.append(float(root / trace))
    return Whitening(n, total, np.array(axes).T, np.array(variances), np.array(shares))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id, deviation, whitened (one value a component), n, explained and identity_error of complete vectors.

    deviation is the sum, over dimensions, of the squares of n times the entry less the dimension's
    sum. identity_error is the largest entry, without sign, of the whitened values' covariance less
    the identity matrix: one value for all rows.
    """
    vectors = embeddings.where(is_complete("embedding")).select("vec_id", "embedding")
    model = fit(vectors, components)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, deviation = model.project(scaled_integers(batch["embedding"], SCALE))
            rows = pa.array(list(whitened), pa.list_(pa.float64()))
            yield pa.record_batch({"vec_id": batch["vec_id"].cast(pa.int64()), "deviation": deviation, "whitened": rows})

    if model is None:
        found, error, shares = vectors.sparkSession.createDataFrame([], schema), 0.0, []
    else:
        # Stored: the covariance is that of the very values returned.
        found, size = vectors.mapInArrow(project, schema).checkpoint(), len(model.variances)
        pairs = [(i, j) for i in range(size) for j in range(i + 1)]
        covariance = found.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
        shares = model.explained.tolist()
    return found.select(
        "*",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.lit(shares).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """One row for each complete vector and component. A deviation too large for a long is null."""
    rows = whiten(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "own")
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", both).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error"
    )
