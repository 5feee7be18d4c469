"""Whitened embeddings: uncorrelated components of unit variance.

Spark adds up sums and the covariance of all vectors; what reaches the driver is
one row per dimension and one per pair of dimensions, however many vectors there
are. The driver takes the leading eigenvectors of that matrix by contour
integration (FEAST): solves of complex shifted systems around an interval of the
real line filter a random subspace down to the eigenvectors of that interval, and
a Rayleigh-Ritz step separates them. The inertia of shifted matrices tells how many
eigenvalues an interval holds, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.sources.tables import table

#: Entries are counted in steps of 1/64 from an origin of one million.
STEPS, ORIGIN = 64, 1_000_000
#: Steps from which on a vector counts as not finite: beyond, doubles no longer hold every integer.
FAR = 2.0**52
#: Variances below this share of the total are rounding errors.
NO_VARIANCE = 1e-11


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of symmetric ``matrix`` exceed ``shift``.

    By Sylvester's law these are the positive pivots of the shifted matrix, which
    is eliminated by the largest pivots of one or two rows.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        i, j = np.unravel_index(np.argmax(np.abs(a)), a.shape)
        k = int(np.argmax(np.abs(np.diag(a))))
        pair = i != j and abs(a[k, k]) < 0.64 * abs(a[i, j])
        rows = [i, j] if pair else [k]
        pivot, rest = a[np.ix_(rows, rows)], np.delete(np.arange(len(a)), rows)
        if not pivot.any():
            break
        above += 1 if pair else int(pivot[0, 0] > 0)
        side = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, nodes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``matrix`` between ``low`` and ``high``, and their unit vectors.

    Neither bound may be an eigenvalue. The subspace grows until it settles on exactly
    ``count``, at the latest when it is the whole space; ArithmeticError if it does not.
    """
    n = len(matrix)
    width = min(n, count + max(4, count // 2))
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(nodes)
    turns = np.exp(1j * np.pi / 2 * (1 - places))
    shifted = (centre + radius * turns)[:, None, None] * np.eye(n) - matrix
    while True:
        basis, settled = np.random.default_rng(0).standard_normal((n, width)), 0
        for _ in range(20):
            solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (nodes, *basis.shape)))
            filtered = np.tensordot(weights * radius * turns / 2, solved, 1).real
            values, basis = _separated(matrix, filtered)
            error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            found = (values > low) & (values < high) & (error < 1e-13 * n * np.abs(matrix).max())
            settled += found.sum() == count
            if settled == 2:  # The second time only sharpens the vectors.
                return values[found], basis[:, found]
        if width == n:
            raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues between {low} and {high}")
        width = min(n, 2 * width)


def _separated(matrix: np.ndarray, spanning: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: the eigenpairs of ``matrix`` within the space that the columns span."""
    space = np.linalg.qr(spanning)[0]
    values, within = np.linalg.eigh(space.T @ matrix @ space)
    return values, space @ within


def leading_eigenpairs(matrix: np.ndarray, components: int, at_once: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``components`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    The line is halved until an interval holds no more than ``at_once`` eigenvalues,
    or values so close that they count as equal. Eigenvalues without variance are left out.
    """
    total = float(np.trace(matrix))
    parts, wanted = [], components
    if total > 0:
        low, high = total * NO_VARIANCE, float(np.abs(matrix).sum(1).max()) * 1.01
        waiting = [(low, high, eigenvalues_above(matrix, low), 0)]
        while waiting and wanted > 0:
            low, high, above_low, above_high = waiting.pop()
            count = above_low - above_high
            if count > at_once and high - low > 1e-8 * high:
                # A cut must keep clear of eigenvalues; some place near the middle does.
                for share in (0.5, 0.47, 0.54, 0.43, 0.58, 0.39, 0.62):
                    cut, clear = low + share * (high - low), 1e-4 * (high - low)
                    above = eigenvalues_above(matrix, cut)
                    if eigenvalues_above(matrix, cut - clear) == above == eigenvalues_above(matrix, cut + clear):
                        break
                waiting += [(low, cut, above_low, above), (cut, high, above, above_high)]
            elif count:
                parts.append(eigenpairs_between(matrix, low, high, count)[1])
                wanted -= count
    if not parts:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = _separated(matrix, np.hstack(parts))
    return values[::-1][:components], vectors[:, ::-1][:, :components]


def _counted(vector: str) -> Column:
    """A vector's entries as integers; null if it is null or holds null or non-finite entries."""
    steps = F.lit(float(STEPS))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < FAR, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + ORIGIN))


def _rows_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(vectors: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor ``n``) of an array column, centred by ``centre`` before multiplying.

    What ``centre`` differs from the mean is taken off afterwards; choose it close.
    """
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            rows = _rows_of(batch.column(0), size) - centre
            total[:size] += rows.T @ rows
            total[size] += rows.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = vectors.select(column).mapInArrow(products, "part array<double>")
    summed = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) * size)
    for place, value in summed.collect():
        total[place] = value
    total = total.reshape(size + 1, size) / n
    return total[:size] - np.outer(total[size], total[size])


def whitened(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component: (key, component, n, deviation, whitened, explained, identity_error).

    Entries c become integers floor(64 c) + 1000000. ``deviation`` is the squared distance from
    the sum of all ``n`` vectors, scaled by n; null where no long holds it.
    ``whitened`` is the centred vector along the component, in standard deviations;
    ``explained`` the component's share of the total variance; ``identity_error``
    how far the covariance of all whitened values is from the identity.

    Vectors that are null, empty, or hold null or non-finite entries (or entries of
    7e13 and more) are left out, and so are those of another length than most.
    Repeated rows count each time, null keys stay, and other columns are ignored.
    Components without variance are left out; a table without any gives no rows.
    """
    rows = embeddings.select(F.col(key).alias("vec_id"), _counted(vector).alias("x")).where(F.size("x") > 0)
    sums = rows.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "entry")).groupBy("size", "place").agg(
        F.sum(F.col("entry").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n")
    ).collect()
    n, size = max(((r.n, r.size) for r in sums), default=(1, 0))
    total = [int(r["sum"]) for r in sorted(sums, key=lambda r: r.place) if r.size == size]
    middle = np.array([t // n for t in total], np.int64)
    beyond = np.array([t % n for t in total], np.int64)
    rows = rows.where(F.size("x") == size)
    matrix = covariance(rows, "x", middle, n) if size else np.zeros((0, 0))
    values, axes = leading_eigenpairs(matrix, components)
    scaled = axes / np.sqrt(values)

    @F.arrow_udf("struct<deviation: bigint, values: array<double>>")
    def projected(vectors: pa.Array) -> pa.Array:
        near = _rows_of(vectors, size) - middle
        far = n * float(np.abs(near).max(initial=0)) + n
        if size * far**2 < 2**63:
            deviation = ((n * near - beyond) ** 2).sum(1).tolist()
        else:
            exact = ((n * near.astype(object) - beyond.astype(object)) ** 2).sum(1)
            deviation = [d if d < 2**63 else None for d in exact]
        places = (near - beyond / n) @ scaled
        starts = pa.array(np.arange(len(near) + 1) * len(values), pa.int32())
        lists = pa.ListArray.from_arrays(starts, pa.array(places.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), lists], ["deviation", "values"])

    found = rows.select("vec_id", projected("x").alias("p"))
    if len(values):
        unlike = covariance(found.select("p.values"), "values", np.zeros(len(values)), n) - np.eye(len(values))
        error = float(np.abs(unlike).max())
    else:
        found, error = found.limit(0), 0.0
    shares = F.array(*(F.lit(float(v / np.trace(matrix))) for v in values)).cast("array<double>")
    return found.select("vec_id", "p.deviation", F.posexplode("p.values").alias("place", "whitened")).select(
        F.col("vec_id").alias(key),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading components of every stored embedding."""
    return whitened(table(spark, folder, "embeddings"))
