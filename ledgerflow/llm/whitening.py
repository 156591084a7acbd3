"""Whitening embeddings along their leading directions.

The directions are the eigenvectors of the covariance with the largest eigenvalues.
The covariance is never formed: the Jacobi-Davidson method needs only its product with
a few vectors, and each product is one pass in which every task centres its rows,
multiplies, and returns a small sum.  Blocks of rows are kept as plain bytes, so a pass
reads little more than the numbers themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table, stored

EPSILON = np.finfo(np.float64).eps
ROWS = 4096  # vectors in a block
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def grid_blocks(vectors: DataFrame, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """Rows (vec_id, embedding) as stored blocks of ids and whole numbers.

    A component c becomes floor(steps * c) + offset.  Vectors that are null or hold a
    null or non-finite component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                lengths = pc.unique(pc.list_value_length(batch.column(1))).to_pylist()
                if len(lengths) > 1:
                    raise ValueError(f"vectors of different lengths: {sorted(lengths)}")
                x = np.floor(steps * batch.column(1).flatten().to_numpy()).astype("<i8") + offset
                ids = batch.column(0).to_numpy().astype("<i8")
                yield pa.RecordBatch.from_pydict(
                    {"size": pa.array(lengths, pa.int32()), "ids": [ids.tobytes()], "x": [x.tobytes()]}
                )

    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return stored(rows.mapInArrow(pack, "size int, ids binary, x binary"), "grid-vectors")


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part(x)`` over all blocks of numbers, a matrix of the given shape.
    Each task adds up its own blocks."""
    names = [f"c{i}" for i in range(shape[1])]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for size, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                total += part(np.frombuffer(x.as_buffer(), "<i8").reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), *map(pa.array, total.T)], ["row", *names])

    parts = blocks.select("size", "x").mapInArrow(add, ", ".join(["row long", *[f"{n} double" for n in names]]))
    found = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    return found.sort_values("row")[names].to_numpy().reshape(shape)


@dataclass
class Centre:
    """The mean of ``n`` rows of whole numbers, from their exact sums."""

    n: int
    sums: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean.  Whole parts are subtracted first, which loses nothing."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """For each row the sum of (n * x - sums)^2, exact; null above 2^63 - 1."""
        off = x - self.sums // self.n
        largest = float(self.n) * (float(np.abs(off).max()) + 1)
        if largest**2 * x.shape[1] >= 2.0**62:
            off = off.astype(object)
        squares = ((self.n * off - self.sums % self.n) ** 2).sum(axis=1)
        return pa.array([int(s) if s < 2**63 else None for s in squares], pa.int64())


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(t) = right`` for a symmetric product, after at
    most ``steps`` products.  All columns advance together."""
    norm = np.linalg.norm(right, axis=0)
    v, before = right / np.where(norm > 0, norm, 1), np.zeros_like(right)
    beta, rest = np.zeros_like(norm), norm.copy()
    cos, sin, cos_before, sin_before = np.ones_like(norm), *np.zeros((1, len(norm))), np.ones_like(norm), np.zeros_like(norm)
    solution, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        image = product(v) - beta * before
        alpha = (v * image).sum(axis=0)
        image -= alpha * v
        beta_next = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix after the two rotations before it.
        far, near = sin_before * beta, cos_before * beta
        upper, diagonal = cos * near + sin * alpha, cos * alpha - sin * near
        length = np.hypot(diagonal, beta_next)
        safe = np.where(length > 0, length, 1)
        direction = np.where(length > 0, (v - upper * w - far * w_before) / safe, 0)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / safe, beta_next / safe
        solution += cos * rest * direction
        rest = -sin * rest
        w_before, w = w, direction
        before, v, beta = v, image / np.where(beta_next > 0, beta_next, 1), beta_next
    return solution


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        u, s, _ = np.linalg.svd(columns, full_matrices=False)
        columns = u[:, s > 1e-10 * max(1.0, s.max(initial=0))]
    return columns[:, : against.shape[0] - against.shape[1]]


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner: int = 3, widest: int = 128, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, of a symmetric positive product of
    ``size`` dimensions, and their unit eigenvectors as columns (Jacobi-Davidson).

    In each round the wanted vectors of the subspace are improved together: the
    correction equation, projected away from them and from those already locked, is
    solved by ``inner`` steps of MINRES, and the answers widen the subspace.  A vector
    is locked once its residual is as small as double precision allows.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    start = np.random.default_rng(0).normal(size=(size, min(size, 2 * count)))
    basis = orthonormal(start, locked)
    images = product(basis)
    for _ in range(rounds):
        projected = basis.T @ images
        ritz, turn = np.linalg.eigh((projected + projected.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = count - len(values)
        residuals = images[:, :wanted] - ritz[:wanted] * basis[:, :wanted]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(ritz[0], values.max(initial=0))
        done = np.linalg.norm(residuals, axis=0) <= max(size, 64) * EPSILON * scale
        ready = int(np.argmin(done)) if not done.all() else len(done)  # in order, so that none is passed over
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        basis, images, ritz = basis[:, ready:], images[:, ready:], ritz[ready:]
        if len(values) == count:
            return values, locked
        if basis.shape[1] + count > widest:
            basis, images = basis[:, : 2 * count], images[:, : 2 * count]
        wanted = count - len(values)
        kept, shifts = np.hstack([locked, basis[:, :wanted]]), ritz[:wanted]

        def away(t: np.ndarray) -> np.ndarray:
            return t - kept @ (kept.T @ t)

        corrections = minres(lambda t: away(product(away(t)) - shifts * away(t)), -away(residuals[:, ready:]), inner)
        more = orthonormal(corrections, np.hstack([locked, basis]))
        if more.shape[1]:
            basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
        else:  # the subspace is whole: compute its images anew, without the rounding of the turns
            basis = orthonormal(basis, locked)
            images = product(basis)
    raise ArithmeticError(f"{count - len(values)} of {count} eigenvectors did not converge in {rounds} rounds")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their leading directions, each scaled to variance 1.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Returns for each
    usable vector (see ``grid_blocks``) and component, numbered from 1 by falling
    variance: vec_id, component, n (usable vectors), deviation (sum over dimensions of
    (n * x - sum of x)^2), whitened, explained (share of the whole variance) and
    identity_error (largest difference of the results' covariance from the identity).
    Directions without variance cannot be scaled and are left out, so equal vectors,
    a single one or none give no rows.  Repeated rows count each time.
    """
    spark = vectors.sparkSession
    blocks = grid_blocks(vectors)
    sizes = [r["size"] for r in blocks.select("size").distinct().limit(2).collect()]
    if not sizes:
        return spark.createDataFrame([], RESULT)
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
    size = sizes[0]
    n = blocks.agg(F.sum(F.octet_length("ids"))).first()[0] // 8
    # Sums of whole numbers are exact in doubles below 2^53.
    centre = Centre(n, summed(blocks, lambda x: x.sum(axis=0)[:, None], (size, 1))[:, 0].astype(np.int64))
    variance = summed(blocks, lambda x: (centre(x) ** 2).sum(axis=0)[:, None], (size, 1)).sum() / n
    if variance == 0:
        return spark.createDataFrame([], RESULT)

    def covariance(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = centre(x)
            return y.T @ (y @ w)

        return summed(blocks, part, w.shape) / n

    values, directions = leading_eigenvectors(covariance, size, components)
    full = values > size * EPSILON * values[0] * 16
    values, scaled = values[full], directions[:, full] / np.sqrt(values[full])
    count = len(values)

    def squares(x: np.ndarray) -> np.ndarray:
        z = centre(x) @ scaled
        return z.T @ z

    error = float(np.abs(summed(blocks, squares, (count, count)) / n - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), "<i8")
                x = np.frombuffer(x.as_buffer(), "<i8").reshape(len(ids), size)
                order, rows = np.repeat(np.arange(len(ids)), count), len(ids) * count
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids[order], "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids)),
                    "n": np.full(rows, n), "deviation": centre.deviations(x).take(pa.array(order)),
                    "whitened": (centre(x) @ scaled).reshape(-1), "explained": np.tile(values / variance, len(ids)),
                    "identity_error": np.full(rows, error),
                })

    return blocks.select("ids", "x").mapInArrow(project, RESULT)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along their eight leading directions."""
    return whiten(read_table(spark, folder, "embeddings"))
