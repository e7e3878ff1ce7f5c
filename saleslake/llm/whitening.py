"""Whitening of embeddings along their leading principal directions.

The covariance matrix is never formed.  A block Jacobi-Davidson iteration asks
Spark for products of the centred vectors with a few directions at a time, and
works on small matrices of (width x directions) in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import small_batches, stage_table

#: Entries beyond this are no embedding; their grid values would leave exact integer arithmetic.
LARGEST_ENTRY = float(2**40)
#: A residual below this part of the largest eigenvalue is rounding.
ROUNDING = 2e-14


def grid_values(vector: Column, steps: int, offset: int) -> Column:
    """Entries of a vector as whole steps of 1/``steps``, moved by ``offset``; null if it isn't usable."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY))
    cells = F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + F.lit(offset).cast("long"))
    return F.when(usable & (F.size(vector) > 0), cells)


def _as_matrices(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each width of the lists: the width, the places of its rows and their matrix."""
    widths = np.diff(column.offsets.to_numpy())
    for width in np.unique(widths):
        places = np.flatnonzero(widths == width)
        cells = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
        yield int(width), places, cells.reshape(len(places), width)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to 1,024 vectors of one width as raw 64-bit integers."""
    for batch in small_batches(batches, 1024):
        found = [(width, len(x), x.tobytes()) for width, _, x in _as_matrices(batch.column(0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int32(), pa.int64(), pa.binary()))],
            ["width", "vectors", "cells"])


def _sum_over(blocks: DataFrame, compute: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int],
              kind: str = "double") -> np.ndarray:
    """The sum of ``compute(block)``, a small matrix, over all blocks of vectors.

    Each task adds up its blocks; Spark adds the rows of the tasks' matrices.
    """
    names = [f"c{i}" for i in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = compute(np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, np.ascontiguousarray(total.T))],
                ["place", *names])

    schema = "place int, " + ", ".join(f"{c} {kind}" for c in names)
    found = (blocks.select("width", "cells").mapInArrow(run, schema)
             .groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).toArrow())
    total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    total[found["place"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in names])
    return total


def _minres(apply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, steps: int, accuracy: float) -> np.ndarray:
    """Approximate solutions of ``apply(x) = target``, one per column.

    ``apply`` is symmetric for each column.  All columns share each call.
    """
    norm = lambda x: np.linalg.norm(x, axis=0)
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    x, w, w_old = (np.zeros_like(target) for _ in range(3))
    r_old, r = np.zeros_like(target), target
    start = beta = norm(target)
    beta_old, dbar, epsilon, sn = (np.zeros_like(beta) for _ in range(4))
    left, cs = beta, -np.ones_like(beta)
    for _ in range(steps):
        v = r * over(np.ones_like(beta), beta)
        y = apply(v) - r_old * over(beta, beta_old)
        alpha = (v * y).sum(0)
        y = y - r * over(alpha, beta)
        r_old, r, beta_old, beta = r, y, beta, norm(y)
        epsilon_old, delta, gbar = epsilon, cs * dbar + sn * alpha, sn * dbar - cs * alpha
        epsilon, dbar = sn * beta, -cs * beta
        gamma = np.hypot(gbar, beta)
        cs, sn = over(gbar, gamma), over(beta, gamma)
        w, w_old = (v - w_old * epsilon_old - w * delta) * over(np.ones_like(gamma), gamma), w
        x = x + w * (cs * left)
        left = sn * left
        if (left <= accuracy * start).all():
            break
    return x


def _orthonormal(new: np.ndarray, *given: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``given``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for basis in given:
            new = new - basis @ (basis.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-8]
    return new


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], width: int, count: int, inner_steps: int = 8, seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    The matrix is known by ``product`` alone.  Each round projects it on the
    search space (Rayleigh-Ritz), locks the leading pairs whose residual is down
    to rounding, and widens the space by solutions of the projected correction
    equations of the others.  A space of over six times ``count`` directions is
    cut back to the best ones.
    """
    count = min(count, width)
    locked = np.zeros((width, 0))
    space = _orthonormal(np.random.default_rng(seed).standard_normal((width, min(width, 2 * count))))
    image, largest, best, stuck = product(space), 0.0, np.inf, 0
    while True:
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_pairs = count - locked.shape[1]
        residual = image - space * values
        residual = (residual - locked @ (locked.T @ residual))[:, :open_pairs]
        largest = max(largest, values[0])
        sizes = np.linalg.norm(residual, axis=0)
        # Products of very many vectors carry more rounding: then residuals stop falling a little above the bound.
        stuck = 0 if sizes[0] < best / 2 else stuck + 1
        best = min(best, sizes[0])
        bound = largest * ROUNDING * (1 if stuck < 6 else 100)
        done = int(np.argmin(np.append(sizes <= bound, False)))
        if done:
            locked = np.hstack([locked, space[:, :done]])
            space, image, best, stuck = space[:, done:], image[:, done:], np.inf, 0
            values, residual = values[done:], residual[:, done:]
            if locked.shape[1] == count:
                break
        if stuck > 60:
            raise ArithmeticError(f"eigenvectors don't converge; the residual stays at {best:.3g}")
        near = np.hstack([locked, space[:, :residual.shape[1]]])
        aside = lambda x: x - near @ (near.T @ x)
        shifts = values[:residual.shape[1]]
        steps = _minres(lambda x: aside(product(aside(x)) - aside(x) * shifts), -residual, inner_steps, 1e-3)
        if space.shape[1] > 6 * count:
            space, image = space[:, :3 * count], image[:, :3 * count]
        new = _orthonormal(steps, locked, space)
        if new.shape[1]:
            space, image = np.hstack([space, new]), np.hstack([image, product(new)])
        else:  # the space holds all there is; clear it of the rounding of earlier rounds
            space = _orthonormal(space, locked)
            image = product(space)
    image = product(locked)
    values, turn = np.linalg.eigh(locked.T @ image)
    return values[::-1], (locked @ turn)[:, ::-1]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted vectors."""

    vectors: int  #: distinct vectors
    sums: tuple[int, ...]  #: per dimension, exact
    values: np.ndarray  #: variance along each component, falling
    directions: np.ndarray  #: one column per component
    explained: np.ndarray  #: part of the whole variance
    identity_error: float  #: largest entry of the whitened vectors' covariance minus the identity

    @property
    def width(self) -> int:
        return len(self.sums)

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole steps and, exactly, what remains of the sums then."""
        whole = [(2 * s + self.vectors) // (2 * self.vectors) for s in self.sums]
        return np.array(whole, np.int64), np.array([s - self.vectors * m for s, m in zip(self.sums, whole)], np.int64)

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that subtracts the mean of integer vectors before anything is multiplied."""
        whole, rest = self._centre()
        part = rest / max(self.vectors, 1)
        return lambda x: (x - whole).astype(np.float64) - part

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times the squared number of vectors; None beyond 64 bits."""
        whole, rest = self._centre()
        far = x - whole
        most = self.vectors * (int(np.abs(far).max(initial=0)) + 1)
        if most * most * self.width < 2**63:
            return ((self.vectors * far - rest) ** 2).sum(1).tolist()
        exact = ((self.vectors * far.astype(object) - rest.astype(object)) ** 2).sum(1).tolist()
        return [d if d < 2**63 else None for d in exact]


def fit_whitening(cells: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of ``cells``, a table of one column of integer arrays.

    The most frequent width counts (ties: the larger one).  Components without
    variance are left out.  Without vectors there is nothing to fit: None.
    """
    blocks = stage_table(cells.distinct().mapInArrow(_pack, "width int, vectors long, cells binary"), "whitening")
    sizes = blocks.groupBy("width").agg(F.sum("vectors").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if sizes is None:
        return None
    n, width = sizes.n, sizes.width
    blocks = blocks.where(F.col("width") == width)
    halves = _sum_over(blocks, lambda x: np.column_stack([(x >> 20).sum(0), (x & (1 << 20) - 1).sum(0)]),
                       (width, 2), "long")
    sums = tuple((int(a) << 20) + int(b) for a, b in halves)
    empty = np.zeros(0)
    centred = Whitening(n, sums, empty, empty, empty, 0.0).centred()

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ directions)
        return _sum_over(blocks, part, directions.shape) / n

    whole = _sum_over(blocks, lambda x: np.square(centred(x)).sum().reshape(1, 1), (1, 1))[0, 0] / n
    if not whole:
        return Whitening(n, sums, empty, np.zeros((width, 0)), empty, 0.0)
    values, directions = leading_eigenpairs(product, width, components)
    real = values > 1e-12 * values[0]
    values, directions = values[real], directions[:, real]

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ directions / np.sqrt(values)
        return np.vstack([z.T @ z, z.sum(0)])

    found = _sum_over(blocks, moments, (len(values) + 1, len(values))) / n
    error = np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max()
    return Whitening(n, sums, values, directions, values / whole, float(error))


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 16,
    steps: int = 64,
    offset: int = 1_000_000,
) -> tuple[DataFrame, Whitening | None]:
    """Whitened vectors, and what was fitted.

    Entries count in whole steps of 1/``steps``, so equal vectors are recognised
    and sums are exact.  Each distinct vector counts once in the fit, however
    often it is repeated.

    Returns one row per usable row: the id, ``deviation`` (squared distance from
    the mean times the squared number of distinct vectors, exact; null beyond 64
    bits) and ``whitened``, one number per component.  Rows whose vector is null,
    empty, of an unusual width, or holds null, non-finite or entries of 2^40 and
    more are left out.  Repeated ids stay repeated.  Components without variance
    are missing, so copies of a single vector get empty lists; an empty table
    gives an empty result.
    """
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), grid_values(F.col(f"`{vector_col}`"), steps, offset).alias("cells"),
    ).where(F.col("cells").isNotNull())
    fit = fit_whitening(rows.select("cells"), components)
    out = StructType([rows.schema["id"], *StructType.fromDDL("deviation long, whitened array<double>").fields])
    if fit is None:
        return vectors.sparkSession.createDataFrame([], out).withColumnRenamed("id", id_col), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred, scale = fit.centred(), np.sqrt(fit.values)
        for batch in small_batches(batches, 1024):
            for _, places, x in _as_matrices(batch.column(1)):
                z = centred(x) @ fit.directions / scale
                ends = np.arange(len(x) + 1, dtype=np.int32) * z.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places)), pa.array(fit.deviations(x), pa.int64()),
                     pa.ListArray.from_arrays(ends, z.ravel())], out.names)

    usual = rows.where(F.size("cells") == fit.width)
    return usual.mapInArrow(run, out).withColumnRenamed("id", id_col), fit
