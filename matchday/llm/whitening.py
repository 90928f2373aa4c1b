"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is never built from raw products. Each task keeps the eigenvectors of the
vectors it has seen and updates them for every further vector: a centred rank-one change,
whose new eigenvalues are the roots of a secular equation. The tasks' spectra are then
combined by as many rank-one changes as one of them has eigenvectors. A last pass over all
vectors refines the result to double precision (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import written

EPS = np.finfo(np.float64).eps
#: Results of so many tasks meet in one task, or on the driver.
FAN = 16
#: A task updates its spectrum for about so many vectors, at about a millisecond each.
VECTORS = 1 << 14


# -- rank-one changes of a spectrum -------------------------------------------------


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, and ``poles[:, None] - roots`` to full precision.

    ``poles`` rise strictly and ``weights`` are positive. One root lies right of each pole.
    Each is sought from its nearer pole by rational interpolation, within a shrinking bracket.
    """
    m, total = len(poles), weights.sum()
    following = np.append(poles[1:], poles[-1] + total)
    gaps = following - poles
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    right = (middle < 0) & (np.arange(m) < m - 1)
    origin = np.where(right, following, poles)
    distance = poles[:, None] - origin
    before, after = poles - origin, following - origin
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    x = (low + high) / 2
    left = (np.arange(m)[:, None] <= np.arange(m)).astype(np.float64)
    for _ in range(100):
        share = weights[:, None] / (distance - x)
        slope = share / (distance - x)
        value, slope_left, slopes = 1 + share.sum(axis=0), np.einsum("ij,ij->j", slope, left), slope.sum(axis=0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        a1, a2 = before - x, after - x
        c = value - a1 * slope_left - a2 * (slopes - slope_left)
        a, b = (a1 + a2) * value - a1 * a2 * slopes, a1 * a2 * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - x) <= 2 * EPS * np.abs(new)) | (np.abs(value) <= EPS * m * np.abs(share).sum(axis=0)) | (new == low) | (new == high)
        x = np.where(done, x, new)
        if done.all():
            break
    return origin + x, distance - x


@dataclass
class Spectrum:
    """How ``n`` vectors scatter around their mean: rising eigenvalues and their vectors, as columns."""

    n: int
    mean: np.ndarray
    sums: np.ndarray
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def of(cls, vector: np.ndarray) -> Spectrum:
        size = len(vector)
        return cls(1, vector.astype(np.float64), vector.copy(), np.zeros(size), np.eye(size))

    def change(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight * direction * direction'`` to the scatter."""
        d, u = self.values, self.vectors
        z = (direction @ u) * np.sqrt(weight)
        size = float(z @ z)
        if not size:
            return
        tolerance = 8 * EPS * max(d[-1], size)
        # Deflation: of equal eigenvalues only one has to meet the new direction.
        cuts = np.flatnonzero(np.diff(d) > tolerance) + 1
        if len(cuts) + 1 < len(d):
            for part in np.split(np.arange(len(d)), cuts):
                length = np.linalg.norm(z[part])
                if len(part) == 1 or not length:
                    continue
                h = z[part].copy()
                h[-1] += np.copysign(length, h[-1])
                u[:, part] -= np.outer(u[:, part] @ h, h * (2 / (h @ h)))
                z[part], z[part[-1]] = 0, -np.copysign(length, h[-1])
        # Directions that the change hardly touches keep their eigenvalues.
        met = np.flatnonzero(np.abs(z) * np.sqrt(size) > tolerance)
        if not len(met):
            return
        poles, z = d[met], z[met]
        roots, differences = secular_roots(poles, z * z)
        spans = poles - poles[:, None]
        np.fill_diagonal(spans, 1)
        # The weights whose exact roots these are: with them the new vectors are orthogonal.
        exact = np.copysign(np.sqrt(np.abs(np.prod(-differences / spans, axis=1))), z)
        turn = exact[:, None] / differences
        turn /= np.linalg.norm(turn, axis=0)
        d[met], u[:, met] = roots, u[:, met] @ turn
        if (np.diff(d) < 0).any():
            order = np.argsort(d, kind="stable")
            self.values, self.vectors = d[order], u[:, order]

    def add(self, vector: np.ndarray) -> None:
        step = vector - self.mean
        self.change(step, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + step / self.n
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> Spectrum:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.change(vector, value)
        n, step = self.n + other.n, other.mean - self.mean
        self.change(step, self.n * other.n / n)
        self.n, self.mean, self.sums = n, self.mean + step * (other.n / n), self.sums + other.sums
        return self


# -- results of all tasks ----------------------------------------------------------------


def gathered(rows: DataFrame, make: Callable[[Iterator[np.ndarray]], Any], merge: Callable[[Any, Any], Any], name: str) -> Any:
    """``make`` applied to the vectors of each task, and the results merged to one.

    They meet in groups of FAN, so neither a task nor the driver gets more than FAN of them.
    """

    def packed(part: int, state: Any) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([pickle.dumps(state)], pa.binary())], ["part", "state"])

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = make(matrix(b.column(0)) for b in batches if b.num_rows)
        if state is not None:
            yield packed(TaskContext.get().partitionId(), state)

    def by_group(table: pa.Table) -> pa.Table:
        states = [pickle.loads(s) for s in table.sort_by("part")["state"].to_pylist()]
        return pa.Table.from_batches([packed(table["part"][0].as_py() // FAN, reduce(merge, states))])

    found = written(rows.mapInArrow(by_task, "part long, state binary"), name)
    while found.count() > FAN:
        found = written(found.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(by_group, "part long, state binary"), name)
    states = [pickle.loads(r.state) for r in found.orderBy("part").collect()]
    return reduce(merge, states) if states else None


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes != sizes[0]).any():
        raise ValueError("the vectors differ in length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def products(centre: np.ndarray, basis: np.ndarray) -> Callable[[Iterator[np.ndarray]], list | None]:
    """Count, sums and products of centred vectors, seen along ``basis``."""

    def make(blocks: Iterator[np.ndarray]) -> list | None:
        state = None
        for block in blocks:
            y = (block - centre) @ basis
            own = [len(y), y.sum(axis=0), y.T @ y]
            state = own if state is None else added(state, own)
        return state

    return make


def added(a: list, b: list) -> list:
    return [x + y for x, y in zip(a, b)]


def covariance(state: list) -> np.ndarray:
    n, sums, squares = state
    return squares / n - np.outer(sums / n, sums / n)


# -- the operator ------------------------------------------------------------------------


@dataclass
class Whitening:
    """Fitted components, strongest first: ``(vector - mean) @ directions / sqrt(values)``.

    ``n`` distinct vectors with the exact ``sums`` (for whole numbers) were fitted.
    ``identity_error`` is the largest entry by which the covariance of what comes out differs
    from the identity, measured on them.
    """

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / self.variance if self.variance else self.values


def usable(column: str) -> Column:
    """True for vectors that have entries, all of them finite numbers."""
    finite = F.forall(F.col(column), lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def fit(rows: DataFrame, column: str, components: int = 16) -> Whitening:
    """Learn from all distinct usable vectors in ``column``; repeated ones count once.

    Directions in which the vectors do not vary give no component. Without usable vectors
    there is none at all. Vectors must be of one length.
    """
    points = written(rows.where(usable(column)).select(column).distinct(), "vectors", VECTORS)

    def spectrum(blocks: Iterator[np.ndarray]) -> Spectrum | None:
        state = None
        for vector in (v for block in blocks for v in block):
            if state is None:
                state = Spectrum.of(vector)
            else:
                state.add(vector)
        return state

    rough = gathered(points, spectrum, Spectrum.merge, "spectra")
    if rough is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    mean = rough.sums / rough.n
    seen = covariance(gathered(points, products(mean, rough.vectors), added, "refined"))
    values, turn = np.linalg.eigh((seen + seen.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    variance = float(np.trace(seen))
    order = order[values[order] > len(values) * EPS * max(variance, 0)]
    values, directions = values[order], rough.vectors @ turn[:, order]
    directions /= np.linalg.norm(directions, axis=0)
    error = 0.0
    if len(values):
        white = covariance(gathered(points, products(mean, directions / np.sqrt(values)), added, "white"))
        error = float(np.abs(white - np.eye(len(values))).max())
    return Whitening(rough.n, rough.sums, mean, values, directions, variance, error)


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The rows with a usable vector, with ``whitened``: one number for each component.

    Rows whose vector is null, empty or holds null or non-finite entries go. A column of that
    name is replaced; repeated rows get equal results.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model.mean, model.directions / np.sqrt(model.values)))

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, directions = shared.value
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        out = (matrix(vectors) - mean) @ directions
        offsets = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))

    return rows.where(usable(column)).withColumn("whitened", project(F.col(column)))
