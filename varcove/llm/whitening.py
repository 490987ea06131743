"""Whitening of vectors through an eigendecomposition that grows with the data.

A symmetric matrix whose eigenvalues and eigenvectors are known gets new ones when the
product of a vector with itself is added: the eigenvalues are the roots of a secular
equation, one between each two old ones. Every partition builds up the spectrum of its
centred vectors that way, and spectra are combined by adding the directions of one to the
other. A last pass over all vectors (Rayleigh-Ritz) measures the covariance within
the directions found and turns them to its exact eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from varcove.llm.hashing import lists
from varcove.llm.words import replace_columns
from varcove.sources.tables import read_table
from varcove.workspace import materialize

EPS = np.finfo(float).eps
BLOCK_VALUES = 1 << 22
FAN_IN = 32


def secular_roots(d: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The roots of ``1 + sum(w / (d - x))``, each as its distances from all of ``d``.

    ``d`` ascends without repeats and ``w`` is positive. Entry (i, j) is root j less d[i].
    A root is sought by its distance from the nearer pole, which keeps small ones exact.
    """
    k = len(d)
    gaps = np.append(np.diff(d), w.sum())
    apart = d[:, None] - d
    value = lambda pole, shift: 1 + (w[:, None] / (apart[:, pole] - shift)).sum(axis=0)
    places = np.arange(k)
    left = (value(places, gaps / 2) >= 0) | (places == k - 1)
    pole, sign = np.where(left, places, np.minimum(places + 1, k - 1)), np.where(left, 1.0, -1.0)
    high = np.where(places == k - 1, gaps, gaps / 2)
    # The nearest pole's own term must balance all others, which bounds the distance from below.
    others = np.abs(w[:, None] / np.where(places[:, None] == pole, np.inf, apart[:, pole] - sign * high)).sum(axis=0)
    low = np.minimum(w[pole] / (1 + others), high)
    for _ in range(64):
        middle = np.sqrt(low) * np.sqrt(high)
        beyond = value(pole, sign * middle) * sign < 0
        low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
    return sign * high - apart[:, pole]


def add_direction(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) once ``v v'`` is added to the matrix."""
    z = vectors.T @ v
    small = 8 * EPS * max(values[-1], z @ z)
    if small == 0:
        return values, vectors
    # Deflation: among equal eigenvalues the eigenvectors are turned so that only one meets v,
    # and those that v does not meet stay as they are.
    for run in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > small) + 1):
        length = np.sqrt(z[run] @ z[run])
        if len(run) > 1 and length > 0:
            mirror = z[run].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.sqrt(mirror @ mirror)
            vectors[:, run] -= 2 * np.outer(vectors[:, run] @ mirror, mirror)
            z[run] = np.append(np.zeros(len(run) - 1), -np.copysign(length, z[run[-1]]))
    met = np.abs(z) * np.sqrt(z @ z) > small
    d, own = values[met], z[met]
    beyond = secular_roots(d, own * own)
    # The vector that has exactly these roots: with it the new eigenvectors are at right angles.
    apart = d - d[:, None]
    np.fill_diagonal(apart, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(beyond / apart, axis=1))), own)
    turn = exact[:, None] / beyond
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values, vectors = values.copy(), vectors.copy()
    values[met] = d + np.diagonal(beyond)
    vectors[:, met] = vectors[:, met] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, sum and scatter of some vectors; the scatter around their mean by its eigenpairs."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, n: int, total: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter around their own mean is the directions' products."""
        if self.n:
            shift = (total / n - self.total / self.n) * np.sqrt(self.n / (self.n + n) * n)
            directions = np.vstack([directions, shift])
        for v in directions:
            self.values, self.vectors = add_direction(self.values, self.vectors, v)
        self.n, self.total = self.n + n, self.total + total

    def row(self) -> pa.RecordBatch:
        data = {"n": self.n, "total": self.total, "values": self.values, "vectors": self.vectors.ravel()}
        return pa.RecordBatch.from_pylist([data], pa.schema([
            ("n", pa.int64()), ("total", pa.list_(pa.int64())), ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64())),
        ]))


SPECTRUM = "n long, total array<long>, values array<double>, vectors array<double>"


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with the vectors of ``column`` as rows; shorter vectors end with zeros."""
    step = max(1, BLOCK_VALUES // width)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            offsets, values = lists(part.column(column))
            lengths = np.diff(offsets)
            out = np.zeros((len(lengths), width), values.dtype)
            out[np.arange(width) < lengths[:, None]] = values
            yield part, out


def combined(parts: DataFrame, combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> dict:
    """The one row that is left when tasks combine about ``FAN_IN`` rows at a time."""
    parts = materialize(parts, "spectra")
    while (n := parts.count()) > 1:
        parts = materialize(parts.repartition(-(-n // FAN_IN)).mapInArrow(combine, parts.schema), "spectra")
    return parts.first().asDict()


@dataclass
class Whitening:
    """A fit: number and sum of the vectors, and the directions by falling variance."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    directions: np.ndarray  # columns
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / self.n) @ self.directions / np.sqrt(self.variances)


def _scatter_within(rows: DataFrame, column: str, width: int, center: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The sum of products of all vectors, centred and laid onto ``directions``."""
    k = directions.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for _, x in matrices(batches, column, width):
            y = (x - center) @ directions
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(axis=0) for _, x in matrices(batches, "sums", k * k)), np.zeros(k * k))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

    sums = combined(rows.select(column).mapInArrow(measure, "sums array<double>"), add)["sums"]
    return np.reshape(sums, (k, k))


def fit_whitening(rows: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit to all vectors of whole numbers in ``column``; None if there are none.

    Null vectors take no part; a shorter vector counts as if zeros followed. Repeated rows
    count each. Directions in which the vectors do not vary are left out, so there may be
    fewer than ``components``, or none. The driver gets squares of the vectors' width only.
    """
    rows = rows.where(F.col(column).isNotNull()).select(F.col(column).cast("array<long>").alias(column))
    width = rows.agg(F.max(F.size(column))).first()[0]
    if not width:
        return None

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for _, x in matrices(batches, column, width):
            centred = x - x.mean(axis=0)
            # More vectors than dimensions have the scatter of as many vectors as dimensions.
            directions = np.linalg.qr(centred, "r") if len(x) > width else centred
            spectrum.add(len(x), x.sum(axis=0), directions)
        if spectrum.n:
            yield spectrum.row()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            for row in batch.to_pylist():
                n, total, values = row["n"], np.array(row["total"]), np.array(row["values"])
                vectors = np.reshape(row["vectors"], (width, width))
                if spectrum is None:
                    spectrum = Spectrum(n, total, values, vectors)
                else:
                    spectrum.add(n, total, (vectors * np.sqrt(np.maximum(values, 0))).T)
        if spectrum:
            yield spectrum.row()

    found = combined(rows.mapInArrow(build, SPECTRUM), join)
    n, total = found["n"], np.array(found["total"])
    basis, _ = np.linalg.qr(np.reshape(found["vectors"], (width, width))[:, ::-1])
    variances, turn = np.linalg.eigh(_scatter_within(rows, column, width, total / n, basis) / n)
    variances, turn = variances[::-1], turn[:, ::-1]
    kept = np.flatnonzero(variances > width * EPS * variances[0])[:components]
    return Whitening(n, total, variances[kept], (basis @ turn)[:, kept], float(variances.sum()))


def whiten(rows: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """``rows`` with ``whitened``: the vectors on the fit's directions, each with variance 1.

    A null vector gives null. A column named ``whitened`` is replaced.
    """
    width = len(fit.total)
    kept = [c for c in rows.columns if c.lower() != "whitened"]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "_vector", width):
            values = fit.apply(x)
            ends = pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32())
            found = pa.ListArray.from_arrays(ends, pa.array(values.ravel()), mask=part.column("_vector").is_null())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], [*part.schema.names[:-1], "whitened"])

    given = replace_columns(rows.select(*[F.col(f"`{c}`") for c in kept]), _vector=F.col(f"`{column}`").cast("array<long>"))
    schema = rows.select(*[F.col(f"`{c}`") for c in kept]).schema.add("whitened", ArrayType(DoubleType()))
    return given.mapInArrow(turn, schema)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` on the first 8 whitened components, with how well they fit."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = materialize(rows.where(sound).select("vec_id", whole.alias("vector")), "vectors")
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors, "vector", 8)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], result)
    white = materialize(whiten(vectors, "vector", fit), "whitened")
    unit = np.eye(len(fit.variances))
    covariance = _scatter_within(white, "whitened", len(unit), np.zeros(len(unit)), unit) / fit.n
    error = float(np.abs(covariance - unit).max())
    # Whole numbers of any size, so that no square is rounded.
    sums = F.array(*[F.lit(int(s)) for s in fit.total])
    apart = F.zip_with("vector", sums, lambda x, s: (x * fit.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    return white.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
