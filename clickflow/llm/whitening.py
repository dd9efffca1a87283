"""Whitened embeddings: uncorrelated components of unit variance, largest first.

The covariance matrix is never built from raw coordinates.  Instead its eigenvectors and
eigenvalues are kept up to date:

1. Every task takes the distinct vectors one by one.  Each adds a centred rank-one term; the new eigenvalues
   are the roots of a secular equation, and directions that the term doesn't touch are left out of it.
2. The spectra of up to ``FAN_IN`` tasks are combined by adding one's eigenpairs to the other as rank-one terms, in
   as many steps as it takes to get one spectrum.
3. A last pass over the vectors computes their covariance in that basis, which is almost diagonal.  Solving this
   small problem (Rayleigh-Ritz) gives the eigenvectors to double precision, whatever the earlier steps lost.

A task holds a few matrices of the vectors' dimension, and the driver gets one spectrum and two sums.

Vectors are compared and summed as whole numbers, ``floor(scale * entry) + offset``.  Defined results: vectors
that are null, empty or hold a null or non-finite entry are left out, and so are those whose length isn't
the most frequent one.  Vectors that occur more than once count once in the fit, but all rows are whitened.  Components
without variance are left out, so a table of equal vectors has none.  ``deviation`` is null beyond 64 bits.
Other columns are kept, except one named ``whitening``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import dropped, stored

FAN_IN = 16
SPECTRUM = "part long, n long, sums array<long>, mean array<double>, basis array<double>, values array<double>"
TINY = 1e-13


@dataclass
class Spectrum:
    """Eigenpairs of a sum of centred outer products: ``basis`` holds the vectors as columns, ``values`` rise."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    basis: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension, np.int64), np.zeros(dimension), np.zeros((dimension, 0)), np.zeros(0))

    def include(self, x: np.ndarray) -> None:
        """Add a vector of whole numbers."""
        step = x - self.mean
        self.add(step, self.n / (self.n + 1))
        self.n += 1
        self.sums += x
        self.mean = self.mean + step / self.n

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.basis.T):
            self.add(vector, value)
        both = self.n + other.n
        if both:
            step = other.mean - self.mean
            self.add(step, self.n * other.n / both)
            self.mean = self.mean + step * (other.n / both)
        self.n, self.sums = both, self.sums + other.sums

    def add(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself."""
        size = np.sqrt(weight * (vector @ vector))
        if size == 0:
            return
        z = self.basis.T @ vector
        if len(z) < len(vector):  # a direction that the basis doesn't hold yet
            rest = vector - self.basis @ z
            again = self.basis.T @ rest
            rest, z = rest - self.basis @ again, z + again
            length = np.linalg.norm(rest)
            if length > 1e-10 * np.linalg.norm(vector):
                self.basis = np.column_stack([rest / length, self.basis])
                self.values, z = np.append(0.0, self.values), np.append(length, z)
        self.values, turn, touched = secular_update(self.values, np.sqrt(weight) * z, self.basis)
        self.basis[:, touched] = self.basis[:, touched] @ turn
        order = np.argsort(self.values)
        self.values, self.basis = self.values[order], self.basis[:, order]


def secular_update(values: np.ndarray, z: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z z'``, and the turn of those columns of ``basis`` that change."""
    total = z @ z
    near = TINY * max(values[-1], total)
    for i in np.flatnonzero(np.diff(values) <= near):  # of two equal values, turn one away from z
        size = np.hypot(z[i], z[i + 1])
        if size:
            c, s = z[i + 1] / size, z[i] / size
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, size
    touched = np.flatnonzero(np.abs(z) * np.sqrt(total) > near)
    d, weights = values[touched], z[touched] ** 2
    k = len(d)
    if not k:
        return values, np.eye(0), touched
    # Root j lies between poles j and j + 1.  The poles below and those above it are each replaced by a single one with
    # the same slope, which gives a quadratic equation for a better root.
    apart = d[:, None] - d[None, :]
    gap = np.append(np.diff(d), weights.sum())
    shift = gap * np.append(np.full(k - 1, 0.5), 1.0)
    below = np.tri(k).T
    for _ in range(30):
        terms = 1.0 / (apart - shift)
        slopes = terms * terms
        lower, upper = weights @ (slopes * below), weights @ (slopes * (1 - below))
        rest = 1.0 + weights @ terms + shift * lower - (gap - shift) * upper
        left, right = shift * shift * lower, (gap - shift) ** 2 * upper
        linear = rest * gap + left + right
        root = np.sqrt(np.maximum(linear * linear - 4 * rest * left * gap, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            better = np.where(linear >= 0, 2 * left * gap / (linear + root), (linear - root) / (2 * rest))
        better = np.clip(better, gap * 1e-15, gap * (1 - 1e-15))
        shift, done = better, np.all(np.abs(better - shift) <= 1e-9 * gap)
        if done:
            break
    # The terms that have exactly these roots make the eigenvectors orthogonal.
    away = apart - shift
    np.fill_diagonal(apart, 1.0)
    ratio = away / apart
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1)))
    turn = np.copysign(exact, z[touched])[:, None] / away
    turn /= np.sqrt(np.einsum("ij,ij->j", turn, turn))
    values = values.copy()
    values[touched] = d + shift
    return values, turn, touched


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in (part, s.n, s.sums, s.mean, s.basis.ravel(), s.values)],
                                      ["part", "n", "sums", "mean", "basis", "values"])


def _task_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, part = None, 0
    for batch in batches:
        if batch.num_rows:
            part, vectors = batch.column("part")[0].as_py(), _vectors(batch)
            found = found or Spectrum.empty(vectors.shape[1])
            for x in vectors:
                found.include(x)
    if found:
        yield _row(part, found)


def _spectra(table: pa.Table | pa.RecordBatch) -> Iterator[Spectrum]:
    for row in table.to_pylist():
        d = len(row["mean"])
        yield Spectrum(row["n"], np.array(row["sums"], np.int64), np.array(row["mean"], float),
                       np.array(row["basis"], float).reshape(d, -1), np.array(row["values"], float))


def _combined(table: pa.Table) -> pa.Table:
    first, *others = _spectra(table)
    for other in others:
        first.combine(other)
    return pa.Table.from_batches([_row(table["part"][0].as_py(), first)])


def _products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over a task's vectors: of the products of each two coordinates in ``basis``, and at place -1 of squared lengths."""
    products, lengths = np.zeros((basis.shape[1],) * 2), 0.0
    for batch in batches:
        if batch.num_rows:
            centred = (n * _vectors(batch) - sums) / n
            there = centred @ basis
            products += there.T @ there
            lengths += np.einsum("ij,ij->", centred, centred)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, products.size)), pa.array(np.append(lengths, products.ravel()))], ["place", "total"])


@dataclass
class Whitening:
    """``components`` holds a unit eigenvector of the covariance in each column, ``variances`` its eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float | None  # largest entry by which the whitened vectors' covariance differs from the identity

    def apply(self, x: Column) -> Column:
        """Of whole-number vectors: ``whitened``, and ``deviation``, the squared length of ``n * x - sums``."""
        n, sums, scaled = self.n, self.sums, self.components / np.sqrt(self.variances)

        @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
        def whitening(x: pa.Array) -> pa.Array:
            away = n * x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) - sums
            most = int(np.abs(away).max(initial=0))
            if most * most * away.shape[-1] < 2**63:
                squares = np.einsum("ij,ij->i", away, away).tolist()
            else:
                squares = [s if s < 2**63 else None for s in (sum(int(v) ** 2 for v in row) for row in away)]
            return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.array(list(away / n @ scaled), pa.list_(pa.float64()))],
                                              ["deviation", "whitened"])

        return whitening(x)


def whole_numbers(df: DataFrame, vector_col: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """The usable rows of ``df``, with the vector as whole numbers in ``whitening``."""
    entries = F.col(vector_col)
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = df.where(entries.isNotNull() & (F.size(entries) > 0) & F.coalesce(usable, F.lit(False)))
    usual = rows.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.where(F.size(entries) == (usual.length if usual else 0))
            .withColumn("whitening", F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + offset)))


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Principal directions of the distinct vectors in column ``x``."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    spectra = stored(distinct.withColumn("part", F.spark_partition_id()).mapInArrow(_task_spectrum, SPECTRUM), "spectra")
    while (parts := spectra.count()) > 1:
        together = spectra.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part")
        spectra = stored(together.applyInArrow(_combined, SPECTRUM), "spectra")
    if not parts:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, None)
    found = next(_spectra(spectra.toArrow()))
    n, sums = found.n, found.sums

    def covariance(basis: np.ndarray) -> tuple[np.ndarray, float]:
        rows = distinct.mapInArrow(partial(_products, n=n, sums=sums, basis=basis), "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.array([r.total for r in rows.orderBy("place").collect()]) / n
        return totals[1:].reshape((basis.shape[1],) * 2), totals[0]

    basis = np.linalg.qr(found.basis)[0]
    small, trace = covariance(basis)
    variances, turn = np.linalg.eigh(small)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * trace]
    directions, variances = basis @ turn[:, kept], variances[kept]
    error = np.abs(covariance(directions / np.sqrt(variances))[0] - np.eye(len(kept))).max() if kept else None
    dropped(distinct)
    return Whitening(n, sums, directions, variances, float(trace), None if error is None else float(error))
