"""Whiten embeddings: rotate them to their principal components and scale each to variance one.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen.  A
new vector changes that scatter by one rank: the new eigenvalues are the roots of a secular equation,
and directions that the vector does not touch are left as they are (deflation).  Partitions combine
in a tree, again one rank at a time.  A last pass over the data measures the covariance in the basis
found and turns it by what is left (Rayleigh-Ritz), which removes the rounding of all updates.

A vector costs time in proportion to the cube of its dimension; memory is a few square matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

GRID = 1024  # steps in a unit; sums of whole steps are exact, whatever the order of the rows
LARGEST = 2.0 ** 30  # entries beyond this do not count as finite
FAN = 32  # partial results that one task combines

TINY = 1e-14  # of the largest eigenvalue: smaller gaps and weights deflate
SPECTRUM = "part int, n long, sums binary, mean binary, values binary, basis binary"
SCATTER = "part int, n long, scatter binary"


# ---------------------------------------------------------------- one-rank updates


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising poles.

    Returned as the nearer pole's number and the distance from it, which keeps close roots apart.
    """
    k = len(poles)
    upper = np.r_[poles[1:], poles[-1] + weights.sum() * (1 + 1e-9)]
    middle = (poles + upper) / 2
    # The function rises between poles, so a root lies in the upper half if the middle is below zero.
    near = np.arange(k) + (1 + (weights / (poles - middle[:, None])).sum(1) < 0)
    near[-1] = k - 1
    here, there = poles - poles[near], upper - poles[near]
    low = np.where(here < 0, middle - upper, 0.0)
    high = np.where(here < 0, 0.0, np.where(np.arange(k) < k - 1, middle - poles, there))
    gaps, x, below = poles - poles[near][:, None], (low + high) / 2, np.tri(k, dtype=bool)
    for _ in range(40):
        apart = gaps - x[:, None]
        terms = weights / apart
        f, slopes = 1 + terms.sum(1), terms / apart
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        done = np.abs(f) <= 4e-15 * (1 + np.abs(terms).sum(1))
        if done.all():
            break
        # Match value and slope by a constant and one simple pole on either side, and take its root.
        left, right, psi = here - x, there - x, (slopes * below).sum(1)
        phi = slopes.sum(1) - psi
        c = f - left * psi - right * phi
        a = (left + right) * f - left * right * (psi + phi)
        b = left * right * f
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(all="ignore"):
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new[-1] = x[-1] + left[-1] + left[-1] ** 2 * psi[-1] / c[-1]  # nothing lies above the last root
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return near, x


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after ``weight * vector vector'`` is added, weight > 0."""
    z = basis.T @ vector
    total = weight * float(z @ z)
    if not total > 0:
        return values, basis
    limit = TINY * max(values[-1], total)
    # Equal eigenvalues leave their eigenvectors free: turn them so that one takes all of the vector.
    edges = np.flatnonzero(np.r_[True, np.diff(values) > limit, True])
    if len(edges) <= len(values):
        basis = basis.copy()
        for a, b in zip(edges[:-1], edges[1:]):
            size = float(np.linalg.norm(z[a:b]))
            if b - a > 1 and size > 0:
                mirror = z[a:b] / size
                mirror[-1] += 1.0 if mirror[-1] >= 0 else -1.0
                part = basis[:, a:b]
                basis[:, a:b] = part - np.outer(part @ mirror, mirror) * (2 / (mirror @ mirror))
                z[a:b] = z[a:b] - mirror * (2 * (mirror @ z[a:b]) / (mirror @ mirror))
                z[a:b - 1] = 0.0
    touched = np.flatnonzero(weight * z * z > limit * 1e-2)
    if not len(touched):
        return values, basis
    poles, z = values[touched], z[touched]
    near, apart = _secular_roots(poles, weight * z * z)
    # Distances root - pole.  Weights for which these roots are exact keep the new vectors at right angles.
    distance = (poles[near][:, None] - poles) + apart[:, None]
    between = poles[:, None] - poles  # [i, l]
    np.fill_diagonal(between, 1.0)
    ratio = distance / between.T  # [j, i]: (root j - pole i) / (pole j - pole i)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z)
    turn = exact / -distance
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    new_values, new_basis = values.copy(), basis.copy()
    new_values[touched] = poles[near] + apart
    new_basis[:, touched] = basis[:, touched] @ turn.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_basis[:, order]


@dataclass
class Spectrum:
    """Count, exact sums, mean, and the eigenvalues and eigenvectors of the scatter around the mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self.values, self.basis = add_rank_one(self.values, self.basis, x - self.mean, self.n / (self.n + 1))
        self.n, self.sums = self.n + 1, self.sums + x
        self.mean = self.sums / self.n

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            between = self.n * other.n / (self.n + other.n)
            self.values, self.basis = add_rank_one(self.values, self.basis, other.mean - self.mean, between)
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.values, self.basis = add_rank_one(self.values, self.basis, direction, float(value))
        self.n, self.sums = self.n + other.n, self.sums + other.sums
        self.mean = self.sums / max(self.n, 1)

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "n": pa.array([self.n], pa.int64()),
            **{name: [getattr(self, name).tobytes()] for name in ("sums", "mean", "values", "basis")}})

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        mean, values = np.frombuffer(row["mean"]), np.frombuffer(row["values"])
        return cls(row["n"], np.frombuffer(row["sums"], np.int64), mean, values, np.frombuffer(row["basis"]).reshape(len(mean), -1))


# ---------------------------------------------------------------- passes over the data


def _steps(vector: Column) -> Column:
    """A vector in whole steps of the grid, rounded down; null if it is null or has an entry that is not finite."""
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _tree(parts: DataFrame, combine, schema: str, name: str) -> dict | None:
    """Combine one row for each partition into one row, FAN at a time; None if there are none."""
    spark = parts.sparkSession
    while True:
        parts = materialize(parts, new_work_dir(spark, name))
        top = parts.agg(F.max("part"), F.count(F.lit(1))).first()
        if top[1] <= 1:
            return next((r.asDict() for r in parts.collect()), None)
        group = F.floor(F.col("part") / FAN).cast("int")
        parts = parts.withColumn("part", group).groupBy("part").applyInArrow(combine, schema)


def fit_spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all rows of ``vectors``, which has one column ``x`` with ``size`` whole numbers each."""

    def update(batches):
        seen = Spectrum.empty(size)
        for batch in batches:
            for x in _matrix(batch["x"], size):
                seen.add(x)
        if seen.n:
            yield seen.row(TaskContext.get().partitionId())

    def combine(rows: pa.Table) -> pa.Table:
        first, *others = [Spectrum.read(r) for r in rows.sort_by("n").to_pylist()[::-1]]
        for other in others:
            first.merge(other)
        return pa.Table.from_batches([first.row(rows["part"][0].as_py())])

    row = _tree(vectors.mapInArrow(update, SPECTRUM), combine, SPECTRUM, "spectra")
    return row and Spectrum.read(row)


def _covariance(rows: DataFrame, column: str, size: int, project=lambda x: x) -> np.ndarray:
    """Mean of the products of all pairs of ``size`` centred numbers, which ``project`` makes of ``column``."""

    def scatter(batches):
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            if batch.num_rows:
                x = project(_matrix(batch[column], len(batch[column][0])))
                total += x.T @ x
                n += len(x)
        if n:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "n": pa.array([n], pa.int64()), "scatter": [total.tobytes()]})

    def combine(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s) for s in parts["scatter"].to_pylist())
        return pa.table({"part": parts["part"][:1], "n": pa.array([sum(parts["n"].to_pylist())], pa.int64()), "scatter": [total.tobytes()]})

    row = _tree(rows.select(column).mapInArrow(scatter, SCATTER), combine, SCATTER, "scatter")
    return np.frombuffer(row["scatter"]).reshape(size, size) / row["n"]


def _squares(n: int, x: np.ndarray, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums)^2 over each row, exact; None where it does not fit 64 bits."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector: n, deviation, ``whitened`` (its leading components, by falling variance), ``explained``
    (each component's share of the variance) and identity_error.

    Vectors that are null or hold a null, infinite or not-a-number entry (or one of 2^30 or more) are left
    out; so are those whose length differs from the most common one.  Entries are rounded down to steps of
    1/1024.  n counts the vectors, deviation is the exact sum of (n * x - sum of all x)^2 in steps, null
    beyond 64 bits.  Components without variance, as in a table of equal vectors, are null.  identity_error
    is the largest difference between the covariance of ``whitened`` and the identity.  Null and repeated
    ids are kept as they are; other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)[vec_id]
    schema = f"id {kind}, n long, deviation long, whitened array<double>"
    rows = vectors.select(F.col(vec_id).alias("id"), _steps(F.col(vector)).alias("x")).where("x IS NOT NULL")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.where(F.size("x") == size)
    found = fit_spectrum(rows.select("x"), size) if size else None
    if found is None:
        empty = spark.createDataFrame([], schema).withColumnRenamed("id", vec_id)
        return empty.withColumns({"explained": F.array().cast("array<double>"), "identity_error": F.lit(None).cast("double")})
    n, sums, mean = found.n, found.sums, found.mean
    basis, _ = np.linalg.qr(found.basis[:, ::-1])
    left = _covariance(rows, "x", size, lambda x: (x - mean) @ basis)
    values, turn = np.linalg.eigh((left + left.T) / 2)
    values, axes = values[::-1], (basis @ turn)[:, ::-1]
    used = min(components, size)
    real = values[:used] > 1e-12 * max(values[0], 1e-300)
    scaled = axes[:, :used][:, real] / np.sqrt(values[:used][real])

    def project(batches):
        for batch in batches:
            x = _matrix(batch["x"], size)
            white = np.full((len(x), used), np.nan)
            white[:, real] = (x - mean) @ scaled
            flat = pa.array(white.ravel(), from_pandas=True)
            lists = pa.FixedSizeListArray.from_arrays(flat, used).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([n] * len(x), pa.int64()), pa.array(_squares(n, x, sums), pa.int64()), lists],
                names=["id", "n", "deviation", "whitened"])

    white = materialize(rows.mapInArrow(project, schema), new_work_dir(spark, "whitened"))
    error = None
    if real.any():
        again = _covariance(white, "whitened", int(real.sum()), lambda w: w[:, real])
        error = float(np.abs(again - np.eye(len(again))).max())
    total = values.clip(0).sum()
    explained = F.array(*(F.lit(float(v / total) if total > 0 else None).cast("double") for v in values[:used]))
    return white.withColumnRenamed("id", vec_id).withColumns({"explained": explained, "identity_error": F.lit(error).cast("double")})


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", "place").alias("explained"), "identity_error")
