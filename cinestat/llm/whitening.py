"""Whitened embeddings: projections on the main directions, scaled to variance one.

Embedding tables hold many equal vectors, more so once entries are rounded to
steps.  Equal vectors are grouped first; the covariance is fitted to the
distinct ones, each weighted by its number of copies (or by one, so that a
text copied a million times does not bend the directions towards itself).
Each distinct vector is whitened once and the result joined back to its rows.

A task adds up its own rows, so what is shuffled and sent to the driver
depends on the vectors' length, not on their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.vectors import matrix
from cinestat.sources.staging import stage, staged

# Rows of a matrix to add up: (vector length, vectors, weights) -> one-dimensional arrays.
Terms = Callable[[int, np.ndarray, np.ndarray], list[np.ndarray]]


def sums(rows: DataFrame, terms: Terms, kind: type) -> dict[int, list[np.ndarray]]:
    """``terms`` summed over ``rows`` (``size``, ``vector``, ``weight``), for
    each size; each of their arrays is added up by a task of its own."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            sizes, weights = (batch.column(k).to_numpy() for k in (0, 2))
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                found = terms(size, matrix(batch.column(1).take(pa.array(own)), kind), weights[own])
                total[size] = [a + b for a, b in zip(total[size], found)] if size in total else found
        salt = TaskContext.get().partitionId() % 64
        records = [(size, k, salt, part.astype(kind).tobytes()) for size, parts in total.items() for k, part in enumerate(parts)]
        columns = zip(*records) if records else [[]] * 4
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["size", "part", "salt", "values"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_py(), kind) for values in table.column("values"))
        return table.slice(0, 1).set_column(3, "values", pa.array([total.tobytes()], pa.binary()))

    schema = "size int, part int, salt int, values binary"
    parts = rows.select("size", "vector", "weight").mapInArrow(of_task, schema)
    for keys in (["size", "part", "salt"], ["size", "part"]):
        parts = parts.groupBy(*keys).applyInArrow(add, schema)
    found = defaultdict(list)
    for row in sorted(parts.collect(), key=lambda r: (r["size"], r["part"])):  # one row for each row of a covariance
        found[row["size"]].append(np.frombuffer(row["values"], kind))
    return dict(found)


def covariances(rows: DataFrame, totals: dict[int, tuple[float, np.ndarray]]) -> dict[int, np.ndarray]:
    """The covariance for each size, given its weight and sums; vectors are
    centred before they are multiplied."""

    def products(size: int, x: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        n, total = totals[size]
        centred = x - total / n
        return list((centred * weights[:, None]).T @ centred)

    return {size: np.array(found) / totals[size][0] for size, found in sums(rows, products, np.float64).items()}


def totals_of(rows: DataFrame, kind: type) -> dict[int, tuple[float, np.ndarray]]:
    """The weight and the weighted sums of the vectors of each size."""
    found = sums(rows, lambda _, x, weights: [np.array([weights.sum()]), weights @ x], kind)
    return {size: (n.item(), total) for size, (n, total) in found.items()}


class Directions:
    """The main directions of vectors of one length."""

    def __init__(self, n: int, total: np.ndarray, covariance: np.ndarray, components: int):
        self.n, self.total = n, total
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        largest = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0) if len(vectors) else vectors
        self.vectors = vectors * np.where(largest < 0, -1, 1)
        # A direction along which nothing but rounding errors vary has no scale.
        varies = values > 1e-12 * max(values[0], 1e-300) if len(values) else np.zeros(0, bool)
        self.scale = np.where(varies, np.sqrt(np.where(varies, values, 1)), np.nan)
        trace = covariance.trace()
        self.explained = np.where(varies, values, 0) / trace if trace > 0 else np.zeros(len(values))

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.apart(x) / self.n) @ self.vectors / self.scale

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's difference from the mean, in whole numbers."""
        return self.n * x - self.total

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared length of ``apart``; None beyond 64 bits."""
        apart = self.apart(x)
        if float(np.abs(apart).max(initial=0)) ** 2 * max(1, x.shape[1]) < 2 ** 62:
            return (apart * apart).sum(1).tolist()
        exact = [sum(v * v for v in row) for row in apart.tolist()]
        return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = 8, *, weigh_copies: bool = True, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``
    for each row and each of the first ``components`` directions.

    Vectors are arrays of integers (``vectors.in_steps`` makes them).
    Directions are numbered from 1 by falling variance; ``explained`` is their
    share of all variance, ``n`` the fit's weight, ``deviation`` the squared
    length of n * vector - sum over the fit (null beyond 64 bits), and
    ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity.

    Rows without a vector or with a null entry are left out.  Vectors of
    different lengths are fitted apart.  A direction without variance, as
    where all vectors are equal, has a null ``whitened``.  Ids may be null or
    repeated.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<long>")
    # 128 bits stand for a vector wherever rows are grouped or joined.
    rows = (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where("vector is not null and forall(vector, x -> x is not null)")
            .select("id", "vector", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g")))
    copies = F.count("*") if weigh_copies else F.lit(1).cast("long")
    with staged(rows.groupBy("h", "g").agg(F.first("vector").alias("vector"), copies.alias("weight"))
                .withColumn("size", F.size("vector")), "distinct-vectors") as distinct:
        totals = totals_of(distinct, np.int64)
        fits = {size: Directions(*totals[size], covariance, components) for size, covariance in covariances(distinct, totals).items()}
        shared = spark.sparkContext.broadcast(fits)  # a few numbers for each entry of a vector

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column("size").to_numpy()
                for size in np.unique(sizes).tolist():
                    own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    x, fit = matrix(own.column("vector")), shared.value.get(size)
                    white = fit.whitened(x) if fit else np.zeros((len(x), 0))
                    deviations = fit.deviations(x) if fit else [0] * len(x)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("h"), own.column("g"), own.column("weight"), own.column("size"),
                         pa.array(deviations, pa.int64()), pa.array(white.tolist(), pa.list_(pa.float64()))],
                        names=["h", "g", "weight", "size", "deviation", "vector"])

        white = stage(distinct.mapInArrow(apply, "h long, g long, weight long, size int, deviation long, vector array<double>"), "whitened")
    means = totals_of(white, np.float64)
    fitted = []
    for size, covariance in covariances(white, means).items():
        fit = fits[size]
        varies = np.flatnonzero(np.isfinite(fit.scale))
        error = np.abs(covariance[np.ix_(varies, varies)] - np.eye(len(varies))).max(initial=0)
        fitted.append((size, fit.n, float(error), fit.explained.tolist()))
    summary = spark.createDataFrame(fitted, "size int, n long, identity_error double, shares array<double>")
    known = white.join(F.broadcast(summary), "size")  # one row for each length of vectors
    # Both sides are shuffled plainly, so the rows of a very common vector are split over tasks.
    return (rows.select("id", "h", "g").join(known, ["h", "g"])
            .select("id", "n", "deviation", "identity_error", "shares", F.posexplode("vector").alias("at", "value"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.nanvl("value", F.lit(None)).alias("whitened"), F.col("shares")[F.col("at")].alias("explained"),
                    "identity_error"))
