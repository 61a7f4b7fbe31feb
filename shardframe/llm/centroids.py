"""Clusters of vectors around centroids, with exact whole-number distances.

All vectors are rotated onto their principal axes. The leading coordinates and the length of what
remains are stored beside each vector. For a vector and a centroid, the squared distance of their
leading coordinates plus the squared difference of their remainders is never more than their
squared distance. Centroids that this limit rules out are passed over; the others are measured
exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import lists, stored

#: Principal axes that are stored for each vector.
LEADING = 12
_whole = np.frompyfunc(int, 1, 1)


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Floats without a fraction as integers in which squared distances can't overflow."""
    largest = float(np.abs(values).max(initial=0))
    return values.astype(np.int64) if values.shape[-1] * (2 * largest) ** 2 < 2**62 else _whole(values)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _totals(table: DataFrame, columns: list[str], partial: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> dict[int, int | float]:
    """The sum of ``partial`` over all batches, by position; its size must not depend on the data."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = partial(batch)
                total = one if total is None else total + one
        if total is not None:
            values = pa.array(total) if kind == "double" else pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), values], ["at", "value"])

    sums = table.select(*columns).mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return {r.at: r.value for r in sums.collect()}


@dataclass
class Axes:
    """The mean of all vectors and their leading principal axes."""

    mean: np.ndarray
    axes: np.ndarray

    def seen(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of the rest."""
        moved = vectors - self.mean
        leading = moved @ self.axes
        return leading, np.sqrt(np.maximum((moved**2).sum(1) - (leading**2).sum(1), 0))


def principal_axes(vectors: DataFrame, width: int, leading: int = LEADING) -> Axes:
    """The axes along which all ``vectors`` spread most; only sums of a fixed size reach the driver."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(0), batch.num_rows)
        return np.concatenate([[float(len(x))], x.sum(0), (x.T @ x).reshape(-1)])

    sums = _totals(vectors, ["vector"], moments, "double")
    flat = np.array([sums[i] for i in range(1 + width + width * width)]) / sums[0]
    mean = flat[1 : width + 1]
    spread = flat[width + 1 :].reshape(width, width) - np.outer(mean, mean)
    return Axes(mean, np.linalg.eigh(spread)[1][:, ::-1][:, :leading])


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid (of equally near ones the first), and the squared distance."""
    places = centroids.astype(np.float64)
    to, other = axes.seen(places)
    limits = (rest[:, None] - other) ** 2
    for i in range(to.shape[1]):
        limits += (leading[:, i, None] - to[:, i]) ** 2
    # Rounding must not rule out a centroid that is as near as the best.
    limits -= 1e-9 * ((vectors**2).sum(1)[:, None] + (places**2).sum(1) + 2 * (axes.mean**2).sum() + 1)
    both = whole_numbers(np.concatenate([vectors, places]))
    exact, goals = both[: len(vectors)], both[len(vectors) :]
    cluster = limits.argmin(1)
    best = ((exact - goals[cluster]) ** 2).sum(1)
    for c in range(len(goals)):
        near = np.flatnonzero((limits[:, c] <= best.astype(np.float64)) & (cluster != c))
        if len(near):
            far = ((exact[near] - goals[c]) ** 2).sum(1)
            nearer = (far < best[near]) | ((far == best[near]) & (c < cluster[near]))
            cluster[near[nearer]], best[near[nearer]] = c, far[nearer]
    return cluster, best


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float, width: int) -> DataFrame:
    """``id`` and ``vector``, the floor of each component times ``scale``; other widths, nulls and non-finite components are left out."""

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    kept = df.filter((F.size(vector_col) == width) & F.forall(vector_col, finite))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * scale)
            if not np.isfinite(values).all():
                raise ValueError(f"a vector component times {scale} exceeds the range of doubles")
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(values, [width] * batch.num_rows)], ["id", "vector"])

    id_type = df.schema[id_col].dataType.simpleString()
    return kept.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(scaled, f"id {id_type}, vector array<double>")


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Every vector with its cluster and squared distance (id, cluster, distance), and the centroids.

    ``vectors`` are those of :func:`usable_vectors`. The first centroids are the vectors whose id
    has the smallest hash with ``seed``; of rows that share an id, the smaller vector comes first.
    Each round assigns all vectors, then moves every centroid that has some to the floor of their
    mean. A last assignment follows. Repeated rows count each time. With fewer vectors than
    ``clusters`` there are as many centroids as vectors; without any, both results are empty.
    A squared distance beyond 64 bits ends the job with an error.

    Only the centroids and sums of their size pass through the driver.
    """
    spark = vectors.sparkSession
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"
    rows = stored(vectors, "whole-vectors")
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    first = [r.vector for r in rows.orderBy(order, "vector").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], schema), []
    centroids, width = _whole(np.array(first)), len(first[0])
    axes = principal_axes(rows, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = axes.seen(_matrix(batch.column(1), batch.num_rows)) if batch.num_rows else (np.zeros(0), np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(leading.reshape(-1), [axes.axes.shape[1]] * batch.num_rows), pa.array(rest)], ["id", "vector", "leading", "rest"])

    table = stored(rows.mapInArrow(measure, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<double>, leading array<double>, rest double"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, goals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """vector, leading and rest are the last columns."""
        x = _matrix(batch.column(batch.num_columns - 3), batch.num_rows)
        return x, *nearest(x, _matrix(batch.column(batch.num_columns - 2), batch.num_rows), batch.column(batch.num_columns - 1).to_numpy(), goals, axes)

    for _ in range(rounds):

        def sums(batch: pa.RecordBatch, goals: np.ndarray = centroids) -> np.ndarray:
            x, cluster, _ = assigned(batch, goals)
            out = np.zeros((len(goals), width + 1), object)
            for c in np.unique(cluster):
                own = whole_numbers(x[cluster == c])
                out[c] = [*own.sum(0), len(own)]
            return out.reshape(-1)

        total = _totals(table, ["vector", "leading", "rest"], sums, "decimal(38,0)")
        moved = np.array([int(total[i]) for i in range(len(centroids) * (width + 1))], object).reshape(len(centroids), -1)
        centroids = np.array([[x // m[-1] for x in m[:-1]] if m[-1] else list(old) for m, old in zip(moved, centroids, strict=True)], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, centroids)
                if distance.max() >= 2**63:
                    raise ValueError("a squared distance exceeds 64 bits")
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))], ["id", "cluster", "distance"])

    return stored(table.mapInArrow(assign, schema), "clusters"), centroids.tolist()
