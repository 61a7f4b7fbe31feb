"""Exact search for the vectors of largest inner product, with a table of pivot distances.

For any pivot p the triangle inequality gives |x - q| >= |d(x, p) - d(q, p)|. The largest such
bound over all pivots limits the inner product from above, because
2 x.q = |x|^2 + |q|^2 - |x - q|^2. Candidates are scored in the order of that limit, and a
query stops as soon as no limit reaches its k-th best score. No pair is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardframe.llm.batches import stored
from shardframe.session import new_run_dir

#: A component from this size on has no 64-bit form.
_TOO_LARGE = 2.0**62
_STEP = 256


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of each component x, taken as a double.

    Left out are rows without an id or a vector, and vectors holding a null or a non-finite
    component. A component that is too large for 64 bits ends the job with an error.
    """

    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error(F.lit(f"a vector component times {scale} exceeds 64 bits")).cast("long")
        return F.when(F.abs(scaled) < _TOO_LARGE, F.floor(scaled)).otherwise(too_large)

    vector = F.col(vector_col)
    kept = df.filter(F.col(id_col).isNotNull() & vector.isNotNull() & F.forall(vector, usable))
    return kept.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, whole).alias("vector"))


def pivots_of(vectors: DataFrame, n: int, sample: int = 2000) -> np.ndarray:
    """``n`` vectors far from each other, picked greedily from a hash-ordered sample of rows."""
    rows = np.array([r.vector for r in vectors.orderBy(F.xxhash64("id"), "vector").limit(sample).collect()], np.float64)
    chosen, far = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(n, len(rows)):
        far = np.minimum(far, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return rows[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], 1)


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _merged(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of distinct (score, id) pairs; equal scores go to the smaller id."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    return scores[new][:k], ids[new][:k]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 24, block: int = 4096) -> DataFrame:
    """For each query its ``k`` best rows of ``vectors``: query_id, rank, id, score.

    Both inputs have the columns of :func:`whole_vectors`. Shorter vectors count as padded with
    zeros. A query's own id is no candidate. Rows that repeat an id and a vector count once; a
    query id with several vectors is answered for the smallest. Without rows or queries the
    result is empty.

    The pivot distances are computed once and stored with the vectors. Queries are sent to the
    executors in blocks of about ``block``. The results of a block are written and its broadcast
    is released before the next one starts, so neither the driver nor a broadcast grows with the
    data. Each task returns at most ``k`` rows a query. A score beyond 64 bits is an error.
    """
    spark = vectors.sparkSession
    schema = "query_id long, id long, score long"
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    n_queries = queries.select("id").distinct().count()
    if not width or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")

    def padded(df: DataFrame) -> DataFrame:
        return df.select("id", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("vector"))

    rows = padded(vectors)
    ends = pivots_of(rows, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _distances(_matrix(batch.column(1), batch.num_rows).astype(np.float64), ends)
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(ends)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(far.reshape(-1)))], ["id", "vector", "distances"])

    table = stored(rows.mapInArrow(measure, "id long, vector array<long>, distances array<double>"), "pivot-table")
    asked = stored(padded(queries).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    blocks = -(-n_queries // block)
    folder = f"{new_run_dir(spark, 'nearest')}/rows"
    for i in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).collect()
        if part:
            sent = spark.sparkContext.broadcast((np.array([r.id for r in part], np.int64), np.array([r.vector for r in part], np.int64), ends))
            table.mapInArrow(lambda batches, sent=sent: _search(batches, *sent.value, k), schema).write.mode("append").parquet(folder)
            sent.destroy()
    found = spark.read.schema(schema).parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _in_64_bits(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object and max(map(abs, scores)) >= 2**63:
        raise ValueError("a score exceeds 64 bits")
    return scores.astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    largest = queries.shape[1] * float(np.abs(queries).max(initial=1))
    to_pivots = _distances(queries.astype(np.float64), pivots)
    squares = (queries.astype(np.float64) ** 2).sum(1)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), n)
        # Doubles are exact and fast for small scores. Only very large ones need Python's integers.
        score = largest * float(np.abs(vectors).max(initial=1))
        exact = np.float64 if score < 2**53 else np.int64 if score < 2**62 else object
        vectors, asked = vectors.astype(exact), queries.astype(exact)
        table = np.ascontiguousarray(_matrix(batch.column(2), n).T)
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        for q, own in enumerate(query_ids):
            gap = np.abs(table[0] - to_pivots[q, 0])
            for p in range(1, len(table)):
                np.maximum(gap, np.abs(table[p] - to_pivots[q, p]), out=gap)
            total = norms + squares[q]
            limit = (total - gap * gap) / 2 + total * 1e-9 + 1  # rounding must not hide a tie
            limit[ids == own] = -np.inf
            scores, names = best[q]
            least = scores[-1] if len(scores) == k else -np.inf
            order = np.flatnonzero((limit >= least) & (limit > -np.inf))
            order = order[np.argsort(-limit[order])]
            for at in range(0, len(order), _STEP):
                some = order[at : at + _STEP]
                if len(scores) == k and limit[some[0]] < scores[-1]:
                    break
                scores, names = _merged(np.concatenate([scores, _in_64_bits(vectors[some] @ asked[q])]), np.concatenate([names, ids[some]]), k)
            best[q] = scores, names
    owners = np.repeat(query_ids, [len(s) for s, _ in best])
    yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate([n for _, n in best])), pa.array(np.concatenate([s for s, _ in best]))], ["query_id", "id", "score"])
