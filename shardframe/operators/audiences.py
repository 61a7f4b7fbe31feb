"""Items that share most of their users.

How many users two items share is counted in tiles: the items of one group against those of one
set. A tile gets, of every user, the items in its group and those in its set, so the rows sent grow
with the number of groups and sets and not with that of pairs. It counts one item at a time and
keeps only the best partners, so no pair of items is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardframe.session import new_run_dir

#: Items of users in one set, on average; a tile holds them.
SLICE = 1 << 24
#: Pairs of items that are worth one more group, and the groups of a large table.
CELLS, GROUPS = 1 << 22, 16
#: A user with one in so many items of a set is counted by a mask of all of them.
DENSE = 8
#: Every task holds a few numbers for each item, so their number has a limit.
MOST_ITEMS = 1 << 24


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and how long each list is."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, those of equal weight beside each other, which compresses well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """Positions of all values that may be among the ``k`` highest, ties included, but none of 0."""
    width = len(values) // (8 * k)
    if width > 1:
        # The k-th highest maximum of disjoint stretches is at most the k-th highest value.
        tops = values[: len(values) // width * width].reshape(-1, width).max(1)
        least = np.partition(tops, -k)[-k]
        return np.flatnonzero(values >= least) if least > 0 else np.flatnonzero(values)
    return np.flatnonzero(values)


def _tiles(users: DataFrame, sent: Broadcast, groups: int, sets: int) -> DataFrame:
    """What each tile gets of ``users`` (items): a few rows, each with packed lists of many users."""
    names = ["tile", "own", "own_sizes", "others", "sizes"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every tile the users' items in its group and in its set, as positions there, with their number by user."""
        for batch in batches:
            values, lengths = _lists(batch.column(0))
            places = np.searchsorted(sent.value[0], values)
            owner = np.repeat(np.arange(len(lengths)), lengths)

            def dealt(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
                chosen = [places % n == i for i in range(n)]
                return [(places[some] // n, np.bincount(owner[some], minlength=len(lengths))) for some in chosen]

            columns = [tuple(map(_packed, part)) for part in dealt(sets)]
            for i, part in enumerate(dealt(groups)):
                own = tuple(map(_packed, part))
                for j, other in enumerate(columns):
                    yield pa.RecordBatch.from_arrays([pa.array([i * sets + j], pa.int32()), *(pa.array([x], pa.binary()) for x in own + other)], names)

    return users.mapInArrow(route, "tile int, own binary, own_sizes binary, others binary, sizes binary")


def similar_audiences(ratings: DataFrame, user: str, item: str, k: int = 10) -> DataFrame:
    """The ``k`` items whose users overlap most with those of each item: item, place, similar, common, overlap.

    ``common`` is the number of users that both items have, ``overlap`` its share in the users of
    either. Items without a common user aren't similar. Ties go to more common users, then to the
    smaller item. Repeated rows change nothing; rows without an item or a user are left out. Items
    are whole numbers, at most ``MOST_ITEMS`` different ones; more end the job with an error.
    """
    spark = ratings.sparkSession
    path = f"{new_run_dir(spark, 'audiences')}/users"
    known = ratings.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    known.groupBy(F.col(user).alias("user")).agg(F.collect_set(F.col(item).cast("long")).alias("items")).write.parquet(path)
    users = spark.read.parquet(path)
    sizes = users.select(F.explode("items").alias("id")).groupBy("id").agg(F.count("*").alias("n")).limit(MOST_ITEMS + 1).toArrow()
    if sizes.num_rows > MOST_ITEMS:
        raise ValueError(f"{item} has more than {MOST_ITEMS} different values")
    order = np.argsort(sizes["id"].to_numpy())
    ids, audience = sizes["id"].to_numpy()[order], sizes["n"].to_numpy()[order]
    sets = 1 + int(audience.sum()) // SLICE
    groups = max(sets, min(GROUPS, 1 + len(ids) ** 2 // CELLS))
    sent = spark.sparkContext.broadcast((ids, audience))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best partners in the tile's set of each item in its group."""
        parts = [(tile, *map(_unpacked, row)) for batch in batches for tile, *row in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True)]
        if not parts:
            return
        group, second = divmod(parts[0][0], sets)
        own, own_sizes, others, sizes = (np.concatenate([part[c] for part in parts]) for c in range(1, 5))
        del parts
        ids, audience = sent.value
        near_ids, near_audience = ids[second::sets], audience[second::sets]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        masks = {}
        for user in np.flatnonzero(sizes * DENSE > len(near_ids)).tolist():
            masks[user] = np.zeros(len(near_ids), np.int8)
            masks[user][others[starts[user] : ends[user]]] = 1
        # The users of each item, one item after another.
        order = np.argsort(own, kind="stable")
        users = np.repeat(np.arange(len(own_sizes), dtype=np.int32), own_sizes)[order]
        found, edges = [], np.searchsorted(own[order], np.arange(len(ids[group::groups]) + 1))
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            item = i * groups + group
            few = [others[starts[u] : ends[u]] for u in users[a:b].tolist() if u not in masks]
            common = np.bincount(np.concatenate(few), minlength=len(near_ids)) if few else np.zeros(len(near_ids), np.int64)
            for u in users[a:b].tolist():
                if u in masks:
                    common += masks[u]
            if item % sets == second:
                common[item // sets] = 0
            share = common / (audience[item] + near_audience - common)
            high = _highest(share, k)
            high = high[np.lexsort((high, -common[high], -share[high]))][:k]
            found.append((np.full(len(high), ids[item]), near_ids[high], common[high], share[high]))
            if len(found) == 1000 or b == len(users):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["item", "similar", "common", "overlap"])
                found = []

    partners = _tiles(users.select("items"), sent, groups, sets).repartitionById(groups * sets, F.col("tile")).mapInArrow(count, "item long, similar long, common long, overlap double")
    best = Window.partitionBy("item").orderBy(F.desc("overlap"), F.desc("common"), "similar")
    return partners.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("item", "place", "similar", "common", "overlap")
