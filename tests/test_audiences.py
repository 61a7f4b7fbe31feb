"""Similar audiences, current ratings and learned tastes on small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardframe.operators import audiences
from shardframe.operators.audiences import similar_audiences

PAIRS = "userid INT, movieid INT"
RATINGS = "userid INT, movieid INT, rating DOUBLE, ts BIGINT"


def _brute(rows, k):
    seen = {}
    for user, movie in rows:
        if user is not None and movie is not None:
            seen.setdefault(movie, set()).add(user)
    out = []
    for a, x in seen.items():
        near = sorted((-len(x & y) / len(x | y), -len(x & y), b) for b, y in seen.items() if b != a and x & y)
        out += [(a, i, b, -common, -share) for i, (share, common, b) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells,in_slice", [(1 << 22, 1 << 30), (90, 1 << 30), (90, 50), (1, 200)])
def test_similar_audiences(spark, monkeypatch, cells, in_slice):
    draw = random.Random(3)
    rows = [(u, int(draw.paretovariate(0.6)) % 30 * 7 - 20) for u in range(60) for _ in range(draw.randint(1, 12))]
    rows += [(1, m * 7 - 20) for m in range(30)] + [(None, 1), (2, None), (900, 5000)]
    monkeypatch.setattr(audiences, "CELLS", cells)
    monkeypatch.setattr(audiences, "SLICE", in_slice)
    found = similar_audiences(spark.createDataFrame(rows, PAIRS), "userid", "movieid", k=4)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 4)


def test_no_audience(spark):
    assert similar_audiences(spark.createDataFrame([], PAIRS), "userid", "movieid").count() == 0


def _current(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def test_large_users_are_sent_to_few_tiles(spark):
    items = spark.createDataFrame([(list(range(2000)),)] * 3, "items array<long>")
    sent = spark.sparkContext.broadcast((np.arange(2000), np.full(2000, 3)))
    sizes = audiences._tiles(items, sent, 5, 2).agg(F.sum(F.length("own")), F.sum(F.length("others"))).first()
    # Every item of a user goes to one tile of each set and one of each group, as four bytes.
    assert tuple(sizes) == (4 * 6000 * 2, 4 * 6000 * 5)
