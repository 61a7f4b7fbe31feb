"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shardframe.llm import exact_copies
from shardframe.llm.exact_copies import with_copies, without_copies
from tests.llm.conftest import texts, words


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _brute(documents):
    groups = {}
    for i, t in documents:
        groups.setdefault(_plain(t), []).append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[_plain(t)], len(groups[_plain(t)]), i == keep[_plain(t)]) for i, t in documents), key=str)


@pytest.mark.parametrize("hot", [1000, 3])
def test_copies(spark, odd, hot, monkeypatch):
    monkeypatch.setattr(exact_copies, "_HOT", hot)
    long = "x" * 200
    more = [(100 + i, long + "abc"[i % 3] + " " * (1 + i % 2) + "\t" * (i % 3) + "end") for i in range(30)] + [(200, " "), (201, "\n"), (202, "  "), (203, "\xa0")]
    got = with_copies(odd).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(texts())
    got = with_copies(spark.createDataFrame(more, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(more)


def test_one_row_of_each_text_stays(odd, empty):
    left = without_copies(odd)
    assert left.columns == odd.columns
    assert sorted(_plain(r.text) for r in left.collect()) == sorted({_plain(t) for _, t in texts()})
    assert with_copies(empty).count() == without_copies(empty).count() == 0


def test_columns_stay_whatever_their_names(spark):
    names = ["_whole", "_Length", "_group", "_again", "_bits", "word", "kept"]
    df = spark.createDataFrame([(1, words(1, 5), *"abcdefg"), (2, words(1, 5), *"hijklmn")], f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    got = with_copies(df).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True, False] and [r["_whole"] + r["_Length"] + r["_bits"] + r["word"] for r in got] == ["abef", "hilm"]
    assert "Python" not in with_copies(df).withColumn("n", F.lit(1))._jdf.queryExecution().toString()
