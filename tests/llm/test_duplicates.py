"""Near duplicates, repeated spans and repeated line chunks against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from corpus_pipeline import one_of_each_group
from shardframe.llm import repeated_spans, shingle_join
from shardframe.llm.components import components
from shardframe.llm.line_chunks import without_repeated_chunks
from shardframe.llm.repeated_spans import without_repeats
from shardframe.llm.shingle_join import Family, similar_groups
from tests.llm.conftest import texts, words

WORD = r"[^\x20\x09-\x0D]+"
LAST = 1 << 63


def _brute_groups(documents, percent=80):
    def shingles(text):
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    rows = [(i, shingles(t)) for i, t in documents]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for k, (i, _) in zip(group, rows, strict=True) if k == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g] if s else i) for (i, s), g in zip(rows, group, strict=True)), key=str)


def _found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_similar_groups(odd):
    assert _found(similar_groups(odd)) == _brute_groups(texts())


def test_a_family_in_parts_gives_the_same_groups(spark, monkeypatch):
    base = words(50, 60).split(" ")
    rows = [(i, " ".join(base[: 60 - i % 15] + words(100 + i, i % 4).split(" "))) for i in range(40)]
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", 300)
    assert _found(similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == _brute_groups(rows)


def test_an_id_with_a_text_and_without(spark):
    base = words(70, 60)
    rows = [(1, base), (2, base + " more"), (2, None), (2, " \n"), (3, None)]
    assert _found(similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == _brute_groups(rows)


def test_long_lists_are_probed():
    draw = np.random.default_rng(4)
    common = np.arange(150, dtype=np.uint64)
    sets = [np.union1d(draw.choice(common, 140, replace=False), draw.integers(1000, 9000, draw.integers(0, 25)).astype(np.uint64)) for _ in range(150)]
    family = Family(sets, 80)
    for x in range(0, 150, 10):
        near = [y for y, s in enumerate(sets) if 100 * len(np.intersect1d(sets[x], s)) >= 80 * len(np.union1d(sets[x], s))]
        assert family.partners(x).tolist() == near


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95)] + [(100, i) for i in range(101, 130)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: 1 for n in range(1, 41)} | {n: 90 for n in (90, 95, *range(100, 130))}


def _brute_repeats(documents, window=50):
    first = {}
    split = [(LAST if i is None else i, re.findall(WORD, t or "")) for i, t in documents]
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, LAST), i)
    out = []
    for (i, _), (order, w) in zip(documents, split, strict=True):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < order for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_repeated_spans(odd):
    assert _found(without_repeats(odd).select("doc_id", "n_words", "n_removed", "text")) == _brute_repeats(texts())


def test_a_shard_in_parts_removes_the_same(spark, monkeypatch):
    passage = words(60, 55)
    rows = [(i, f"{words(200 + i, 20)} {passage} {words(300 + i, 20)}") for i in range(25)]
    monkeypatch.setattr(repeated_spans, "SHARD_WORDS", 500)
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed", "text")
    assert _found(got) == _brute_repeats(rows)


def test_a_block_that_a_document_has_twice(spark):
    rows = []
    for k in range(0, 30, 3):
        known = words(1000 + k, 60)
        block = f"{words(1100 + k, 30)} {known} {words(1200 + k, 30)}"
        rows += [(k, f"{words(1300 + k, 40)} {known} {words(1400 + k, 40)}"), (k + 1, f"{block} {words(1500 + k, 80)} {block}")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed", "text")
    assert _found(got) == _brute_repeats(rows)


def test_a_phrase_that_the_first_document_has_in_two_contexts(spark):
    rows = []
    for k in range(0, 120, 2):
        phrase = words(3000 + k, 40)
        contexts = [f"{words(4000 + 2 * k + c, 12)} {phrase} {words(5000 + 2 * k + c, 12)}" for c in range(2)]
        rows += [(k, f"{contexts[0]} {words(6000 + k, 60)} {contexts[1]}"), (k + 1, f"{words(7000 + k, 30)} {contexts[k // 2 % 2]} {words(8000 + k, 30)}")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed", "text")
    assert _found(got) == _brute_repeats(rows)


def _full_lines(text):
    return [line for line in (text or "").split("\n") if line.strip()]


def _brute_lines(documents):
    """For each (id, text) the lines that stay, without the blank ones: no run of five that an earlier text has."""
    first, out = {}, {}
    for i, text in sorted({(LAST if i is None else i, t or "") for i, t in documents}, key=lambda r: r[0]):
        lines, gone = _full_lines(text), set()
        for n in range(len(lines) - 4):
            run = tuple(lines[n : n + 5])
            if first.setdefault(run, (i, text)) != (i, text):
                gone |= set(range(n, n + 5))
        out[i, text] = [line for n, line in enumerate(lines) if n not in gone]
    return out


def _left(spark, rows):
    found = without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {r.doc_id: r.text for r in found}


def test_repeated_chunks(odd):
    want = {(i, len(t)): lines for (i, t), lines in _brute_lines(texts()).items()}
    rows = without_repeated_chunks(odd).collect()
    assert len(rows) == len(texts())
    before = {(i, len(t or "")): t for i, t in texts()}
    for r in rows:
        assert _full_lines(r.text) == want[LAST if r.doc_id is None else r.doc_id, r.n_chars]
        assert (r.removed is None) == (r.text == before[r.doc_id, r.n_chars])
    shifted = dict(texts())[18]  # one line more than the document before it
    assert next(r.text for r in rows if r.doc_id == 18) == shifted.split("\n")[0] + "\n"


def test_shared_passages_go_whole(spark):
    rows = []
    for k in range(0, 600, 3):
        passage = "\n".join(words(9000 + 20 * k + j, 6) for j in range(3 + k % 10))
        own = [words(200_000 + 10 * k + j, 6) for j in range(4)]
        rows += [(k, f"{own[0]}\n{passage}\n{own[1]}"), (k + 1, f"{own[2]}\n\n{passage}\n\n{own[3]}"), (k + 2, f"\n{own[0]}\n{passage}\n{own[1]}\n\n")]
    got = _left(spark, [*rows, (900, None)])
    assert {i: _full_lines(t) for i, t in got.items() if i < 900} == {i: lines for (i, _), lines in _brute_lines(rows).items()}
    assert all(got[k + 2] == "" for k in range(6, 600, 30)) and got[900] is None


def test_code_that_shares_idioms_stays_as_it_is(spark):
    # Made-up functions with the same endings, and short lines that many files have.
    ends = "    except ValueError:\n        return None\n    return found"
    rows = [(i, f"def f{i}(x):\n    try:\n        found = g{i}(x)\n{ends}\n" + "}\n" * 6) for i in range(40)]
    assert _left(spark, rows) == dict(rows)


def test_a_passage_that_one_text_repeats(spark):
    passage = "\n".join(words(700 + j, 6) for j in range(9))
    rows = [(1, f"{words(1, 6)}\n{passage}\n{words(2, 6)}\n{passage}\n{words(3, 6)}"), (2, (words(4, 9) + "\n") * 12)]
    got = _left(spark, rows)
    assert got[1] == f"{words(1, 6)}\n{passage}\n{words(2, 6)}\n{words(3, 6)}"
    assert set(_full_lines(got[2])) == {words(4, 9)}


def test_columns_of_any_name_stay(spark):
    rows = [(i, "\n".join(words(j, 9) for j in range(8)), "x", "y", "z") for i in (1, 2)]
    found = without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, _id string, _KEY string, removed string")).orderBy("doc_id").collect()
    assert [(r["_id"], r["_KEY"], r.text == "") for r in found] == [("x", "y", False), ("x", "y", True)]


def test_one_of_each_group_without_ids(spark):
    a, b = words(80, 60), words(81, 60)
    rows = [(1, a), (None, a), (None, a + " more"), (None, b), (None, b), (2, words(82, 60))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    assert _found(one_of_each_group(spark, docs, "").select("doc_id", "text")) == sorted([rows[0], rows[3], rows[5]], key=str)


@pytest.mark.parametrize("operator", [similar_groups, without_repeats, without_repeated_chunks])
def test_empty_tables(empty, operator):
    assert operator(empty).count() == 0
