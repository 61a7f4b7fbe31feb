"""Repaired conversations against every possible edit of short ones. All turns are made up."""

from __future__ import annotations

import random
import re
from itertools import groupby

import pytest

from shardframe.llm import conversations
from shardframe.llm.conversations import BLANK, DUPLICATE, TRUNCATED, Repair, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(rows):
    """(cost, letters, roles) of the best edits of (role initial, fault) rows, by trying all that may matter."""
    open_, bound = [(0, "", "")], 5 * 3 + 7 * len(rows)
    for role, fault in [*rows, (None, None)]:
        grown = []
        for cost, letters, out in open_:
            for inserted in ["", *(["u", "a", "ua", "au"])]:
                c, w, o = cost + 5 * len(inserted), letters + "I" * len(inserted), out + inserted
                if role is None:
                    grown.append((c, w, o))
                    continue
                grown.append((c + 2, w + "D", o))
                if fault not in (BLANK, DUPLICATE):
                    extra = 5 if fault == TRUNCATED else 0
                    grown += [(c + extra, w + "K", o + role), *((c + extra + 1, w + "R", o + r) for r in "ua")]
        legal = [g for g in grown if g[0] <= bound and re.fullmatch(r"s?(ua)*u?", g[2])]
        # Longer histories that end alike can't do better than the best of their kind.
        best = {}
        for g in legal:
            kind = (g[2] == "", g[2][-1:])
            best.setdefault(kind, []).append(g)
        open_ = [g for some in best.values() for g in sorted(some)[:40]]
    return min(g for g in open_ if SOUND.fullmatch(g[2]))


def _code(role, fault):
    return "sua".find(role) % 4 * 3 + {None: 0, TRUNCATED: 1}.get(fault, 2)


def test_every_kind_of_short_conversation():
    draw = random.Random(3)
    for n in range(400):
        rows = [(draw.choice("suax" if n % 2 else "ua"), draw.choice([None, None, TRUNCATED, DUPLICATE])) for _ in range(draw.randint(0, 12))]
        search, letters = Repair(), []
        search.look = 0
        for row in rows:
            search.add(_code(*row))
            search.look = 0
            letters += search.final()
        rest, end = search.close()
        assert "".join([*letters, *rest, end]) == _cheapest(rows)[1], rows


def test_open_edits_stay_few():
    search, most = Repair(), 0
    for i in range(20_000):
        search.add(_code("ua"[i % 2], TRUNCATED if i % 97 == 0 else None))
        search.final()
        most = max(most, search.rows - search.settled)
    assert most < 200


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = (text or "").rstrip(" \t\n\x0b\f\r")
        out.append(BLANK if not bare else DUPLICATE if (role, text) in seen else None if bare[-1] in ".!?" else TRUNCATED)
        seen.add((role, text))
    return out


def _made_up(seed, n):
    draw = random.Random(seed)
    return [(draw.choice([None, *range(n)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), draw.choice([f"turn {i}.", f"turn {i}", "Yes.", "Yes.", " \n", None, "é?"])) for i in range(n)]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_turns(spark, batch, monkeypatch):
    monkeypatch.setattr(conversations, "_SHORT", 5)
    talks = {i: _made_up(i, i % 13) for i in range(60)} | {None: _made_up(99, 5), 1000: [(i, "assistant", f"turn {i}.") for i in range(300)]}
    df = spark.createDataFrame([(c, *r, "x") for c, rows in talks.items() for r in rows], "conv_id long, turn int, role string, text string, edit string").repartition(6)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repaired_turns(df).coalesce(1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    got = {c: list(edits) for c, edits in groupby(found, key=lambda r: r.conv_id)}
    assert set(got) == {c for c, rows in talks.items() if rows} and sum(map(len, got.values())) == len(found)

    def order(row):
        return tuple((x is not None, x) for x in row)

    for c, edits in got.items():
        rows = sorted(talks[c], key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
        faults = _faults(rows)
        left = [r for r in edits if r.edit != "I"]
        assert [(r.turn, r.was, r.fault) for r in left] == [(t, role, f) for (t, role, _), f in zip(rows, faults, strict=True)]
        assert SOUND.fullmatch("".join(r.role[0] for r in edits if r.edit != "D"))
        if len(rows) < 14:
            assert "".join(r.edit for r in edits) == _cheapest([((role or "-")[:1] or "-", f) for (_, role, _), f in zip(rows, faults, strict=True)])[1]
        assert all(r.text == "" and r.turn is None and r.was is None for r in edits if r.edit == "I")
        assert all(r.role == r.was for r in edits if r.edit == "K")


def test_no_conversations(spark):
    assert repaired_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
