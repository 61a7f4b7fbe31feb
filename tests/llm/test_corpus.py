"""Search, shards, packing, mixing, languages, fingerprints and personal data on small rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from shardframe.llm.disclosure import PATTERNS, listed, sanitised
from shardframe.llm.fingerprints import lexicon, stability
from shardframe.llm.language import UNKNOWN, learn_languages, with_language
from shardframe.llm.mixing import mixed_to_targets, repeated_texts, routed, targets, word_count
from shardframe.llm.packing import ByteBpe, packed, placed
from shardframe.llm.pivot_search import exact_top_k, whole_vectors
from shardframe.llm.sharding import jump, sharded
from shardframe.llm.words import text_bytes
from tests.llm.conftest import texts, words

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_exact_top_k_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6), (7, rows[7][1]), (304, [9.0, 9.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    vectors = whole_vectors(df, "vec_id", "embedding", 4)
    got = {}
    for r in exact_top_k(vectors, vectors.filter("id % 50 = 0"), k=10, pivots=5, block=2).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    kept = dict(rows) | {304: [9.0, 9.0, 0, 0, 0, 0]}
    whole = {i: np.floor(4 * np.array(v)).astype(int) for i, v in kept.items()}
    want = {q: sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10] for q in range(0, 301, 50) if q in whole}
    assert {q: [(i, s) for _, i, s in sorted(x)] for q, x in got.items()} == {q: [(i, -s) for s, i in x] for q, x in want.items()}
    assert exact_top_k(vectors.limit(0), vectors).count() == exact_top_k(vectors, vectors.limit(0)).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [float(i), 1.0]) for i in range(200)] + [(300, [70_000.0, 0.0]), (301, [2.0**40, -1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "id long, v array<double>").repartition(3), "id", "v", 1024)
    got = [(r.id, r.score) for r in exact_top_k(vectors, vectors.filter("id = 7"), k=3, pivots=4).orderBy("rank").collect()]
    assert got == [(i, sum(int(1024 * x) * int(1024 * y) for x, y in zip(v, [7, 1], strict=True))) for i, v in (rows[-1], rows[-2], rows[-3])]
    for too_large in (2.0**40, 1e300):
        with pytest.raises(Exception, match="64 bits"):
            more = spark.createDataFrame([(1, [too_large, 0.0]), (2, [too_large, 1.0])], "id long, v array<double>")
            exact_top_k(whole_vectors(more, "id", "v", 1024), whole_vectors(more, "id", "v", 1024)).collect()


def test_jump_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for n in (1, 2, 7, 24):
        before, after = jump(keys, n), jump(keys, n + 1)
        moved = before != after
        assert (after[moved] == n).all() and abs(moved.mean() - 1 / (n + 1)) < 0.02
        assert np.bincount(before, minlength=n).min() > 0.8 * len(keys) / n


def test_shards_are_numbered_without_gaps(spark, odd, empty, monkeypatch):
    monkeypatch.setattr("shardframe.llm.sharding.GROUP_ROWS", 40)
    df = spark.range(1000).select((F.col("id") % 700).alias("doc_id"), F.lit("x").alias("slot"))
    rows = sharded(df, "doc_id", 5).collect()
    for s in range(5):
        own = sorted(r.slot for r in rows if r.shard == s)
        assert own == list(range(len(own)))
    assert sharded(odd, "doc_id", 3).count() == len(texts()) and sharded(empty, "doc_id", 3).count() == 0


def test_packing_round_trip(odd, empty):
    coder = Tokenizer.from_file(BPE)
    pieces = packed(odd, BPE).collect()
    found, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: r.start):
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in texts():
        if [x for x, _ in texts()].count(i) == 1:
            assert found[i] == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert packed(empty, BPE).count() == 0


def test_special_tokens_in_a_text():
    coder, fast = Tokenizer.from_file(BPE), ByteBpe(Path(BPE).read_text(encoding="utf-8"))
    for text in ("end <|endoftext|> here", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b", "<|endoftext", " <|endoftext|>é"):
        assert fast.ids(text).tolist() == coder.encode(text, add_special_tokens=False).ids


def test_placement_covers_everything_and_evens_out_cost():
    lengths = np.random.default_rng(3).integers(1, 3000, 400)
    pieces = placed(lengths, 1024)
    assert np.bincount([p[0] for p in pieces], [p[2] for p in pieces]).tolist() == lengths.tolist()
    assert max(p[3] for p in pieces) + 1 - lengths.sum() / 1024 < 1


def test_targets_and_flow():
    assert targets({"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 9}, 3) == {"a": 30, "b": 120, "c": 60, "d": 0}
    # Words in both sources are routed where they are needed; nothing is repeated without need.
    assert routed({("a",): 10, ("a", "b"): 50, ("b",): 40}, {"a": 55, "b": 45}, 3) == {("a",): 10, ("a", "b"): 50, ("b",): 40}
    assert routed({("a",): 10}, {"a": 25}, 3) == {("a",): 25}


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(i, words(i, 1 + i * 7 % 50), "abc"[i % 3] if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mix = mixed_to_targets(df, word_count(F.col("text")), F.array("source"), (5, 2, 1)).cache()
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("n"), F.first("source_size").alias("all")).collect():
        assert abs(r.taken - r.target) <= 1 and r.n == r["all"]
    assert mix.filter("taken > 3 * size").count() == 0
    again = mixed_to_targets(df.repartition(2), word_count(F.col("text")), F.array("source"), (5, 2, 1))
    assert sorted(map(tuple, again.select("doc_id", "taken").collect())) == sorted(map(tuple, mix.select("doc_id", "taken").collect()))
    copies = repeated_texts(mix, ["text"]).agg(F.sum(word_count(F.col("text")))).first()[0]
    assert copies == mix.agg(F.sum("taken")).first()[0]
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in texts())
    assert mixed_to_targets(odd, word_count(F.col("text")), F.array("source"), (5, 2, 1)).agg(F.sum("size")).first()[0] == total
    assert mixed_to_targets(empty, word_count(F.col("text")), F.array("source"), (5, 2, 1)).count() == 0


def test_languages_on_held_out_text(spark, odd, empty):
    # Two made-up languages that differ in their syllables.
    draw, parts = np.random.default_rng(5), {"x": ["ba", "ko", "mi", "tu"], "y": ["ost", "ein", "urr", "ba"]}
    rows = [(i, " ".join("".join(draw.choice(parts[k], 3)) for _ in range(12)), k) for i in range(120) for k in "xy"]
    df = spark.createDataFrame([(2 * i + (k == "y"), t, k) for i, t, k in rows], "id long, text string, lang string")
    model = learn_languages(df.filter("id < 160"))
    found = with_language(df.filter("id >= 160"), model)
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    got = with_language(odd, model)
    assert got.count() == len(texts()) and got.filter("score < 0 or score > 1").count() == 0
    assert got.filter("text is null or trim(text) = ''").filter(F.col("lang_pred") != UNKNOWN).count() == 0
    assert with_language(odd, learn_languages(df.limit(0))).filter(F.col("lang_pred") != UNKNOWN).count() == 0
    assert with_language(empty, model).count() == 0


def test_short_texts_take_little_memory(spark):
    # Two made-up languages that differ in their syllables.
    model = learn_languages(spark.createDataFrame([(1, "bado kuni bado", "x"), (2, "sel\u00efm trop", "y")], "id INT, text STRING, lang STRING"))
    short = ["kuni bado", "", "trop" * 200, "sel\u00efm"] * 8000
    data, first = text_bytes(pa.array(short[:4]))
    alone = model.phrases(data, first)
    data, first = text_bytes(pa.array([t for t in short if len(t) < 20]))
    tracemalloc.start()
    counts = model.phrases(data, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6 and (counts == np.tile(alone[[0, 1, 3]], (8000, 1))).all()


def test_a_wrong_language_label_is_replaced(spark):
    # Two made-up languages that differ in their syllables. The document with the wrong label is in no sample.
    draw, parts = np.random.default_rng(6), {"x": ["ba", "ko", "mi", "tu"], "y": ["ost", "ein", "urr", "ba"]}
    last = spark.range(240).orderBy(F.xxhash64("id").desc()).first().id
    rows = [(i, " ".join("".join(draw.choice(parts["xy"[i % 2]], 3)) for _ in range(12)), "xy"[(i + (i == last)) % 2], "web", 9) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    assert {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}[last] == "xy"[last % 2]


def test_fingerprints_against_the_next_document(spark, odd, empty, monkeypatch):
    monkeypatch.setattr("shardframe.llm.fingerprints.STRETCH", 80)
    rows = [(i * 3, words(i % 290, 30 + i % 70)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: r for r in stability(df, lexicon(df)).collect()}
    for k, (i, text) in enumerate(rows):
        after, cut = rows[(k + 1) % len(rows)][1], len(text) // 4
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert np.mean([r.near_edited for r in got.values()]) > 0.3 > 0.05 > np.mean([r.near_next for r in got.values()])
    assert got[0].fingerprint != got[3].fingerprint
    found = stability(odd, lexicon(odd)).collect()
    assert len(found) == len(texts()) and len({r.fingerprint for r in found if r.doc_id == 5}) == 1
    assert stability(empty, lexicon(empty)).count() == 0


# Made-up personal data, with matches that fail their check.
PRIVATE = [
    "write to a.b+c@mail.example.com_x@y.zz, or ana@localhost",
    "é😀 10.0.0.255 and 1.2.3.4.5.6.7.8 but not 300.1.1.1 or 010.1.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111",
    "call +1 (415) 555-0100 or +12 34; ++49 30 1234567.",
    "9" * 30_000, "1 " * 3000, "a@" * 2000, "", None, "x.y@z.com " * 700,
]


def _base(text):
    raw = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()][::-1]
        luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    spans = [(m.start(), rank, kind, m.end()) for rank, kind in enumerate(PATTERNS) for m in re.finditer(raw[kind], text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def test_personal_data(spark, odd, empty):
    df = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    got = {r.doc_id: r for r in sanitised(df).select("doc_id", listed(F.col("base")).alias("base"), "clean").collect()}
    assert {i: r.base for i, r in got.items()} == {i: _base(t) for i, t in enumerate(PRIVATE)}
    assert got[3].clean == "call [PHONE] or +12 34; +[PHONE]." and got[8].clean is None
    assert sanitised(odd).count() == len(texts()) and sanitised(empty).count() == 0


def test_terms_that_give_a_person_away(spark):
    # The made-up name Zorblatt always comes with one address; the other words come with all.
    rows = [(i, f"{words(i, 3)} Zorblatt {words(900 + i, 2)} mail z@example.com please {words(500 + i, 2)}") for i in range(12)]
    rows += [(100 + i, f"{words(1000 + i, 4)} mail p{i}@example.com please {words(2000 + i, 3)}") for i in range(60)]
    found = sanitised(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "clean", F.transform(F.filter("spans", lambda s: s["kind"] == "term"), lambda s: s["value"]).alias("terms"))
    for r in found.collect():
        assert r.terms == (["Zorblatt"] if r.doc_id < 100 else []) and "example.com" not in r.clean and "Zorblatt" not in r.clean


def test_copies_of_one_passage_hide_no_term(spark):
    # The made-up name Zorblatt stands next to one address in 12 contexts, and one of these texts has 20 copies.
    rows = [(i, f"{words(i, 3)} Zorblatt {words(900 + i, 2)} mail z@example.com please {words(500 + i, 2)}") for i in range(12)]
    rows += [(20 + i, rows[0][1]) for i in range(20)]
    rows += [(100 + i, f"{words(1000 + i, 4)} mail p{i}@example.com please {words(2000 + i, 3)}") for i in range(60)]
    found = sanitised(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", F.transform(F.filter("spans", lambda s: s["kind"] == "term"), lambda s: s["value"]).alias("terms"))
    assert {r.doc_id: r.terms for r in found.collect()} == {i: ["Zorblatt"] if i < 100 else [] for i, _ in rows}


def test_columns_of_any_name_stay(spark):
    # Names that the operators use for columns of their own; the text has a made-up address.
    names = ["_part", "_N", "_row", "_before", "_pattern", "_draw", "_key", "_doc", "_terms", "_email"]
    df = spark.createDataFrame([(i, "mail z@example.com now", "web", *names) for i in range(3)], f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    for found in (sharded(df, "doc_id", 2), mixed_to_targets(df, word_count(F.col("text")), F.array("_part"), (1,)), sanitised(df)):
        assert [[r[n] for n in names] for r in found.collect()] == [names] * 3


@pytest.mark.parametrize("shards", [0, -1])
def test_shards_must_be_positive(odd, shards):
    with pytest.raises(ValueError):
        sharded(odd, "doc_id", shards)
