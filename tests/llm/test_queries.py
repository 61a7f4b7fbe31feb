"""The jobs over the corpus tables, each against a plain version that reads the same files."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from shardframe.llm import queries
from tests.llm.test_corpus import BPE, _base
from tests.llm.test_duplicates import _brute_groups, _brute_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(small_dir):
    rows = duckdb.sql(f"select doc_id, text, source, lang from '{os.path.join(small_dir, 'documents.parquet')}' order by doc_id").fetchall()
    return {i: (text, source, lang) for i, text, source, lang in rows}


@pytest.fixture(scope="module")
def vectors(small_dir):
    return dict(duckdb.sql(f"select vec_id, embedding from '{os.path.join(small_dir, 'embeddings.parquet')}'").fetchall())


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_nearest_vectors(spark, small_dir, vectors):
    whole = {i: np.floor(np.array(v, np.float64) * 1024).astype(np.int64) for i, v in vectors.items()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert _rows(queries.nearest_vectors(spark, small_dir)) == sorted(want)


def test_vector_clusters(spark, small_dir, vectors):
    whole = {i: np.array([math.floor(64 * x) for x in v]) for i, v in vectors.items()}
    ids, rows = list(whole), np.array(list(whole.values()))
    places = np.array([whole[i] for i in sorted(ids, key=lambda i: _sha(f"1:{i}"))[:16]])

    def distances():
        return ((rows[:, None] - places[None]) ** 2).sum(2)

    for _ in range(3):
        own = distances().argmin(1)
        places = np.array([rows[own == c].sum(0) // (own == c).sum() if (own == c).any() else places[c] for c in range(16)])
    far = distances()
    own, least = far.argmin(1), far.min(1)
    want = sorted((i, c, d, int(least[own == c].sum()), int(least.sum()), _sha(",".join(map(str, places[c].tolist())))) for i, c, d in zip(ids, own.tolist(), least.tolist(), strict=True))
    assert _rows(queries.vector_clusters(spark, small_dir)) == want


def test_document_shards(spark, small_dir, documents):
    found = queries.document_shards(spark, small_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, (t, *_) in documents.items()}
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 24) and r.law == "key" for r in found)


def test_packed_sequences(spark, small_dir, documents):
    coder = Tokenizer.from_file(BPE)
    ids = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, (t, *_) in documents.items()}
    found, read, full = queries.packed_sequences(spark, small_dir).collect(), Counter(), Counter()
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == read[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        read[r.doc_id] += r.length
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full[r.sequence_id]
        full[r.sequence_id] += r.length
    assert read == {i: len(x) for i, x in ids.items()} and max(full.values()) <= 1024


def test_unrepeated_documents(spark, small_dir, documents):
    want = sorted((i, n, gone, _sha(left)) for i, n, gone, left in _brute_repeats([(i, t) for i, (t, *_) in documents.items()]))
    assert _rows(queries.unrepeated_documents(spark, small_dir)) == want


def test_similar_documents(spark, small_dir, documents):
    assert _rows(queries.similar_documents(spark, small_dir)) == sorted(_brute_groups([(i, t) for i, (t, *_) in documents.items()]))


def test_personal_data(spark, small_dir, documents):
    for r in queries.personal_data(spark, small_dir).collect():
        base = _base(documents[r.doc_id][0])
        kinds = Counter(span.split(":")[0] for span in base.split(",") if span)
        assert r.base_sha256 == _sha(base) and (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert not set(filter(None, base.split(","))) - set(r.spans.split(","))


def test_fingerprint_stability(spark, small_dir, documents):
    ids, by_text = list(documents), {}
    for r in queries.fingerprint_stability(spark, small_dir).collect():
        text, after = documents[r.doc_id][0] or "", documents[ids[(ids.index(r.doc_id) + 1) % len(ids)]][0] or ""
        cut = len(text) // 4
        assert r.n_chars == len(text) and r.edited_sha256 == _sha(text[: len(text) - cut] + after[:cut])
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= min(r.near_edited, r.near_next) <= max(r.near_edited, r.near_next) <= 1


def test_source_mix(spark, small_dir, documents):
    sizes = {i: len(WORD.findall(t or "")) for i, (t, *_) in documents.items()}
    of_source = Counter()
    for i, (_, source, _) in documents.items():
        of_source[source] += sizes[i]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(of_source, key=lambda s: (s is None, s or "")))}
    goal, left, free = {}, sum(sizes.values()), {s for s, n in of_source.items() if n}
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * of_source[s]}
        goal |= {s: 3 * of_source[s] for s in full} or share
        left, free = left - sum(3 * of_source[s] for s in full), free - full if full else set()
    taken = Counter()
    for r in queries.source_mix(spark, small_dir).collect():
        source = documents[r.doc_id][1]
        assert (r.size, r.source_size) == (sizes[r.doc_id], of_source[source]) and r.target == pytest.approx(goal.get(source, 0)) and r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - g) <= 1 for s, g in goal.items())


def test_document_languages(spark, small_dir, documents):
    found = queries.document_languages(spark, small_dir).collect()
    assert {r.doc_id for r in found} == set(documents) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    known = [r.lang_pred == documents[r.doc_id][2] for r in found if r.held_out and documents[r.doc_id][2] and r.lang_pred != "und"]
    assert sum(known) >= 0.95 * len(known) > 0


def test_exact_copies(spark, small_dir, documents):
    plain, groups = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, (t, *_) in documents.items()}, {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    want = sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), _sha(t)) for i, t in plain.items())
    assert _rows(queries.exact_copies(spark, small_dir)) == want
