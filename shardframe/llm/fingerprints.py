"""I-Match fingerprints with randomised lexicons.

Terms that are neither too common nor too rare in the corpus form the lexicon. A fingerprint
holds one hash of a text's distinct lexicon terms, and one for each of many random subsets of
the lexicon. An edit changes only the hashes of subsets that hold one of its terms. Subsets come
in several densities, so that short and long texts both have some with a term or two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import hashed_counts, slices
from shardframe.llm.words import mixed, words_of

#: Subsets hold one in 4, 16, 64, 256, 1024 or 4096 lexicon terms; there are SUBSETS of each.
DENSITIES = 6
SUBSETS = 16
COUNT_BITS = 20
#: Documents that are compared with their neighbours in one sorted stretch.
STRETCH = 4000


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) of the distinct words of each text, A to Z in lower case, sorted."""
    found = words_of(texts, lower=True)
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    order = np.lexsort((found.hashes, owner))
    owner, words = owner[order], found.hashes[order]
    new = np.ones(len(words), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])
    return owner[new], words[new]


@dataclass
class Lexicon:
    """Terms by hash cell, with an inverse document frequency between ``low`` and ``high``."""

    inside: np.ndarray

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """A row of 1 + DENSITIES * SUBSETS hashes for each text; 0 where a subset has no term.

        A text without lexicon terms is hashed by all its words.
        """
        owner, words = distinct_words(texts)
        kept = self.inside[(words & np.uint64(len(self.inside) - 1)).astype(np.int64)]
        some = np.bincount(owner[kept], minlength=len(texts)) > 0
        kept |= ~some[owner]
        owner, words = owner[kept], words[kept]
        out = np.zeros((len(texts), 1 + DENSITIES * SUBSETS), np.uint32)

        def put(column: int, owner: np.ndarray, terms: np.ndarray) -> None:
            if len(owner):
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                out[owner[first], column] = (mixed(np.add.reduceat(terms, first)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

        put(0, owner, mixed(words))
        for i in range(SUBSETS):
            draw, own, terms = mixed(words ^ np.uint64((i + 1) * 0x9E3779B97F4A7C1)), owner, words
            for level in range(DENSITIES):
                drawn = (draw & np.uint64(3)) == 0
                draw, own, terms = draw[drawn] >> np.uint64(2), own[drawn], terms[drawn]
                put(1 + level * SUBSETS + i, own, mixed(terms))
        return out


def lexicon(documents: DataFrame, low: float = 1.0, high: float = 11.0) -> Lexicon:
    """The terms of all texts whose idf, ln(documents / documents with the term), is in the band."""
    counts = hashed_counts(documents.select("text"), lambda texts: distinct_words(texts)[1], COUNT_BITS)
    idf = np.log(max(1, documents.count()) / np.maximum(counts, 1))
    return Lexicon((idf >= low) & (idf <= high))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, row by row: 1 if equal, else the share of equal subset hashes at
    the density where it is largest. Densities at which most subsets are empty don't count.
    """
    same, used = (a == b) & (a > 0), (a > 0) | (b > 0)
    shape = (len(a), DENSITIES, SUBSETS)
    same, used = same[:, 1:].reshape(shape).sum(2), used[:, 1:].reshape(shape).sum(2)
    best = np.where(used > SUBSETS // 2, same / np.maximum(used, 1), 0).max(1, initial=0)
    return np.where((a == b).all(1), 1.0, best)


def written(fingerprint: np.ndarray) -> str:
    """The fingerprint's hashes as 8 hexadecimal digits each."""
    return fingerprint.astype(">u4").tobytes().hex()


def stability(documents: DataFrame, terms: Lexicon) -> DataFrame:
    """Each document's fingerprint, and how far it holds out against an edit.

    The edited text has the last quarter of its characters replaced by the beginning of the next
    document, by doc_id; the first follows the last. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (the likeness to the edited text
    and to the next document). A null text is empty; two empty texts are alike. Rows without
    an id come last, and rows that share an id follow each other in the order of their text's
    hash. An empty table stays empty.

    Texts are shuffled once, into stretches of neighbouring ids. The first document of each
    stretch is also sent to the one before.
    """
    last = (1 << 63) - 1
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.count()
    some = texts.filter(F.pmod(F.xxhash64("id"), F.lit(max(STRETCH // 8, total // 1_000_000))) == 0).select("id").distinct()
    drawn = sorted(r.id for r in some.collect())
    first = texts.agg(F.min("id")).first()[0]
    starts = np.array([first or 0, *(x for x in drawn[7::8] if x != first)], np.int64)

    @F.pandas_udf("array<int>")
    def stretches(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids, "right") - 1
        opens = starts[own] == ids
        return pd.Series([[s, (s - 1) % len(starts)] if o else [s] for s, o in zip(own.tolist(), opens.tolist(), strict=True)])

    placed = texts.select("*", F.posexplode(stretches("id")).alias("follows", "stretch"))
    ordered = placed.repartition("stretch").sortWithinPartitions("stretch", "follows", "id", F.xxhash64("text"))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for part in slices(batches):
            rows = pa.Table.from_batches([part] if before is None else [before, part]).combine_chunks()
            before = part.slice(part.num_rows - 1)
            text = rows["text"].to_pylist()
            own = np.flatnonzero(np.array(rows["follows"][:-1].to_pylist(), int) == 0)
            if not len(own):
                continue
            edited = [text[i][: len(text[i]) - len(text[i]) // 4] + text[i + 1][: len(text[i]) // 4] for i in own]
            marks, changed = terms_sent.value.fingerprints(rows["text"]), terms_sent.value.fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].take(pa.array(own)).combine_chunks(),
                    pa.array([len(text[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                    pa.array([written(marks[i]) for i in own]),
                    pa.array([written(x) for x in changed]),
                    pa.array(likeness(marks[own], changed)),
                    pa.array(likeness(marks[own], marks[own + 1])),
                ],
                columns,
            )

    terms_sent = documents.sparkSession.sparkContext.broadcast(terms)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return ordered.select("doc_id", "text", "follows").mapInArrow(compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
