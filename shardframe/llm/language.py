"""Language identification by cross-parsing.

A suffix automaton of sample text per language reads a text as a sequence of phrases, each the
longest that occurs in the sample. The fewer phrases a text takes for its length, the closer it
is to the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardframe.llm.batches import slices
from shardframe.llm.suffix_automaton import phrase_table
from shardframe.llm.words import text_bytes

UNKNOWN = "und"
#: Bytes that are parsed in one go; a phrase doesn't cross the edge.
SEGMENT = 256
#: Segments that are parsed side by side. Their states stay in the processor's cache.
LANES = 4096


def _symbols() -> np.ndarray:
    """Bytes as they are compared: A to Z as a to z, all other ASCII as a blank."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = 32
    out[97:123] = range(97, 123)
    out[65:91] = range(97, 123)
    return out


_SYMBOLS = _symbols()


@dataclass
class LanguageModel:
    """``tables`` in the order of ``languages``; ``codes`` maps bytes to table columns."""

    languages: list[str]
    tables: list[np.ndarray]
    codes: np.ndarray
    width: int

    def phrases(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(first)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = first[:-1][owner] + nth * SEGMENT
        lengths = np.minimum(SEGMENT, first[1:][owner] - begin)
        codes = np.append(self.codes[data], np.zeros(SEGMENT, self.codes.dtype))
        out = np.ones((len(sizes), len(self.languages)))
        # Long segments first, so that those still read at any place are the first ones.
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), LANES):
            some = order[at : at + LANES]
            places = np.arange(lengths[some[0]])
            columns = codes[begin[some] + places[:, None]].astype(np.int64)
            reading = np.searchsorted(-lengths[some], -places, "left")
            for k, table in enumerate(self.tables):
                state, ended = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
                for column, n in zip(columns, reading, strict=True):
                    cell = table.take((state[:n] >> 1) + column[:n])
                    ended[:n] += cell & 1
                    state[:n] = cell
                out[:, k] += np.bincount(owner[some], ended, len(sizes))
        return out


def learn_languages(labelled: DataFrame, documents: int = 80, excerpt: int = 500) -> LanguageModel:
    """A model of every language in ``labelled`` (id, text, lang).

    The sample is bounded: per language the ``documents`` rows of smallest hashed id, and of each
    an excerpt of ``excerpt`` characters. Rows without an id, a text or a language are passed over.
    """
    known = labelled.filter("id is not null and text is not null and lang is not null")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("n", F.row_number().over(draw)).filter(F.col("n") <= documents).collect()
    samples: dict[str, bytes] = {}
    labelled_rows = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    rows = known.filter(F.col("id").isin([r.id for r in chosen])).select("id", "lang", F.substring("text", 1, excerpt).alias("part"))
    for r in sorted(rows.distinct().collect(), key=lambda r: (-labelled_rows[r.lang], r.lang, r.id, r.part)):
        samples[r.lang] = samples.get(r.lang, b"") + r.part.encode() + b" "
    read = {lang: _SYMBOLS[np.frombuffer(text, np.uint8)] for lang, text in samples.items()}
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *read.values()]))
    codes, width = np.full(256, len(seen), np.uint8 if len(seen) < 250 else np.int32), len(seen) + 2
    codes[seen] = range(len(seen))
    return LanguageModel(list(read), [phrase_table(codes[x].tolist(), width) for x in read.values()], codes[_SYMBOLS], width)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, from the text alone.

    score is 1 - a / b for a and b phrases in the best and the second-best language: near 0 for
    text that fits no language better than another, 1 if only one is known. A text that is null
    or has no letter, and any text where no language is known, is ``und`` with score 0. Ties go to
    the language with more labelled rows. Existing columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    sent = documents.sparkSession.sparkContext.broadcast(model)
    names, text = [*kept.columns, "lang_pred", "score"], kept.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for part in slices(batches):
            counts = known.phrases(*text_bytes(part.column(text))) if known.languages else np.zeros((part.num_rows, 0))
            if not counts.shape[1]:
                langs, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            else:
                langs = [known.languages[i] for i in counts.argmin(1)]
                best = np.sort(counts, 1)
                score = 1 - best[:, 0] / best[:, 1] if counts.shape[1] > 1 else np.ones(part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(score)], names)

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    found = kept.mapInArrow(predict, f"{schema}, lang_pred string, score double")
    letters: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumn("score", F.when(letters, F.col("score")).otherwise(0.0)).withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
