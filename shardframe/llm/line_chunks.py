"""Removal of repeated passages of several lines.

Rolling hashes over the hashes of neighbouring lines choose where a text is cut into chunks. They
depend only on the lines around them, so a passage has the same chunks wherever it stands. Chunks
that occur several times in the corpus are compared with their first occurrence byte by byte, and
each match is extended over the equal lines on both sides. Matches that are long enough go.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import cells_held, slices, stored, unused

#: A passage goes if it has so many lines that aren't blank, and so many characters. Every passage
#: of five lines holds a whole chunk; with fewer, some would be missed.
LINES, CHARACTERS = 5, 80
#: Lines on either side of a chunk that are compared too. A passage ends at most one line beyond its chunks.
_REACH = 3
#: Cells of the table that tells which chunks may occur several times. Where they are shared, a few more are compared.
_BITS = 24
_LAST = (1 << 63) - 1
_MASK = (1 << 64) - 1
_HASHES, _PLACES = pa.list_(pa.int64()), pa.list_(pa.int64())


class Lines:
    """The lines of a text that aren't blank, with their hashes, and its chunks as (first, last) lines."""

    def __init__(self, text: str) -> None:
        self.text, self.opens, self.closes, at = text, [], [], 0
        for line in text.split("\n"):
            if line.strip():
                self.opens.append(at)
                self.closes.append(at + len(line))
            at += len(line) + 1
        self.hashes = [int.from_bytes(blake2b(text[a:b].encode(), digest_size=8).digest(), signed=True) for a, b in zip(self.opens, self.closes, strict=True)] if len(self.opens) >= LINES else []
        #: Blank lines belong to the line before them, and those at the top to the first line.
        self.edges = [0, *self.opens[1:], len(text)]

    def chunks(self) -> list[tuple[int, int]]:
        """From one chosen pair of lines to the next, both included: three or four lines."""
        rolled = []
        for a, b in pairwise(self.hashes):
            mixed = (a * 0x9E3779B97F4A7C15 + b) & _MASK
            rolled.append(((mixed ^ (mixed >> 31)) * 0xD6E8FEB86659FD93) & _MASK)
        chosen = sorted({i if a <= b else i + 1 for i, (a, b) in enumerate(pairwise(rolled))})
        return [(i, j + 1) for i, j in pairwise(chosen)]

    def name(self, first: int, last: int) -> int:
        """The hash of the chunk."""
        whole = b"".join(h.to_bytes(8, signed=True) for h in self.hashes[first : last + 1])
        return int.from_bytes(blake2b(whole, digest_size=8).digest(), signed=True)


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the disjoint [start, end) spans, which are in order."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int")))
    return F.array_join(kept, "")


def _equal(a: str, b: str) -> Column:
    """How many of the first elements agree."""
    unlike = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(unlike > 0, unlike - 1).otherwise(F.size(a)).cast("int")


def _long_enough(matches: list[dict]) -> list[dict]:
    """Matches that touch become one passage; those with enough lines and characters stay."""
    out: list[list[int]] = []
    for m in sorted(matches, key=lambda m: (m["first"], m["last"])):
        if out and m["first"] <= out[-1][1] + 1:
            if m["last"] > out[-1][1]:
                out[-1][1], out[-1][3] = m["last"], m["end"]
        else:
            out.append([m["first"], m["last"], m["start"], m["end"]])
    return [{"start": a, "end": b} for first, last, a, b in out if last - first + 1 >= LINES and b - a >= CHARACTERS]


def without_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` without passages of ``LINES`` lines or more that occur before, in a smaller doc_id or earlier in the text.

    All columns and rows stay; ``text`` is replaced and ``removed`` is added, the [start, end)
    character spans taken out (null if none). A text may end up empty. Null and empty texts stay
    as they are. Rows without an id come last. Rows that agree in id and text count as one
    document and are treated alike. Passages are judged on the input texts, and blank lines don't
    count as lines. Each chunk is compared with its first occurrence in the corpus. Within a text,
    a passage keeps its first occurrence whole. Texts of any length are cut the same way.
    """
    documents = documents.drop("removed")
    id_, key_ = unused(documents, "_id", "_key")
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), F.xxhash64("text")]
    texts = documents.select(key[0].alias("id"), key[1].alias("key"), "text")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [lines.name(*c) for text in part.column("text").to_pylist() for lines in [Lines(text or "")] for c in lines.chunks()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["chunk"])

    several = texts.select("text").mapInArrow(names, "chunk long").groupBy("chunk").agg(F.count("*").alias("n")).filter("n > 1")
    table = documents.sparkSession.sparkContext.broadcast(cells_held(several.select(F.col("chunk").bitwiseAND(F.lit((1 << _BITS) - 1))), _BITS))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks that may occur elsewhere, with their text and what surrounds them."""
        held = table.value
        for part in slices(batches):
            rows = []
            for i, k, text in zip(*(part.column(c).to_pylist() for c in range(3)), strict=True):
                lines = Lines(text or "")
                hashes, edges = lines.hashes, lines.edges
                for first, last in lines.chunks():
                    chunk = lines.name(first, last)
                    if held[(chunk & ((1 << _BITS) - 1)) >> 5] >> (chunk & 31) & 1:
                        before, after = hashes[max(0, first - _REACH) : first][::-1], hashes[last + 1 : last + 1 + _REACH]
                        rows.append((i, k, first, last, chunk, text[lines.opens[first] : lines.closes[last]], before, after, edges[max(0, first - _REACH) : first + 1][::-1], edges[last + 1 : last + 2 + _REACH]))
            kinds = [*[pa.int64()] * 5, pa.string(), _HASHES, _HASHES, _PLACES, _PLACES]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], columns)

    columns = ["id", "key", "first", "last", "chunk", "content", "before", "after", "starts", "ends"]
    schema = "id long, key long, first long, last long, chunk long, content string, before array<long>, after array<long>, starts array<long>, ends array<long>"
    found = stored(texts.mapInArrow(contents, schema), "line-chunks")
    place = F.struct("id", "key", "first")
    earliest = found.groupBy("chunk").agg(F.min(F.struct(place.alias("place"), "content", "before", "after")).alias("known"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = found.join(earliest, "chunk").filter((place > F.col("known.place")) & (F.col("content") == F.col("known.content")))
    # In one text a passage must not reach into its own first occurrence.
    same = (F.col("id") == F.col("known.place.id")) & (F.col("key") == F.col("known.place.key"))
    room = F.when(same, F.col("first") - F.col("known.place.first") - (F.col("last") - F.col("first") + 1)).otherwise(2 * _REACH).cast("int")
    extended = again.withColumn("room", room).filter("room >= 0").withColumn("down", F.least(_equal("after", "known.after"), "room")).withColumn("up", F.least(_equal("before", "known.before"), F.col("room") - F.col("down")))
    match = F.struct(
        (F.col("first") - F.col("up")).alias("first"), (F.col("last") + F.col("down")).alias("last"),
        F.get("starts", F.col("up")).alias("start"), F.get("ends", F.col("down")).alias("end"),
    )
    matches = extended.groupBy("id", "key").agg(F.collect_set(match).alias("matches"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [_long_enough(row) or None for row in batch.column(2).to_pylist()]
            spans = pa.array(whole, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans], [id_, key_, "removed"])

    removed = matches.mapInArrow(join, f"{id_} long, {key_} long, removed array<struct<start:bigint,end:bigint>>").filter("removed is not null")
    joined = documents.select("*", key[0].alias(id_), key[1].alias(key_)).join(removed, [id_, key_], "left")
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("removed")))).select(*documents.columns, "removed")
