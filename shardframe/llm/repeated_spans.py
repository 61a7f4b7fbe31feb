"""Removal of long word spans that an earlier document already has.

Passages that may be repeated are found by content-selected anchors: two documents that share a
window of words share the window's smallest run hash. Passages around shared anchors are the
reference. They are sharded by the first document of their anchors, every shard gets a suffix
automaton, and the shard's documents stream through it in the order of their ids. Where the
longest match reaches the threshold, the words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import lists, paired_parts, slices, stored
from shardframe.llm.suffix_automaton import SuffixAutomaton
from shardframe.llm.words import runs, words_of

#: Words in one half of a reference shard; larger shards are searched half by half.
SHARD_WORDS = 300_000
#: Stands for a missing id, so that such rows come after all others.
_LAST = (1 << 63) - 1


def anchors_of(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: text, anchor, first word, end word.

    A window's anchor is the smallest hash among a power of two of its word runs.
    """
    found = words_of(texts)
    n = len(found.hashes)
    steps = max(0, (window * 2 // 3).bit_length() - 1)
    smallest = runs(found.hashes, window - (1 << steps) + 1)
    for i in range(steps):
        smallest = np.minimum(smallest[: -(1 << i)], smallest[1 << i :]) if len(smallest) > 1 << i else smallest[:0]
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    starts = np.arange(len(smallest))
    starts = starts[owner[: len(smallest)] == owner[n - len(smallest) :]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    text, anchor = owner[starts], smallest[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(starts)) - 1
    base = found.first[text[opens]]
    return text[opens], anchor[opens].view(np.int64), starts[opens] - base, starts[closes] - base + window


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def repeats_in_shard(passages: list[tuple[int, list[int]]], window: int) -> list[list[tuple[int, int]]]:
    """For each (id, words) the spans that passages of smaller ids have, in matches of ``window`` or more."""
    known, out, at, gap = SuffixAutomaton(), [[] for _ in passages], 0, -1
    order = sorted(range(len(passages)), key=lambda i: passages[i][0])
    while at < len(order):
        to = at
        while to < len(order) and passages[order[to]][0] == passages[order[at]][0]:
            to += 1
        fresh = []
        for i in order[at:to]:
            words = passages[i][1]
            ends = known.matches(words)
            out[i] = merged([(e - m + 1, e + 1) for e, m in enumerate(ends) if m >= window])
            fresh += [(words, a, b) for a, b in merged([(e + 1 - window, e + 1) for e in range(window - 1, len(words)) if ends[e] < window])]
        for words, a, b in fresh:  # windows that are there already aren't added again
            known.add(words[a:b])
            known.add([gap])
            gap -= 1
        at = to
    return out


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside a ``window``-word sequence that also starts in a smaller doc_id.

    Returns doc_id, n_words, n_removed, spans (removed words, as [start, end) word numbers) and
    text (the kept words, joined by one blank). Windows are judged on the input texts. A null or
    wordless text gives no words. Rows that share an id are one document: none is earlier than
    the other. Rows without an id come after all others. An empty table stays empty.

    Equal passages of a shard are searched once. A shard beyond ``SHARD_WORDS`` is cut, and every
    pair of its parts gets an automaton, so a passage in very many documents stays exact.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64("text").alias("key"), "text")
    read = texts.select("id", "key", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, anchor, start, end = anchors_of(part.column(2), window)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), pa.array(anchor), pa.array(start), pa.array(end)], ["id", "key", "anchor", "start", "end"])

    found = stored(read.mapInArrow(anchors, "id long, key long, anchor long, start long, end long"), "anchors")
    # Summed up before they meet, so that a passage in very many documents is one row here.
    hubs = found.groupBy("anchor").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("last > hub").drop("last")
    shared = (
        found.join(hubs, "anchor")
        .groupBy("id", "key")
        .agg(F.collect_list(F.struct("hub", "start", "end")).alias("ranges"))
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, rows, cut = words_of(part.column(2)), [], []
            for i, (name, key, ranges) in enumerate(zip(*(part.column(c).to_pylist() for c in (0, 1, 3)), strict=True)):
                own, hubs = words.hashes[words.of(i)], {}
                for r in ranges:
                    hubs.setdefault(r["hub"], []).append((r["start"], r["end"]))
                for hub, spans in hubs.items():
                    for a, b in merged(spans):
                        cut.append(own[a:b])
                        rows.append((hub, name, key, a, b - a, int(runs(own[a:b], b - a).view(np.int64)[0])))
            if rows:
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, lists(np.concatenate(cut).view(np.int64), map(len, cut))], ["hub", "id", "key", "start", "size", "passage", "words"])

    columns = "hub long, id long, key long, start long, size long, passage long"
    held = stored(read.join(shared, ["id", "key"]).select("id", "key", "text", "ranges").mapInArrow(passages, f"{columns}, words array<long>"), "passages")
    firsts = held.groupBy("hub", "passage", "size").agg(F.min(F.struct("id", "key", "start")).alias("one"), F.first("words").alias("words")).select("hub", "passage", "size", "one.*", "words")
    places = held.select("hub", "passage", "size", "id", "key", "start").join(firsts.select("hub", "passage", "size", F.col("id").alias("first")), ["hub", "passage", "size"])
    again = places.filter("id > first")

    def search(shard: pa.Table) -> pa.Table:
        ids, hubs, passages, sizes, words = (shard[c].to_pylist() for c in ("id", "hub", "passage", "size", "words"))
        rows = [(hubs[i], passages[i], sizes[i], a, b) for i, spans in enumerate(repeats_in_shard(list(zip(ids, words, strict=True)), window)) for a, b in spans]
        return pa.table([pa.array([r[c] for r in rows], pa.int64()) for c in range(5)], ["hub", "passage", "size", "from", "to"])

    matched = paired_parts(firsts, "passage", SHARD_WORDS).groupBy("hub", "low", "high").applyInArrow(search, "hub long, passage long, size long, from long, to long")
    # The document that has a passage first may have it several times: what was found holds for each.
    within = places.filter("id = first").join(matched, ["hub", "passage", "size"]).select("id", "key", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    spans = within.unionAll(again.select("id", "key", "start", (F.col("start") + F.col("size")).alias("end")))
    by_document = spans.distinct().groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, counts, gone, all_spans, kept = words_of(part.column(1)), [], [], [], []
            blanks = words.data.tobytes()
            for i, ranges in enumerate(part.column(2).to_pylist()):
                lo, hi = words.first[i], words.first[i + 1]
                cut = merged([(r["start"], r["end"]) for r in ranges or ()])
                stay = np.ones(hi - lo, bool)
                for a, b in cut:
                    stay[a:b] = False
                counts.append(hi - lo)
                gone.append(hi - lo - int(stay.sum()))
                all_spans.append([list(s) for s in cut])
                starts, ends = words.starts[lo:hi][stay].tolist(), words.ends[lo:hi][stay].tolist()
                kept.append(b" ".join([blanks[a:b] for a, b in zip(starts, ends, strict=True)]).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(all_spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "spans", "text"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(by_document, ["id", "key"], "left").select("doc_id", "text", "ranges").mapInArrow(remove, f"doc_id {id_type}, n_words long, n_removed long, spans array<array<long>>, text string")
