"""Exact similarity join of documents on their word shingles.

Two documents whose sets reach the similarity share one of their rarest shingles. Inverted
lists of these alone bring together all documents that can be similar. Inside such a family a
T-occurrence search finds the partners of a document: short lists are merged and counted, long
ones are only probed for what the merge left over (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardframe.llm.batches import IdFilter, hashed_counts, held, lists, paired_parts, slices, stored
from shardframe.llm.components import components
from shardframe.llm.words import runs, words_of

#: Cells of the table that orders shingles from rare to frequent.
COUNT_BITS = 21
#: Shingles in one half of a search group; larger families are cut and searched half by half.
GROUP_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, in order of their hash.

    A text of fewer words has one shingle, all its words. One without words has none.
    """
    found = words_of(texts, lower=True)
    out = []
    for i in range(len(found.first) - 1):
        own = found.hashes[found.of(i)]
        out.append(np.unique(runs(own, min(words, len(own)))) if len(own) else own)
    return out


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The smallest common size c with 100 c >= percent * (a + b - c)."""
    return -(-percent * (a + b) // (100 + percent))


class Family:
    """Sets that may be similar, with an inverted list of members for each shingle."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes, self.first = codes, np.concatenate([[0], np.cumsum(self.sizes)])
        self.index(np.arange(len(sets)))

    def index(self, members: np.ndarray) -> None:
        """Build the lists anew for ``members`` (ascending) alone."""
        which = np.repeat(np.arange(len(self.sizes)), self.sizes)
        if len(members) < len(self.sizes):
            alive = np.zeros(len(self.sizes), bool)
            alive[members] = True
            keep = alive[which]
            which, codes = which[keep], self.codes[keep]
        else:
            codes = self.codes
        self.postings = which[np.argsort(codes, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=self.codes.max() + 1))])

    def partners(self, x: int) -> np.ndarray:
        """Indexed members whose similarity to ``x`` reaches the threshold."""
        own = self.codes[self.first[x] : self.first[x + 1]]
        lengths = self.starts[own + 1] - self.starts[own]
        own, lengths = own[lengths > 0], lengths[lengths > 0]
        need = -(-self.percent * int(self.sizes[x]) // 100)
        if len(own) < need:
            return np.zeros(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        own, lengths = own[order], lengths[order]
        long = min(need - 1, int(need / (0.01 * np.log2(lengths[-1] + 1) + 1)), int((lengths > 64).sum()))
        short = own[: len(own) - long]
        sizes = lengths[: len(own) - long]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[short] - np.cumsum(sizes) + sizes, sizes)
        counts = np.bincount(self.postings[at], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= need - long)
        counts = counts[found]
        for c in own[len(own) - long :]:
            if not len(found):
                break
            members = self.postings[self.starts[c] : self.starts[c + 1]]
            place = np.searchsorted(members, found)
            counts += members[np.minimum(place, len(members) - 1)] == found
        return found[counts >= least_overlap(self.sizes[x], self.sizes[found], self.percent)]

    def links(self) -> Iterator[tuple[int, int]]:
        """A spanning tree of every connected part, as (member, member) links."""
        waiting, indexed = np.ones(len(self.sizes), bool), len(self.sizes)
        for x in range(len(self.sizes)):
            if not waiting[x]:
                continue
            waiting[x], queue = False, [x]
            while queue:
                at = queue.pop()
                near = self.partners(at)
                near = near[waiting[near]]
                waiting[near] = False
                queue.extend(near.tolist())
                yield from ((at, int(y)) for y in near)
                left = np.flatnonzero(waiting)
                if not len(left):
                    return
                if len(left) <= indexed // 2:
                    indexed = len(left)
                    self.index(left)


def _largest(families: DataFrame) -> DataFrame:
    """``families`` (hub, id, size) without those that lie within one an earlier hub stands for."""
    outer = families.filter("hub <> id").groupBy(F.col("id").alias("hub")).agg(F.min("hub").alias("outer"))
    inner = families.join(outer, "hub")
    covering = families.select(F.col("hub").alias("outer"), "id")
    common = inner.join(covering, ["outer", "id"]).groupBy("hub").agg(F.count("*").alias("common"))
    within = inner.groupBy("hub").agg(F.count("*").alias("all")).join(common, "hub").filter(F.col("all") == F.col("common"))
    return families.join(within.select("hub"), "hub", "left_anti")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least ``percent``: doc_id, n_shingles, component_id.

    Sets are of shingles of ``words`` words, A to Z in lower case. component_id is the smallest
    doc_id that links reach. A null or wordless text has no shingles and no links. Documents
    with equal sets are one class and take part once, by their smallest id. A class without any
    id links to nothing; a row without an id gets the component of its class. Repeated ids are
    one document wherever their texts lead. An empty table stays empty.

    Every link between different sets is found: no list, family or candidate is capped. Families
    beyond ``GROUP_SHINGLES`` are searched in pairs of parts.
    """
    texts = documents.select("doc_id", "text")

    def shingles(column: pa.Array) -> np.ndarray:
        found = words_of(column, lower=True)
        return runs(found.hashes, words)

    counts = texts.sparkSession.sparkContext.broadcast(hashed_counts(texts.select("text"), shingles, COUNT_BITS).astype(np.uint32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's size, hash, and as many of its rarest shingles as a partner can't avoid."""
        for part in slices(batches):
            heads, keys, sizes = [], [], []
            for s in shingle_sets(part.column(1), words):
                order = np.lexsort((s, counts.value[(s & np.uint64(len(counts.value) - 1)).astype(np.int64)]))
                heads.append(s[order[: len(s) - -(-percent * len(s) // 100) + 1]])
                keys.append(runs(s, len(s))[0].astype(np.int64) if len(s) else None)
                sizes.append(len(s))
            flat = np.concatenate(heads).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists(flat, map(len, heads))], ["doc_id", "n_shingles", "set", "rarest"])

    read = stored(texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(rarest, "doc_id long, n_shingles long, set long, rarest array<long>"), "shingles")
    classes = read.filter("n_shingles > 0").groupBy("set", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("rarest").alias("rarest"))
    lists_ = classes.filter("id is not null").select("id", F.col("n_shingles").alias("size"), F.posexplode("rarest").alias("place", "shingle"))
    # At a common shingle at most size - place shingles are left to share, which limits how large a
    # partner can be. Of two similar sets the smaller has a common shingle that allows the larger.
    # So in a list sorted by size, a member needs one before it that allows it, or allows the next.
    by_size = Window.partitionBy("shingle").orderBy("size", "id")
    allowed = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent) - F.col("size")
    reach = F.max(allowed).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    near = F.coalesce(reach >= F.col("size"), F.lit(False)) | F.coalesce(F.lead("size").over(by_size) <= allowed, F.lit(False))
    rows = lists_.withColumn("near", near).filter("near").withColumn("hub", F.first("id").over(by_size))
    families = stored(_largest(stored(rows.select("hub", "id", "size").distinct(), "families")), "families")
    groups = paired_parts(families, "id", GROUP_SHINGLES).select("hub", "id", "low", "high")
    wanted = IdFilter(families.select("id"))

    table = wanted.sent

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(held(table.value, batch.column(2))).select([0, 1])

    # Texts take no more room than the hashes of their shingles, so texts travel and the search builds the sets.
    members = texts.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text", wanted.cell("doc_id").alias("cell")).mapInArrow(likely, "id long, text string")

    def search(group: pa.Table) -> pa.Table:
        sets = [s for part in slices(group.select(["text"]).to_batches()) for s in shingle_sets(part.column(0), words)]
        some = np.array([len(s) > 0 for s in sets], bool)
        ids = group["id"].to_numpy()[some]
        found = list(Family([s for s in sets if len(s)], percent).links()) if len(ids) > 1 else []
        a, b = (ids[[link[side] for link in found]] if found else np.zeros(0, np.int64) for side in (0, 1))
        return pa.table({"a": a, "b": b})

    links = groups.join(members, "id").groupBy("hub", "low", "high").applyInArrow(search, "a long, b long")
    roots = components(stored(links, "links"))
    named = classes.select("set", F.col("n_shingles").alias("n"), "id").join(roots, F.col("id") == F.col("node"), "left").select("set", "n", F.coalesce("root", "id").alias("root"))
    return read.join(named, (read["set"] == named["set"]) & (read["n_shingles"] == named["n"]), "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
