"""Exact copies, found by progressive refinement with Spark SQL functions alone.

Documents are grouped by the length of their text, then by a hash of its beginning, then by a hash
of all of it. Each step works only on documents that the step before left in a group with others,
so the text of a document that is alone early on is never hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import stored, unused

#: Characters of the beginning that the second step looks at.
BEGINNING = 128
#: Bits of the table that tells later steps which groups have several rows. It never takes more
#: than 2^18 rows, so it may be broadcast; where groups share a bit, a few texts more are hashed.
_BITS = 24
#: A group with a larger part of all copies than this is joined by broadcast: at most so many exist.
_HOT = 1000


def with_single_blanks(text: Column) -> Column:
    """``text`` with one blank for each run of blanks and control characters 9 to 13; null becomes empty."""
    # Single blanks are left alone, which gives the same text with fewer replacements.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _bit(*keys: Column) -> tuple[Column, Column]:
    """The row and the bit of the table that stand for a group."""
    cell = F.pmod(F.xxhash64(*keys), F.lit(1 << _BITS))
    return F.shiftright(cell, 6), F.pmod(cell, F.lit(64)).cast("int")


def _shared(keys: DataFrame) -> DataFrame:
    """The groups of equal ``keys`` with several rows, as a table of bits: word, bits."""
    several = keys.groupBy(*keys.columns).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    word, bit = _bit(*map(F.col, keys.columns))
    set_bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits")
    return stored(several.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(set_bits), "shared-groups")


def _among(rows: DataFrame, keys: list[str], shared: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether the group of their ``keys`` may have several rows."""
    word, bit = _bit(*map(F.col, keys))
    at, bits = unused(rows, "_word", "_bits")
    known = F.broadcast(shared.select(F.col("word").alias(at), F.col("bits").alias(bits)))
    found = rows.join(known, word == F.col(at), "left")
    return found.withColumn(flag, F.coalesce(F.getbit(bits, bit) == 1, F.lit(False))).drop(at, bits)


def _marked(documents: DataFrame, group: str) -> DataFrame:
    """:func:`with_copies`, with a key of each row's group in the column ``group``."""
    rows = documents.drop("keep_id", "group_size", "kept")
    length, start, whole, again, n, least, hot_n, hot_least, at = unused(rows, *(f"_{c}" for c in ("length", "start", "whole", "again", "n", "least", "hot_n", "hot_least", "at")))
    text = with_single_blanks(F.col("text"))
    beginning = F.xxhash64(F.left(text, F.lit(BEGINNING)))
    lengths = _shared(rows.select(F.length(text).alias(length)))
    measured = _among(rows.select("text", F.length(text).alias(length)), [length], lengths, again).filter(again)
    starts = _shared(measured.select(length, beginning.alias(start)))

    keyed = rows.withColumn(length, F.length(text)).withColumn(start, beginning)
    hashed = _among(keyed, [length, start], starts, again).withColumn(whole, F.when(F.col(again), F.sha2(text, 256)))
    counted = hashed.filter(F.col(whole).isNotNull()).groupBy(whole).agg(F.count("*").alias(n), F.min("doc_id").alias(least))
    groups = stored(counted.filter(F.col(n) > 1), "groups-of-copies")
    copies = groups.agg(F.sum(n)).first()[0] or 0

    hot = groups.filter(F.col(n) * _HOT > copies).select(F.col(whole).alias(at), F.col(n).alias(hot_n), F.col(least).alias(hot_least))
    marked = hashed.join(F.broadcast(hot), F.col(whole) == F.col(at), "left").drop(at)
    # Documents that have met their group already, or have none, spread over all tasks of the second join.
    alone = F.concat(F.lit("-"), F.xxhash64("doc_id", length, start).cast("string"))
    key = F.when(F.col(hot_n).isNull() & F.col(whole).isNotNull(), F.col(whole)).otherwise(alone)
    others = groups.filter(F.col(n) * _HOT <= copies).withColumnRenamed(whole, at)
    found = marked.withColumn(group, F.coalesce(whole, alone)).withColumn(whole, key).join(others, F.col(whole) == F.col(at), "left")
    size = F.coalesce(hot_n, n)
    keep = F.when(size.isNull(), F.col("doc_id")).otherwise(F.coalesce(hot_least, least))
    result = found.withColumn("keep_id", keep).withColumn("group_size", F.coalesce(size, F.lit(1)).cast("long"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(*rows.columns, "keep_id", "group_size", "kept", group)


def with_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with keep_id, group_size and kept.

    Texts are equal if they are after :func:`with_single_blanks`; a null text is an empty one. Of
    equal texts the row with the smallest doc_id is kept, and keep_id names it. Rows without an id
    are kept only where no row of the group has one. Rows that repeat both id and text are marked
    alike; :func:`without_copies` leaves one. Existing columns of the three names are replaced, all
    others stay. Texts may have any length, and an empty table stays empty.

    Texts aren't shuffled unless the result is asked for them. Groups are counted before they meet
    the documents, and the largest reach them by broadcast, so a text that a third of all documents
    have lands in no single task.
    """
    (group,) = unused(documents, "_group")
    return _marked(documents, group).drop(group)


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, one row for each text, with the columns of ``documents``."""
    (group,) = unused(documents, "_group")
    return _marked(documents, group).filter("kept").dropDuplicates([group]).select(*documents.columns)
