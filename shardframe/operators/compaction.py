"""Merging the small files that inserts and streams leave in a layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.operators.layout import PART, Layout, open_layout
from shardframe.operators.storage import LOAD, read_loads, unsorted_writes
from shardframe.session import new_run_dir

FILE_BYTES = 128 << 20


def data_files(layout: Layout) -> DataFrame:
    """``(part, files, bytes)`` of each fragment that has files. Only names and sizes are read."""
    listing = layout.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(layout.root)
    part = F.regexp_extract("path", rf"/{PART}=([0-9]+)/", 1).try_cast("int")
    return listing.select(part.alias(PART), "length").groupBy(PART).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _content(rows: DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of each fragment and a sum over their hashes, which is the same in any order."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return sorted(map(tuple, rows.groupBy(PART).agg(F.count("*"), digest).collect()))


def compact(layout: Layout, file_bytes: int = FILE_BYTES) -> Layout:
    """Replace the files of each fragment by few large ones: one for a fragment below ``file_bytes``.

    Batch inserts share one load, so their files become one. Every load of a stream keeps files of
    its own, so that its last micro-batch can still be repeated. The merged rows are first stored
    in a folder of this run and compared with the layout's; only then do they take the place of the
    old files. The layout record stays as it is. Queries that are running meanwhile may fail and
    have to be started again.
    """
    spark, columns = layout.spark, layout.row_columns
    rows = read_loads(spark, layout.root, layout.schema)
    slices = {r[PART]: -(-r["bytes"] // file_bytes) for r in data_files(layout).collect()}
    if not slices:
        return layout
    count = F.element_at(F.create_map(*(F.lit(x) for pair in slices.items() for x in pair)), F.col(PART))

    def merged(rows: DataFrame) -> DataFrame:
        placed = rows.withColumn("_slice", F.pmod(F.xxhash64(*columns), count))
        return placed.repartition(max(1, sum(slices.values())), PART, LOAD, "_slice").drop("_slice")

    copy = f"{new_run_dir(spark, 'compaction')}/rows"
    with unsorted_writes(spark):
        merged(rows).write.partitionBy(PART, LOAD).parquet(copy)
    stored = read_loads(spark, copy, layout.schema)
    if _content(stored, columns) != _content(rows, columns):
        raise RuntimeError(f"the layout at {layout.root} changed while it was compacted; its files stay as they are")
    writer = merged(stored).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**layout.write_options)
    with unsorted_writes(spark):
        writer.partitionBy(PART, LOAD).parquet(layout.root)
    return open_layout(spark, layout.root)
