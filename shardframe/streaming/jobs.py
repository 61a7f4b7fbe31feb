"""Streaming jobs over folders of arriving files.

Sources are folders of Parquet files holding ``(line_id, line)`` rows (or
``(record_id, payload)`` for business documents), picked up in arrival order. Every
job runs until the files present are consumed (``availableNow``) and can be started
again later with the same checkpoint to continue where it stopped.

Streams that append to a table or a layout store each micro-batch as a load of its own, named by
the stream's id, which lives in its checkpoint, and the batch's number. A batch that runs again
after a failure replaces its own rows, and any number of streams may feed one table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.functions.partition import in_domain
from shardframe.operators.averages import averages, rating_totals
from shardframe.operators.layout import PART, conform, open_layout, round_robin_assign
from shardframe.operators.relational import paired_lines
from shardframe.operators.search import REPORT_FIELDS
from shardframe.operators.storage import LOAD, read_loads, write_load
from shardframe.functions.predicates import matches_ignoring_case
from shardframe.sources.businesses import flatten_business_records
from shardframe.sources.ratings import parse_rating_lines
from shardframe.sources.tagged import parse_tagged_lines

LINES_SCHEMA = "line_id BIGINT, line STRING"
RECORDS_SCHEMA = "record_id BIGINT, payload STRING"
PAIRS_SCHEMA = "key DOUBLE, left_line STRING, right_line STRING"


def _source(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """All files present are one batch, or batches of ``files_per_batch`` files in order of arrival."""
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(
    lines: DataFrame, root: str, checkpoint: str, prepare: Callable[[DataFrame, str], DataFrame],
    partition_by: Sequence[str] = (), options: dict[str, str] | None = None,
) -> None:
    """Store ``prepare(batch, load)`` of every micro-batch at ``root`` as a load."""

    def store(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load = f"{stream}-{number}"
        write_load(prepare(batch, load), root, load, partition_by, options)

    _run(lines.writeStream.foreachBatch(store), checkpoint)


def stream_rating_load(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append the valid rating lines arriving in ``source`` to the ratings table at ``target``.

    The table must be stored by load (:func:`shardframe.operators.storage.write_load`); it is created if absent.
    """
    lines = _source(spark, source, LINES_SCHEMA, files_per_batch)
    _append(lines, target, checkpoint, lambda batch, _: parse_rating_lines(batch))


def stream_range_insert(
    spark: SparkSession, source: str, layout_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Route valid rating lines arriving in ``source`` into the range layout at ``layout_root``.

    Rows with a null, NaN or out-of-domain rating are left out. The layout record is
    not changed.
    """
    layout = open_layout(spark, layout_root)
    layout._require("range")

    def prepare(batch: DataFrame, _: str) -> DataFrame:
        rows = conform(layout, parse_rating_lines(batch))
        return rows.withColumn(PART, layout.fragment_of(layout.key)).where(F.col(PART).isNotNull())

    lines = _source(spark, source, LINES_SCHEMA, files_per_batch)
    _append(lines, layout_root, checkpoint, prepare, [PART], layout.write_options)


def stream_round_robin_insert(
    spark: SparkSession, source: str, layout_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Deal valid rating lines arriving in ``source`` into the round-robin layout, in line order.

    Each micro-batch counts the layout's rows without its own, ``R``, and sends its ``j``-th
    row by line number to ``(R + j) mod n``, so the result matches one batch insert of all
    lines in line order, however the stream is cut or restarted.
    """
    layout = open_layout(spark, layout_root)
    layout._require("round_robin")

    def prepare(batch: DataFrame, load: str) -> DataFrame:
        before = read_loads(spark, layout_root, layout.schema).where(F.col(LOAD) != load).count()
        rows = parse_rating_lines(batch, keep=("line_id",))
        return round_robin_assign(layout, rows, [F.col("line_id")], before)

    lines = _source(spark, source, LINES_SCHEMA, files_per_batch)
    _append(lines, layout_root, checkpoint, prepare, [PART], layout.write_options)


def stream_movie_averages(
    spark: SparkSession, source: str, start: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Keep each movie's number of ratings and mean rating at ``target`` up to date with arriving lines.

    ``start`` holds the averages from before the stream (:func:`shardframe.operators.averages.averages`)
    and stays as it is. The stream's own totals are its state, one row per movie, so every
    micro-batch writes the whole result anew, and one that runs again changes nothing. Only
    ratings from 0 to 5 count.
    """
    rated = parse_rating_lines(_source(spark, source, LINES_SCHEMA, files_per_batch)).where(in_domain("rating", 0.0, 5.0))

    def store(totals: DataFrame, _: int) -> None:
        before = totals.sparkSession.read.parquet(start).select(*totals.columns)
        averages(before.unionByName(totals)).write.mode("overwrite").parquet(target)

    _run(rating_totals(rated).writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def stream_city_search(
    spark: SparkSession, source: str, output: str, checkpoint: str, pattern: str, files_per_batch: int | None = None
) -> None:
    """Append businesses from arriving JSON payloads whose city matches ``pattern`` to ``output``."""
    records = _source(spark, source, RECORDS_SCHEMA, files_per_batch)
    flat = flatten_business_records(records)
    matches = flat.where(matches_ignoring_case("city", pattern)).select("record_id", "business_id", *REPORT_FIELDS)
    _run(matches.writeStream.format("parquet").option("path", output), checkpoint)


def stream_tagged_join(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    left_tag: str = "R",
    right_tag: str = "S",
    files_per_batch: int | None = None,
) -> None:
    """Join left-tag and right-tag lines arriving in ``source`` on their numeric key, forever.

    The lines of both sides are kept as a table beside the stream's progress, by micro-batch and
    without expiry. New lines meet each other and all earlier ones, so a line pairs with partners that
    arrive any time before or after it, and each pair is stored once. These are ordinary joins: Spark
    splits the partitions of hot keys, and kept lines take disk and not memory. Every micro-batch
    reads the kept lines once for each side, so few large ones are cheaper than many small ones.
    """
    kept = f"{checkpoint}/lines"

    def pairs(batch: DataFrame, load: str) -> DataFrame:
        lines = parse_tagged_lines(batch, keep=()).where(F.col("tag").isin(left_tag, right_tag))
        write_load(lines, kept, load)
        known = read_loads(spark, kept, lines.schema)
        left, right = (known.where(F.col("tag") == tag) for tag in (left_tag, right_tag))
        new = F.col(LOAD) == load
        return paired_lines(left.where(new), right).unionByName(paired_lines(left.where(~new), right.where(new)))

    _append(_source(spark, source, LINES_SCHEMA, files_per_batch), output, checkpoint, pairs)
