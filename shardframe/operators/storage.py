"""Tables that are stored by load.

Every write is a load with a name of its own and lies in folders named after it, below those of
other partition columns: ``part=2/load=<name>/``. An ordinary Parquet reader sees all rows, with the
load's name as one more column. Storing a load again replaces what it stored before and nothing
else, so a job or a micro-batch that runs twice adds its rows once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardframe.session import any_match

LOAD = "load"
FIRST_LOAD = "first"
#: Files that one task writes at the same time.
OPEN_FILES = 8


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Lets a task write the files of a few partitions at once, instead of sorting all of its rows in memory first.

    Tasks with more than ``OPEN_FILES`` partitions sort what is left.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_load(rows: DataFrame, root: str, load: str, partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Store ``rows`` at ``root`` as this load, in place of what it stored there before.

    Other loads stay as they are. ``root`` may be new, but must not hold files outside of loads,
    which readers would no longer see.
    """
    if LOAD in (c.lower() for c in rows.columns):
        raise ValueError(f"a column named {LOAD!r} can't be stored: it names the load of a row")
    if any_match(rows.sparkSession, f"{root.rstrip('/')}/*.parquet"):
        raise ValueError(f"{root} is not stored by load; store its rows anew with write_load")
    writer = rows.withColumn(LOAD, F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_writes(rows.sparkSession):
        writer.options(**(options or {})).partitionBy(*partition_by, LOAD).parquet(root)


def read_loads(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every load in ``schema``, and ``load``. An empty table needs the schema."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])).parquet(root)
