"""Partitioned layouts: a table split into ``n`` numbered fragments.

A layout is one Parquet dataset partitioned by an integer column ``part`` and the load that
stored a row (``<root>/part=<i>/load=<name>/``, see :mod:`shardframe.operators.storage`), plus a
``<root>/_layout/`` record describing it: the scheme,
``n``, the key and domain for range layouts, the label prefix and the stored schema.
The record is needed because an empty fragment has no folder and an empty layout has
no files to infer a schema from. Parquet readers skip ``_``-prefixed folders, so the
record never shows up as data.

Three schemes:

* ``range``: fragment by :func:`shardframe.functions.range_fragment` of a numeric
  key over a fixed domain (right-closed, equal width).
* ``round_robin``: row ``k`` of a defined order goes to fragment ``k mod n``; later
  inserts continue from ``rows mod n``.
* ``quantile``: fragments of nearly equal size in the order of a key, between cut
  points taken from the data.

Writes never funnel data through ``n`` tasks: every task writes its own rows to the
fragments they belong to.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardframe.functions.partition import (
    check_fragment_count,
    range_fragment,
    range_fragment_bounds,
    range_fragment_of_value,
)
from shardframe.operators.bounds import quantile_cuts
from shardframe.operators.ordering import read_in_order, storage_positions, write_in_order
from shardframe.operators.storage import FIRST_LOAD, LOAD, read_loads, unsorted_writes
from shardframe.session import new_run_dir, path_exists, read_small_text, write_small_text

PART = "part"
RANGE_PREFIX = "RangeRatingsPart"
ROUND_ROBIN_PREFIX = "RoundRobinRatingsPart"
QUANTILE_PREFIX = "QuantileRatingsPart"
STORAGE_ORDER = "storage"
#: Clustered rows are stored in short pages, which readers pass over one by one by their bounds.
SHORT_PAGES = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Layout:
    """An opened layout. Cheap to create; every scan reads the files afresh."""

    spark: SparkSession
    root: str
    scheme: str
    n: int
    prefix: str
    schema: T.StructType
    key: str | None = None
    lo: float | None = None
    hi: float | None = None
    cuts: tuple[float, ...] = ()
    lookup: tuple[str, ...] = ()

    @property
    def row_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != PART]

    def scan(self) -> DataFrame:
        """Every stored row with its ``part``."""
        return read_loads(self.spark, self.root, self.schema).drop(LOAD)

    @property
    def write_options(self) -> dict[str, str]:
        """What every write to this layout asks of the Parquet writer."""
        return lookup_options(self.lookup)

    def label(self) -> Column:
        """The fragment's name: the prefix followed by the full fragment number."""
        return F.concat(F.lit(self.prefix), F.col(PART).cast("string"))

    def labelled(self, columns: Sequence[str] | None = None) -> DataFrame:
        cols = list(columns) if columns is not None else self.row_columns
        return self.scan().select(self.label().alias("fragment"), *cols)

    def reconstruct(self) -> DataFrame:
        """The union of all fragments without the fragment column."""
        return self.scan().select(*self.row_columns)

    def sizes(self) -> DataFrame:
        """``(part, rows)`` for fragments 0 to n-1, empty ones with 0."""
        counts = self.scan().groupBy(PART).agg(F.count(F.lit(1)).alias("rows"))
        every = self.spark.range(self.n).select(F.col("id").cast("int").alias(PART))
        return every.join(counts, PART, "left").select(PART, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    def row_count(self) -> int:
        return self.scan().count()

    def fragment_of(self, value: str | Column) -> Column:
        """The range fragment of ``value`` under the stored bounds."""
        self._require("range")
        return range_fragment(value, self.n, self.lo, self.hi)

    def key_filter(self, lo: float, hi: float) -> Column:
        """Fragments that can hold keys in ``[lo, hi]``; all fragments for round robin.

        Literal bounds fold into a partition filter, so only those folders are listed.
        """
        if self.scheme == "quantile" and lo is not None and hi is not None:
            return F.col(PART).between(bisect_left(self.cuts, lo), bisect_left(self.cuts, hi))
        if self.scheme != "range":
            return F.lit(True)
        if lo is None or hi is None or lo > hi or hi < self.lo or lo > self.hi:
            return F.lit(False)
        first = range_fragment_of_value(max(lo, self.lo), self.n, self.lo, self.hi)
        last = range_fragment_of_value(min(hi, self.hi), self.n, self.lo, self.hi)
        return F.col(PART).between(first, last)

    def values_filter(self, values: Sequence[float]) -> Column:
        """Fragments that can hold one of the keys ``values``; all fragments for round robin."""
        if self.scheme == "quantile":
            return F.col(PART).isin(sorted({bisect_left(self.cuts, v) for v in values}))
        if self.scheme != "range":
            return F.lit(True)
        found = {range_fragment_of_value(v, self.n, self.lo, self.hi) for v in values}
        return F.col(PART).isin(sorted(found - {None}))

    def bounds(self) -> DataFrame:
        """``(partitionnum, minrating, maxrating)``, one row per range fragment."""
        self._require("range")
        rows = range_fragment_bounds(self.n, self.lo, self.hi)
        return self.spark.createDataFrame(rows, "partitionnum INT, minrating DOUBLE, maxrating DOUBLE")

    def cursor(self) -> DataFrame:
        """``(partitionnum, tablenextinsert)``: the fragment count and ``rows mod n``."""
        self._require("round_robin")
        total = self.scan().agg(F.count(F.lit(1)).alias("rows"))
        return total.select(
            F.lit(self.n).cast("int").alias("partitionnum"),
            F.pmod(F.col("rows"), F.lit(self.n)).cast("int").alias("tablenextinsert"),
        )

    def _require(self, scheme: str) -> None:
        if self.scheme != scheme:
            raise ValueError(f"{self.root} is a {self.scheme} layout, not {scheme}")


def _meta_path(root: str) -> str:
    return f"{root.rstrip('/')}/_layout/layout.json"


def _write_meta(spark: SparkSession, root: str, meta: dict) -> None:
    """Write the layout record once, after the data; inserts never change it."""
    record = {k: (json.dumps(v) if k == "schema" else v) for k, v in meta.items()}
    write_small_text(spark, _meta_path(root), json.dumps(record))


def layout_record(spark: SparkSession, root: str) -> dict:
    """The layout record as written: scheme, n, key, domain and bounds or cursor, prefix, schema."""
    return json.loads(read_small_text(spark, _meta_path(root)))


def open_layout(spark: SparkSession, root: str) -> Layout:
    """Open the layout stored at ``root``."""
    if not path_exists(spark, _meta_path(root)):
        raise ValueError(f"{root} holds no layout record")
    meta = json.loads(read_small_text(spark, _meta_path(root)))
    return Layout(
        spark=spark,
        root=root,
        scheme=meta["scheme"],
        n=int(meta["n"]),
        prefix=meta["prefix"],
        schema=T.StructType.fromJson(json.loads(meta["schema"])),
        key=meta.get("key"),
        lo=meta.get("lo"),
        hi=meta.get("hi"),
        cuts=tuple(meta.get("cuts", ())),
        lookup=tuple(meta.get("lookup", ())),
    )


def _prepare_target(spark: SparkSession, root: str, mode: str) -> str:
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', got {mode!r}")
    if mode == "error" and path_exists(spark, root):
        raise FileExistsError(f"a layout already exists at {root}")
    return "errorifexists" if mode == "error" else "overwrite"


def lookup_options(columns: Sequence[str]) -> dict[str, str]:
    """Bloom filters for ``columns``: a search for one value then passes over row groups without it."""
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def _store(rows: DataFrame, root: str, mode: str, lookup: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Append ``rows``, which carry their ``part``, to the first load, or create the layout with them."""
    writer = rows.withColumn(LOAD, F.lit(FIRST_LOAD)).write.mode(mode).options(**lookup_options(lookup), **(options or {}))
    with unsorted_writes(rows.sparkSession):
        writer.partitionBy(PART, LOAD).parquet(root)


def _stored_schema(rows: DataFrame) -> T.StructType:
    return T.StructType(list(rows.schema.fields) + [T.StructField(PART, T.IntegerType(), True)])


def write_range_layout(
    df: DataFrame,
    root: str,
    n: int,
    key: str = "rating",
    lo: float = 0.0,
    hi: float = 5.0,
    invalid: str = "raise",
    mode: str = "error",
    prefix: str = RANGE_PREFIX,
) -> Layout:
    """Split ``df`` into ``n`` equal-width, right-closed fragments of ``key`` over ``[lo, hi]``.

    Rows whose key is null, NaN or outside the domain fail the write
    (``invalid="raise"``, checked inside the same pass) or are left out
    (``invalid="drop"``). An existing layout is kept unless ``mode="overwrite"``.
    """
    check_fragment_count(n)
    if invalid not in ("raise", "drop"):
        raise ValueError(f"invalid must be 'raise' or 'drop', got {invalid!r}")
    spark = df.sparkSession
    write_mode = _prepare_target(spark, root, mode)
    part = range_fragment(key, n, lo, hi)
    if invalid == "drop":
        out = df.withColumn(PART, part).where(F.col(PART).isNotNull())
    else:
        out = df.withColumn(
            PART,
            F.when(part.isNull(), F.raise_error(F.lit(f"{key} outside [{lo}, {hi}] or missing"))).otherwise(part),
        )
    out = out.withColumn(PART, F.col(PART).cast("int"))
    _store(out, root, write_mode)
    bounds = [[i, b_lo, b_hi] for i, b_lo, b_hi in range_fragment_bounds(n, lo, hi)]
    meta = dict(
        scheme="range", n=n, key=key, lo=float(lo), hi=float(hi), bounds=bounds, prefix=prefix,
        schema=_stored_schema(df).jsonValue(),
    )
    _write_meta(spark, root, meta)
    return open_layout(spark, root)


def write_quantile_layout(
    df: DataFrame, root: str, n: int, key: str, prefix: str = QUANTILE_PREFIX, clustered: bool = False
) -> Layout:
    """Split ``df`` into ``n`` fragments of nearly equal size, in the order of the number ``key``.

    A fragment holds the keys above the cut before it, up to and including its own, so equal
    keys share a fragment. Rows without a key go to fragment 0. The cuts are kept in the layout
    record, and queries on the key read only the fragments between their bounds. ``clustered``
    also stores the rows of each fragment in the order of the key.
    """
    check_fragment_count(n)
    spark = df.sparkSession
    write_mode = _prepare_target(spark, root, "error")
    cuts = [row[1] for row in quantile_cuts(df, key, n).orderBy("cut").collect()]
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(key))
    part = F.greatest(F.size(above), F.lit(0)) if cuts else F.lit(0)
    placed = df.withColumn(PART, part.cast("int"))
    if clustered:
        # Each file then covers a short stretch of the key, and so does each of its row groups and pages.
        _store(placed.repartitionByRange(PART, key).sortWithinPartitions(PART, key), root, write_mode, options=SHORT_PAGES)
    else:
        _store(placed, root, write_mode)
    meta = dict(scheme="quantile", n=n, key=key, cuts=cuts, prefix=prefix, schema=_stored_schema(df).jsonValue())
    _write_meta(spark, root, meta)
    return open_layout(spark, root)


def round_robin_positions(df: DataFrame, order_by: Sequence[Column | str] | str, position_col: str) -> DataFrame:
    """``df`` with a 0-based position in the given order (``"storage"`` for storage order)."""
    if isinstance(order_by, str) and order_by == STORAGE_ORDER:
        return storage_positions(df, position_col, base=0)
    spark = df.sparkSession
    sorted_path = new_run_dir(spark, "ordered")
    write_in_order(df, list(order_by), sorted_path)
    return read_in_order(spark, sorted_path, position_col, base=0)


def write_round_robin_layout(
    df: DataFrame,
    root: str,
    n: int,
    order_by: Sequence[Column | str] | str,
    mode: str = "error",
    prefix: str = ROUND_ROBIN_PREFIX,
    columns: Sequence[str] | None = None,
    lookup: Sequence[str] = (),
) -> Layout:
    """Deal ``df`` to ``n`` fragments in turn: row ``k`` of ``order_by`` goes to fragment ``k mod n``.

    ``order_by`` is a list of sort columns or ``"storage"`` for the physical order of
    a Parquet scan. Every row is stored, whatever its values. ``columns`` picks the
    stored columns (default all), so the order may use columns that are not stored. Rows are also
    found by single values of the ``lookup`` columns without reading all of their fragments.
    """
    check_fragment_count(n)
    spark = df.sparkSession
    write_mode = _prepare_target(spark, root, mode)
    columns = list(columns) if columns is not None else df.columns
    positioned = round_robin_positions(df, order_by, "_rr_pos")
    out = positioned.select(*columns, F.pmod(F.col("_rr_pos"), F.lit(n)).cast("int").alias(PART))
    _store(out, root, write_mode, lookup)
    # The cursor as written; later inserts leave the record alone and derive it from the data.
    schema = _stored_schema(df.select(*columns))
    rows = read_loads(spark, root, schema).count()
    meta = dict(scheme="round_robin", n=n, cursor=rows % n, prefix=prefix, lookup=list(lookup), schema=schema.jsonValue())
    _write_meta(spark, root, meta)
    return open_layout(spark, root)


def conform(layout: Layout, rows: DataFrame) -> DataFrame:
    """``rows`` in the layout's stored columns and types; missing columns become null."""
    fields = [f for f in layout.schema.fields if f.name != PART]
    extra = set(rows.columns) - {f.name for f in fields} - {PART}
    if extra:
        raise ValueError(f"columns {sorted(extra)} are not stored by the layout at {layout.root}")
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    )


def insert_range(layout: Layout, rows: DataFrame, invalid: str = "drop") -> Layout:
    """Route new rows into their range fragments under the stored bounds and append them.

    The layout record is not changed. Rows with a null, NaN or out-of-domain key are
    left out (``invalid="drop"``) or fail the write (``"raise"``). Returns the layout
    opened afresh, so later scans see the new files.
    """
    layout._require("range")
    new = conform(layout, rows)
    part = layout.fragment_of(layout.key)
    if invalid == "drop":
        out = new.withColumn(PART, part).where(F.col(PART).isNotNull())
    else:
        out = new.withColumn(PART, F.when(part.isNull(), F.raise_error(F.lit("key outside the layout's domain"))).otherwise(part))
    _store(out, layout.root, "append", layout.lookup)
    return open_layout(layout.spark, layout.root)


def round_robin_assign(
    layout: Layout, rows: DataFrame, order_by: Sequence[Column | str] | str, start: int
) -> DataFrame:
    """New rows with ``part = (start + j) mod n`` for the ``j``-th row (from 0) of ``order_by``.

    Columns of ``rows`` that the layout does not store (such as a line number used
    only for ordering) are dropped after positioning; stored columns that ``rows``
    lacks become null.
    """
    positioned = round_robin_positions(rows, order_by, "_rr_pos")
    stored = [f for f in layout.schema.fields if f.name != PART]
    return positioned.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored],
        F.pmod(F.lit(start) + F.col("_rr_pos"), F.lit(layout.n)).cast("int").alias(PART),
    )


def insert_round_robin(layout: Layout, rows: DataFrame, order_by: Sequence[Column | str] | str) -> Layout:
    """Append new rows continuing the cursor: row ``j`` of ``order_by`` goes to ``(C + j) mod n``.

    ``C`` is the layout's row count, fixed before the append starts. The order columns
    may include columns the layout does not store (such as a line number).
    """
    layout._require("round_robin")
    start = layout.row_count()
    out = round_robin_assign(layout, rows, order_by, start)
    _store(out, layout.root, "append", layout.lookup)
    return open_layout(layout.spark, layout.root)


def append_assigned(layout: Layout, rows: DataFrame) -> Layout:
    """Append rows that already carry their ``part``; a part outside 0..n-1 fails the write."""
    stored = [f for f in layout.schema.fields if f.name != PART]
    part = F.col(PART).cast("int")
    checked = F.when(part.between(0, layout.n - 1), part).otherwise(
        F.raise_error(F.lit(f"part outside 0..{layout.n - 1}"))
    )
    out = rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored],
        checked.cast("int").alias(PART),
    )
    _store(out, layout.root, "append", layout.lookup)
    return open_layout(layout.spark, layout.root)
