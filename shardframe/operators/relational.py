"""Global sort and inner equi-joins, including the join of two relations mixed in one file.

Spark plans the sort as a sampled range shuffle and the join as a broadcast or
shuffle join, so no bucketing by hand is needed for correct results. The
equal-width buckets of the original design are kept as their own operator
(:mod:`shardframe.operators.bounds`), where they show the skew a fixed-width split faces.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.operators.ordering import read_in_order, write_in_order


def sort_order(key: str, ascending: bool = True) -> Column:
    """Ascending with numbers first, then NaN, then nulls (descending: nulls first)."""
    return F.col(key).asc_nulls_last() if ascending else F.col(key).desc_nulls_first()


def sort_table(df: DataFrame, key: str, path: str, ascending: bool = True, drop_null_keys: bool = False) -> DataFrame:
    """Write ``df`` sorted on ``key`` to ``path`` and return it with a ``position`` from 1.

    Reading the files in name order gives the sorted order. Ties are in no fixed order.
    ``drop_null_keys=True`` leaves out rows with a null key.
    """
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    write_in_order(src, [sort_order(key, ascending)], path)
    return read_in_order(df.sparkSession, path, "position", base=1)


def output_columns(left: DataFrame, right: DataFrame, suffix: str = "_right") -> list[tuple[str, str, str]]:
    """``(side, source name, output name)``: all left columns, then all right ones, clashes suffixed."""
    taken = set(left.columns)
    out = [("left", c, c) for c in left.columns]
    for c in right.columns:
        name = c
        while name in taken:
            name = name + suffix
        taken.add(name)
        out.append(("right", c, name))
    return out


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffix: str = "_right",
) -> DataFrame:
    """Inner equi-join keeping all left columns then all right columns, both keys kept.

    Many-to-many; null keys never match. Spark broadcasts a small side, and its adaptive
    execution splits the partitions of hot keys on either side.
    Right-hand names that clash with left ones take ``suffix``, so self-joins work.
    """
    plan = output_columns(left, right, suffix)
    l = left.select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(left.columns)])
    r = right.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(right.columns)])
    lk = f"_l{left.columns.index(left_key)}"
    rk = f"_r{right.columns.index(right_key)}"
    l = l.where(F.col(lk).isNotNull())
    r = r.where(F.col(rk).isNotNull())
    joined = l.join(r, l[lk] == r[rk], "inner")
    names = []
    for side, src, out in plan:
        idx = (left.columns if side == "left" else right.columns).index(src)
        names.append(F.col(f"_l{idx}" if side == "left" else f"_r{idx}").alias(out))
    return joined.select(*names)


def paired_lines(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every line of ``left`` (key, line) with every one of ``right`` of an equal key: (key, left_line, right_line)."""
    first = left.select("key", F.col("line").alias("left_line"))
    second = right.select(F.col("key").alias("_rkey"), F.col("line").alias("right_line"))
    return first.join(second, F.col("key") == F.col("_rkey")).select("key", "left_line", "right_line")


def tagged_join(parsed: DataFrame, left_tag: str | None = None, right_tag: str | None = None) -> DataFrame:
    """Pair every left-tag line with every right-tag line of an equal numeric key.

    ``parsed`` holds ``(tag, key, line)``. Output ``(key, left_line, right_line)``; the key
    is the left line's. A key with ``a`` left and ``b`` right lines gives ``a*b`` rows;
    other tags are ignored. Without tags the input must hold exactly two, taken in
    sorted order.
    """
    if left_tag is None or right_tag is None:
        tags = sorted(r.tag for r in parsed.select("tag").distinct().limit(3).collect())
        if len(tags) != 2:
            raise ValueError(f"expected exactly two tags, found {tags}")
        left_tag, right_tag = tags
    return paired_lines(*(parsed.where(F.col("tag") == tag) for tag in (left_tag, right_tag)))


def key_pair_counts(parsed: DataFrame, left_tag: str, right_tag: str) -> DataFrame:
    """What each key gives in :func:`tagged_join`, without joining: (key, <left>_lines, <right>_lines, pairs)."""
    names = [f"{tag.lower()}_lines" for tag in (left_tag, right_tag)]
    counts = [F.count_if(F.col("tag") == tag).alias(name) for tag, name in zip((left_tag, right_tag), names, strict=True)]
    # Adding 0.0 turns -0.0 into 0.0.
    lines = parsed.where(F.col("tag").isin(left_tag, right_tag)).withColumn("key", F.col("key") + F.lit(0.0))
    return lines.groupBy("key").agg(*counts).withColumn("pairs", F.col(names[0]) * F.col(names[1]))


def unmatched_keys(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """Keys that only one of two named sides has, with its rows: (side, key, rows).

    Null keys match nothing, so they are listed for each side that has some. Rows are counted
    before the sides meet, so a hot key is one row there.
    """
    (first, left), (second, right) = sides.items()
    a = left.groupBy(F.col(key).alias("_a")).agg(F.count("*").alias("_rows_a"))
    b = right.groupBy(F.col(key).alias("_b")).agg(F.count("*").alias("_rows_b"))
    met = a.join(b, F.col("_a") == F.col("_b"), "full_outer").where("_rows_a is null or _rows_b is null")
    return met.select(
        F.when(F.col("_rows_b").isNull(), first).otherwise(second).alias("side"),
        F.coalesce("_a", "_b").alias(key),
        F.coalesce("_rows_a", "_rows_b").alias("rows"),
    )
