"""Lines of two relations mixed in one file: ``tag, key, field, ...``.

Fields are split on comma-space. Field 1 is the relation tag, kept exactly (case
matters); field 2 is the join key read as a double with surrounding blanks ignored,
so ``2``, ``2.0`` and `` 2`` are one key. The line itself is kept unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.sources.fields import checked, computed_once, decimal_number, is_blank, refuse_malformed, strip_blanks, strip_one_cr, whole_id


def classify_tagged_lines(lines: DataFrame, line_col: str = "line", key_type: str = "double") -> DataFrame:
    """Add ``tag``, ``key`` and ``reason`` (null when usable, else ``blank``, ``field_count`` or ``key``).

    Doubles merge whole numbers beyond 2^53. ``key_type="bigint"`` keeps them apart and takes
    whole numbers only.
    """
    if key_type not in ("double", "bigint"):
        raise ValueError(f"key_type must be 'double' or 'bigint', got {key_type!r}")
    text = strip_blanks(F.get("_parts", 1))
    key = decimal_number(text) if key_type == "double" else whole_id(text)
    split = lines.select("*", F.split(F.col(line_col), ", ", -1).alias("_parts"))
    keyed = split.select(
        "*", F.get("_parts", 0).alias("_tag"), key.alias("_key")
    )
    reason = (
        F.when(is_blank(F.col(line_col)), F.lit("blank"))
        .when(F.size("_parts") < 2, F.lit("field_count"))
        .when(F.col("_key").isNull(), F.lit("key"))
    )
    return computed_once(
        keyed.select(*lines.columns, F.col("_tag").alias("tag"), F.col("_key").alias("key"), reason.alias("reason"))
    )


def parse_tagged_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",), key_type: str = "double", malformed: str = "drop"
) -> DataFrame:
    """Usable lines as ``(*keep, tag, key, line)``; blank lines are left out.

    Short lines and bad keys are left out too, or end the job with ``malformed="fail"``.
    """
    c = classify_tagged_lines(lines, line_col, key_type)
    return c.where(checked(F.col("reason"), F.col(line_col), malformed)).select(*keep, "tag", "key", F.col(line_col).alias("line"))


def tagged_line_quarantine(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Lines that cannot take part in a join: ``(line_id, line, reason)``."""
    c = classify_tagged_lines(lines, line_col)
    return c.where(F.col("reason").isNotNull()).select(id_col, line_col, "reason")


def load_tagged(lines: DataFrame, target: str, line_col: str = "line", malformed: str = "fail") -> None:
    """Replace the table at ``target`` by the lines' ``(tag, key, line)``, without a trailing carriage return.

    A malformed line ends the load before the table is touched; ``malformed="drop"`` leaves it out.
    """
    text = lines.withColumn(line_col, strip_one_cr(F.col(line_col)))
    if malformed == "fail":
        refuse_malformed(classify_tagged_lines(text, line_col), line_col)
    parse_tagged_lines(text, line_col, (), malformed=malformed).write.mode("overwrite").parquet(target)
