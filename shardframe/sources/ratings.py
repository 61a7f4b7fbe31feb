"""Raw rating lines: ``userid::movieid::rating::timestamp``.

A line is valid when, after one trailing carriage return is removed, it splits on
``::`` into exactly four fields: whole-number user and movie ids within INT, a numeric
rating (NaN and values outside the rating domain are kept) and a whole-number
timestamp. Blanks around a field are ignored. Blank lines are skipped, not rejected.
The timestamp may have any number of digits; it is checked but not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.sources.fields import WHOLE_NUMBER, checked, computed_once, decimal_number, field, is_blank, refuse_malformed, strip_one_cr, whole_number

RATING_COLUMNS = ("userid", "movieid", "rating")
REJECT_REASONS = ("field_count", "userid", "movieid", "rating", "timestamp")


def classify_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``userid, movieid, rating, ts`` and ``reason`` to every line.

    ``reason`` is null for a valid line, ``blank`` for a skipped line, or the first
    failing check: ``field_count``, ``userid``, ``movieid``, ``rating``, ``timestamp``.
    Each step is its own projection, so a line is split and trimmed once.
    """
    text = lines.select("*", strip_one_cr(F.col(line_col)).alias("_text"))
    split = text.select("*", F.split("_text", "::", -1).alias("_parts"))
    fields = split.select(
        "*", F.size("_parts").alias("_nf"), *[field(F.col("_parts"), i).alias(f"_f{i}") for i in range(4)]
    )
    values = fields.select(
        "*",
        whole_number(F.col("_f0")).alias("_uid"),
        whole_number(F.col("_f1")).alias("_mid"),
        decimal_number(F.col("_f2")).alias("_rating"),
        whole_number(F.col("_f3"), None, None).alias("_ts"),
    )
    reason = (
        F.when(is_blank(F.col("_text")), F.lit("blank"))
        .when(F.col("_nf") != 4, F.lit("field_count"))
        .when(F.col("_uid").isNull(), F.lit("userid"))
        .when(F.col("_mid").isNull(), F.lit("movieid"))
        .when(F.col("_rating").isNull(), F.lit("rating"))
        .when(~F.coalesce(F.col("_f3").rlike(WHOLE_NUMBER), F.lit(False)), F.lit("timestamp"))
    )
    return computed_once(values.select(
        *lines.columns,
        F.col("_uid").cast("int").alias("userid"),
        F.col("_mid").cast("int").alias("movieid"),
        F.col("_rating").alias("rating"),
        F.col("_ts").alias("ts"),
        reason.alias("reason"),
    ))


def parse_rating_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), malformed: str = "drop"
) -> DataFrame:
    """The valid lines as ``(*keep, userid, movieid, rating)``; blank lines are left out.

    Malformed lines are left out too, or end the job with ``malformed="fail"``.
    """
    c = classify_rating_lines(lines, line_col)
    return c.where(checked(F.col("reason"), F.col(line_col), malformed)).select(*keep, *RATING_COLUMNS)


def rating_line_quarantine(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Every non-blank line the loads reject: ``(line_id, line, reason)``."""
    c = classify_rating_lines(lines, line_col)
    return c.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        id_col, line_col, "reason"
    )


def load_ratings(
    lines: DataFrame,
    target: str,
    mode: str = "append",
    line_col: str = "line",
    order_by: str | None = None,
    malformed: str = "fail",
) -> None:
    """Load the lines into the ratings table at ``target``.

    A malformed line ends the load before the table is touched; ``malformed="drop"`` leaves it out.

    ``mode="append"`` creates the table if absent and adds the rows, so loading twice
    adds them twice; ``mode="overwrite"`` replaces the table. With ``order_by`` the
    rows are stored in that column's order, so the table's storage order is its load
    order.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', got {mode!r}")
    if malformed == "fail":
        refuse_malformed(classify_rating_lines(lines, line_col), line_col)
    keep = (order_by,) if order_by else ()
    rows = parse_rating_lines(lines, line_col, keep, malformed)
    if order_by:
        rows = rows.orderBy(order_by).drop(order_by)
    rows.write.mode(mode).parquet(target)
