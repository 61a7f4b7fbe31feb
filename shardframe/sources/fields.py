"""Field-level checks shared by the line parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchored with \A and \z: Java's $ would also match before a final line break.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBER = r"\A(?i)[+-]?(nan|inf|infinity)\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_blanks(value: Column) -> Column:
    """Remove spaces and tabs around a field."""
    return F.regexp_replace(value, r"\A[ \t]+|[ \t]+\z", "")


def is_blank(line: Column) -> Column:
    """Empty or only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) with blanks removed; null when the line has fewer fields."""
    return strip_blanks(F.get(parts, index))


def whole_number(value: Column, lo: int | None = INT_MIN, hi: int | None = INT_MAX) -> Column:
    """The field as a bigint when it is a whole number within ``[lo, hi]``, else null."""
    n = F.when(value.rlike(WHOLE_NUMBER), value.try_cast("bigint"))
    if lo is not None:
        n = F.when(n.between(lo, hi), n)
    return n


def decimal_number(value: Column) -> Column:
    """The field as a double when it is a decimal number or NaN/Infinity, else null."""
    ok = value.rlike(DECIMAL_NUMBER) | value.rlike(SPECIAL_NUMBER)
    return F.when(ok, value.try_cast("double"))


def whole_id(value: Column) -> Column:
    """The field as a bigint when it is a whole number, perhaps with a point and zeros behind it, else null."""
    return F.regexp_extract(value, r"\A([+-]?[0-9]+)(?:[.]0*)?\z", 1).try_cast("bigint")


def checked(reason: Column, line: Column, malformed: str) -> Column:
    """True for lines without a reject reason. ``malformed="fail"`` raises an error for rejected lines that aren't blank."""
    if malformed not in ("drop", "fail"):
        raise ValueError(f"malformed must be 'drop' or 'fail', got {malformed!r}")
    if malformed == "drop":
        return reason.isNull()
    error = F.raise_error(F.concat(F.lit("malformed line ("), reason, F.lit("): "), F.left(line, F.lit(200))))
    return F.when(reason.isNull(), True).when(reason == "blank", False).otherwise(error.cast("boolean"))


class MalformedLineError(ValueError):
    """A strict load met a malformed line: its ``line_id`` (if the lines are numbered), ``reason`` and ``line``."""

    def __init__(self, line_id: int | None, reason: str, line: str) -> None:
        self.line_id, self.reason, self.line = line_id, reason, line
        where = "" if line_id is None else f" at line {line_id}"
        super().__init__(f"malformed line ({reason}): {line[:200]}{where}")


def refuse_malformed(classified: DataFrame, line_col: str, id_col: str = "line_id") -> None:
    """Raise :class:`MalformedLineError` for the first malformed line, before a load touches its table.

    Replacing a table removes the old rows before new ones are written, so an error during the
    write would be too late. This takes a pass of its own over the lines.
    """
    number = F.col(id_col) if id_col in classified.columns else F.lit(None).cast("bigint")
    wrong = classified.where("reason is not null and reason <> 'blank'")
    first = wrong.agg(F.min(F.struct(number.alias("id"), "reason", F.col(line_col).alias("line"))).alias("first")).first()["first"]
    if first is not None:
        raise MalformedLineError(*first)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, but with its columns produced by a generator.

    A later filter on a derived column (such as a parse's ``reason``) would otherwise
    be pushed down into the scan with every expression behind it inlined, so each
    line would be split and trimmed once per reference. Filters cannot be pushed
    below a generator's output, so the expressions run once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
