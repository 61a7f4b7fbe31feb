"""Text forms of values, as the project's text outputs print them.

The outputs follow Python's printed forms: ``repr`` of a float (``3.0``, ``2.5``,
``1e-05``, ``nan``) and the Python 2 ``repr`` of a UTF-8 byte string (quoted, with
``\\xNN`` escapes). Both are built from Spark string functions, no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_float_text(value: str | Column, nan: str = "nan", inf: str = "inf") -> Column:
    """A double as Python prints it: a fractional part always shown, ``nan`` and ``inf`` spelt out.

    Decimal exponents from -4 to 15 are written out (``0.0001``, ``10000000.0``), others as
    ``1e+16`` or ``1.5e-05``. The digits are those of Spark's own cast, so they read back as the
    same double. Null stays null.
    """
    text = _col(value).cast("double").cast("string")
    parts = F.split(text, "E")
    digits = F.regexp_replace(F.regexp_replace(parts[0], r"\.0$", ""), "[-.]", "")
    exp = parts[1].try_cast("int")
    size = F.length(digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    rest = digits.substr(F.lit(2), size)
    power = F.format_string("e%s%02d", F.when(exp < 0, "-").otherwise("+"), F.abs(exp))
    scientific = F.concat(F.left(digits, F.lit(1)), F.when(size > 1, F.concat(F.lit("."), rest)).otherwise(""), power)
    whole = F.concat(F.left(F.rpad(digits, 16, "0"), exp + 1), F.lit("."), F.when(size > exp + 1, digits.substr(exp + 2, size)).otherwise("0"))
    moved = F.when(exp == -4, F.concat(F.lit("0.000"), digits)).when(exp.between(0, 15), whole).otherwise(scientific)
    return (
        F.when(text == "NaN", nan)
        .when(text.endswith("Infinity"), F.concat(sign, F.lit(inf)))
        .when(text.contains("E"), F.concat(sign, moved))
        .otherwise(text)
    )


def python_str_literal(value: str | Column) -> Column:
    """Python 2 ``repr`` of the value's UTF-8 bytes.

    Single quotes, or double quotes when the text holds a single quote and no double
    quote. Backslash and the enclosing quote are escaped; tab, newline and carriage
    return print as ``\\t``, ``\\n``, ``\\r``; every other byte outside printable ASCII
    prints as ``\\x`` and two lower-case hex digits. Null stays null.
    """
    s = _col(value)
    use_double = (F.instr(s, "'") > 0) & (F.instr(s, '"') == 0)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    quote_hex = F.when(use_double, F.lit("22")).otherwise(F.lit("27"))
    pairs = F.regexp_extract_all(F.lower(F.hex(F.encode(s, "UTF-8"))), F.lit("([0-9a-f]{2})"), 1)

    def byte_text(h: Column) -> Column:
        code = F.conv(h, 16, 10).cast("int")
        return (
            F.when(h == "5c", F.lit("\\\\"))
            .when(h == quote_hex, F.concat(F.lit("\\"), quote))
            .when(h == "09", F.lit("\\t"))
            .when(h == "0a", F.lit("\\n"))
            .when(h == "0d", F.lit("\\r"))
            .when(code.between(32, 126), F.decode(F.unhex(h), "US-ASCII"))
            .otherwise(F.concat(F.lit("\\x"), h))
        )

    body = F.array_join(F.transform(pairs, byte_text), "")
    return F.when(s.isNotNull(), F.concat(quote, body, quote))


def value_text(field: T.StructField, value: Column) -> Column:
    """Printed form of one value for the trailing-comma export; null prints as ``None``."""
    dt = field.dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        text = python_float_text(value)
    elif isinstance(dt, T.StringType):
        text = python_str_literal(value)
    elif isinstance(dt, T.BooleanType):
        text = F.when(value, F.lit("True")).when(~value, F.lit("False"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("None"))


def trailing_comma_line(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """One line per row: each value's printed form followed by a comma, so lines end in a comma."""
    names = columns or schema.fieldNames()
    fields = {f.name: f for f in schema.fields}
    parts = []
    for name in names:
        parts.append(value_text(fields[name], F.col(name)))
        parts.append(F.lit(","))
    return F.concat(*parts)
