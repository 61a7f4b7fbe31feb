"""Printed forms match Python's repr of floats and Python 2's repr of UTF-8 byte strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shardframe.functions.text import python_float_text, python_str_literal, trailing_comma_line

FLOATS = [3.0, 2.5, 1.52, 1e7, 1e-4, 0.001, -0.0, 1e16, 123456789.0, 1.5e-5, 12345678.9, -1e22, 0.1, 3.3, 1e300, 1e-300]


def test_float_text(spark):
    df = spark.createDataFrame([(v,) for v in FLOATS] + [(float("nan"),), (None,)], "x DOUBLE")
    got = [r.t for r in df.select(python_float_text("x").alias("t")).collect()]
    assert got == [repr(v) for v in FLOATS] + ["nan", None]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12), min_size=40, max_size=100))
def test_float_text_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.t for r in df.select(python_float_text("x").alias("t")).collect()]
    assert [float(t) for t in got] == values
    assert all("." in t or "e" in t for t in got)


def test_str_literal(spark):
    texts = ["Stone Echo (1998)", "it's", 'say "hi"', "both ' and \"", "back\\slash", "tab\tnl\ncr\r", "Ñandú", "😀", "\x7f", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r.t for r in df.select(python_str_literal("s").alias("t")).collect()]
    assert got == [repr(t.encode("utf-8"))[1:] for t in texts]


def test_trailing_comma_line(spark):
    df = spark.createDataFrame([(7, "Stone Echo (1998)", "Drama|War", 3.0), (8, None, "it's", None)], "id INT, title STRING, genre STRING, r DOUBLE")
    got = [r.v for r in df.select(trailing_comma_line(df.schema).alias("v")).collect()]
    assert got == ["7,'Stone Echo (1998)','Drama|War',3.0,", "8,None,\"it's\",None,"]
