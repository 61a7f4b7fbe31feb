"""Fragment and bucket numbers.

Two interval conventions exist and must not be mixed up:

* Range fragments (stored layouts) are right-closed. With ``n`` fragments over
  ``[lo, hi]`` and width ``w = (hi - lo) / n``, fragment 0 is ``[lo, lo + w]`` and
  fragment ``i`` is ``(lo + i*w, lo + (i+1)*w]``: a boundary value goes to the lower
  fragment.
* Equal-width buckets (cut from the data's own min and max for sorting and joining)
  are left-closed. Bucket ``i`` is ``[lo + i*w, lo + (i+1)*w)`` and the last bucket
  also holds ``hi``: a boundary value goes to the upper bucket.

Both multiply before dividing, ``(x - lo) * n / (hi - lo)``, which keeps every
half-step boundary exact in double arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_fragment_count(n: object) -> int:
    """Reject anything but an integer of at least 1 (booleans included)."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"fragment count must be an integer of at least 1, got {n!r}")
    return n


def in_domain(value: str | Column, lo: float, hi: float) -> Column:
    """True for a non-null, non-NaN value in ``[lo, hi]``; false otherwise (never null)."""
    x = _col(value)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi)), F.lit(False))


def range_fragment(value: str | Column, n: int, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Right-closed range fragment of ``value``; null for null, NaN or out-of-domain values."""
    check_fragment_count(n)
    if not hi > lo:
        raise ValueError(f"empty domain [{lo}, {hi}]")
    x = _col(value)
    raw = F.ceil((x - F.lit(lo)) * F.lit(float(n)) / F.lit(float(hi - lo))) - F.lit(1)
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))
    return F.when(in_domain(x, lo, hi), clamped.cast("int"))


def range_fragment_of_value(x: float, n: int, lo: float = 0.0, hi: float = 5.0) -> int | None:
    """The fragment of one literal, with the same double arithmetic as :func:`range_fragment`."""
    if x is None or math.isnan(x) or x < lo or x > hi:
        return None
    raw = math.ceil((x - lo) * float(n) / float(hi - lo)) - 1
    return min(max(raw, 0), n - 1)


def range_fragment_bounds(n: int, lo: float = 0.0, hi: float = 5.0) -> list[tuple[int, float, float]]:
    """``(fragment, lower, upper)`` for each fragment, from the closed form ``lo + i*(hi-lo)/n``."""
    check_fragment_count(n)
    width = float(hi - lo)
    return [(i, lo + i * width / n, lo + (i + 1) * width / n) for i in range(n)]


def equal_width_bucket(
    value: str | Column, lo: float | None, hi: float | None, buckets: int = 5
) -> Column:
    """Left-closed equal-width bucket over ``[lo, hi]``; the last bucket also holds ``hi``.

    ``lo`` and ``hi`` are the data's own smallest and largest keys. If they are equal
    every keyed row goes to the last bucket. Null and NaN keys get a null bucket.
    """
    check_fragment_count(buckets)
    x = _col(value)
    keyed = x.isNotNull() & ~F.isnan(x)
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(keyed, F.lit(buckets - 1))
    raw = F.floor((x - F.lit(float(lo))) * F.lit(float(buckets)) / F.lit(float(hi - lo)))
    return F.when(keyed, F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int"))
