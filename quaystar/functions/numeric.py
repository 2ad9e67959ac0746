"""Numeric column functions: safe casts, one-sided clamps and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_number(text: Column | str, type_name: str = "float") -> Column:
    """Cast text or a JSON number to ``type_name``; NULL when it is empty or not a number.

    ``try_cast`` keeps a bad value from failing the job under ANSI mode, and a NaN
    or infinite result also counts as not a number.
    """
    v = _col(text).try_cast(type_name)
    if type_name in ("float", "double"):
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return v


def clamp_lower_bound(lo: Column | str, hi: Column | str) -> Column:
    """``hi`` raised to ``lo`` where ``hi < lo``; a NULL on either side leaves ``hi`` as it is.

    ``greatest`` would skip NULLs and replace a missing ``hi`` with ``lo``, which is
    why the comparison is written out.
    """
    lo_c, hi_c = _col(lo), _col(hi)
    return F.when(hi_c < lo_c, lo_c).otherwise(hi_c)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as an unrounded double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
