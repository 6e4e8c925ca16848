"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_date(col: Column | str) -> Column:
    """Epoch seconds to the UTC calendar date (1684713600 gives 2023-05-22).

    Works on whole days, so the result does not depend on the session's
    time zone.
    """
    return F.date_from_unix_date(F.floor(_c(col) / SECONDS_PER_DAY).cast("int"))


def truncate_toward_zero(col: Column | str) -> Column:
    """Drops the fraction of a number, toward zero (-2.7 gives -2)."""
    c = _c(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def label(*parts: Column | str) -> Column:
    """Joins parts into one label; null if any part is null."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def mint_iri(namespace: str, text: Column | str) -> Column:
    """Namespace plus text with spaces turned into ``_`` (no other escaping)."""
    return F.concat(F.lit(namespace), F.replace(_c(text), F.lit(" "), F.lit("_")))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when either side is null or ``den`` is 0."""
    return F.when(den != 0, num / den)


def argmax(arr: Column | str) -> Column:
    """Zero-based index of the first maximum of an array."""
    a = _c(arr)
    return F.array_position(a, F.array_max(a)) - 1


def linspace(lo: Column, hi: Column, n: int) -> Column:
    """``n`` evenly spaced values from ``lo`` to ``hi``, both included."""
    steps = F.sequence(F.lit(0), F.lit(n - 1))
    if n == 1:
        return F.array(lo)
    return F.transform(steps, lambda i: lo + (hi - lo) * i / F.lit(n - 1))


def default(col: Column | str, value) -> Column:
    """Replaces a missing value with ``value``."""
    return F.coalesce(_c(col), F.lit(value))
