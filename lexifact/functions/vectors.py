"""Small vector expressions on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are computed on z clamped to this range, so p stays strictly inside (0, 1).
Z_CLAMP = 20.0


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length double arrays; NULL when either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def clamped_sigmoid(z: str | Column) -> Column:
    """``1 / (1 + e^-z)`` after clamping ``z`` to [-20, 20]; a NULL z counts as 0 (p = 0.5)."""
    z = F.col(z) if isinstance(z, str) else z
    zc = F.greatest(F.lit(-Z_CLAMP), F.least(F.lit(Z_CLAMP), F.coalesce(z, F.lit(0.0))))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NULL nor NaN nor infinite."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))
