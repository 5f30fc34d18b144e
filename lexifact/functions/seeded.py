"""Reproducible pseudo-random numbers computed from values, never from partition layout.

``seeded_hash(seed, a, b, ...)`` is Spark's 64-bit xxHash of ``(seed, a, b, ...)`` reduced to
``[0, 2^32)``. It depends only on its arguments, so shard choice, block assignment, orderings and
initial factors are the same however the data is partitioned, and a task retried after an executor
loss recomputes the very same values. The hash is a built-in, code-generated expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def seeded_hash(seed, *parts) -> Column:
    """Unsigned 32-bit hash of ``seed`` and ``parts`` (bigint column)."""
    return F.pmod(F.xxhash64(_as_col(seed).cast("long"), *[_as_col(p) for p in parts]), F.lit(_TWO_32))


def seeded_uniform(seed, *parts) -> Column:
    """Uniform double in ``[0, 1)`` derived from :func:`seeded_hash`."""
    return seeded_hash(seed, *parts) / F.lit(float(_TWO_32))
