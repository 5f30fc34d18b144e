"""Partitioning for compute-bound groups.

Shard and block kernels carry little data but a lot of sequential work. Adaptive execution merges
small shuffle partitions by byte size, which would put many such groups in one task and run them
one after another. A repartition with an explicit count is never merged, and a co-group keyed on
the same column reuses it without a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def partition_per_group(
    df: DataFrame, key: str | list[str], num_groups: int, spread: int = 4, max_partitions: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into ``spread * num_groups`` partitions.

    Several partitions per expected group keep two groups from sharing a task in most cases;
    the partitions left empty cost nothing. ``max_partitions`` caps the count when the number of
    groups grows with the data; the groups then share tasks evenly.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = max(1, spread * int(num_groups))
    if max_partitions is not None:
        n = min(n, max(1, int(max_partitions)))
    return df.repartition(n, *keys)
