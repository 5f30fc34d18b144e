"""Exact duplicates of whole texts, found with counting quotient filters.

A 64-bit fingerprint of the text is split into a quotient (its block) and a remainder. Every task
builds one filter over its own rows: per block the sorted remainders with their counts. Filters
merge without loss by merging the sorted remainders of a block and adding counts. Only texts whose
fingerprint counts more than one are read again and grouped by their bytes, so a fingerprint that
two different texts share never joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.staging import staged
from lexifact.sources.tables import read_table

BLOCK_BITS = 12
_FLUSH_ROWS = 2_000_000
_FILTER = "block int, remainders binary, counts binary"
_REMAINDER_MASK = np.uint64((1 << (64 - BLOCK_BITS)) - 1)


def build_filter(fingerprints: np.ndarray) -> pa.RecordBatch:
    """The counting quotient filter of one set of fingerprints: a row per occupied block."""
    values, counts = np.unique(fingerprints.astype(np.int64).view(np.uint64), return_counts=True)
    blocks = (values >> np.uint64(64 - BLOCK_BITS)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
    ends = np.append(cuts[1:], len(values))
    remainders = values & _REMAINDER_MASK
    return pa.RecordBatch.from_arrays(
        [
            pa.array(blocks[cuts], pa.int32()),
            pa.array([remainders[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            pa.array([counts[a:b].astype("<i8").tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        ],
        names=["block", "remainders", "counts"],
    )


def merge_block(block: int, remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one block of several filters; returns its fingerprints (signed) and summed counts."""
    r = np.concatenate([np.frombuffer(x, np.uint64) for x in remainders])
    c = np.concatenate([np.frombuffer(x, "<i8") for x in counts])
    order = np.argsort(r, kind="stable")  # the inputs are sorted runs, which a stable sort merges
    r, c = r[order], c[order]
    first = np.flatnonzero(np.concatenate([[True], r[1:] != r[:-1]]))
    return (r[first] | (np.uint64(block) << np.uint64(64 - BLOCK_BITS))).view(np.int64), np.add.reduceat(c, first)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        if sum(map(len, held)) >= _FLUSH_ROWS:
            yield build_filter(np.concatenate(held))
            held = []
    if sum(map(len, held)):
        yield build_filter(np.concatenate(held))


def _repeated(table: pa.Table) -> pa.Table:
    prints, counts = merge_block(table["block"][0].as_py(), table["remainders"].to_pylist(), table["counts"].to_pylist())
    return pa.table({"fingerprint": pa.array(prints[counts > 1], pa.int64())})


def squeezed(text: str | F.Column) -> F.Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    Rows whose squeezed texts are equal form a group, and the row with the smallest id stays. Null
    texts count as empty texts. A null id never wins over another; in a group of null ids only,
    keep_id is null. Rows that repeat the winning id are all marked kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), squeezed(text_col).alias("body"))
    rows = rows.withColumn("fingerprint", F.xxhash64("body"))
    keys = staged(rows.select("id", "fingerprint", F.sha2("body", 256).alias("text_sha256")), "exact-keys")
    repeated = staged(
        keys.select("fingerprint").mapInArrow(_filters, _FILTER).groupBy("block").applyInArrow(_repeated, "fingerprint long"),
        "exact-repeated",
    )
    same_bytes = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    groups = staged(same_bytes.select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"), "exact-groups")
    joined = keys.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256",
    )


def duplicates_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
