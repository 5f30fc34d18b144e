"""Passages that repeat earlier text, found with an index of all runs of twenty words.

The corpus is cut into blocks, and every run of twenty words in a block is indexed by a hash; the index
is split by hash, and each split tells which runs start earlier in some block. Repeated runs that touch
or overlap are merged into spans, which are cut out; the parts of a span may come from different sources.

A run is identified by the split it is in and 64 further bits, taken from two independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.shingles import mixed, run_hashes, word_hashes
from lexifact.llm.staging import ids_repeat, numbered
from lexifact.sources.tables import read_table

MIN_WORDS = 20
BLOCK_WORDS = 1_500_000
_NO_ID = -(1 << 63)
_ENTRY = "split int, docs binary, counts binary, starts binary, runs binary"


def _doc_deltas(docs: np.ndarray) -> bytes:
    """Ascending ids as differences, which compress well."""
    return np.diff(docs, prepend=0).tobytes()


def index_block(docs: list[int], words: list[np.ndarray], splits: int, size: int) -> Iterator[tuple]:
    """Index the runs of one block of documents in ascending id order.

    Yields (split, ids, runs per id, starts, run hashes). Only the first of equal runs in the block is
    indexed; the others are known repeats and come with split -1 and no hashes.
    """
    runs = [run_hashes(w, size) for w in words]
    sizes = np.array([len(r) for r in runs])
    run = np.concatenate(runs)
    other = np.concatenate([run_hashes(w, size, 0xC2B2AE3D27D4EB4F) for w in words])
    doc = np.repeat(np.arange(len(docs)), sizes)
    start = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids = np.array(docs, np.int64)
    order = np.argsort(run, kind="stable")
    new = np.concatenate([[True], run[order][1:] != run[order][:-1]]) if len(run) else np.zeros(0, bool)
    split = np.empty(len(run), np.int64)
    split[order] = np.where(new, (other[order] % np.uint64(splits)).astype(np.int64), -1)
    by_split = np.argsort(split, kind="stable")
    cuts = np.searchsorted(split[by_split], np.arange(-1, splits + 1))
    for s, a, b in zip(range(-1, splits), cuts, cuts[1:]):
        if a < b:
            mine = by_split[a:b]
            present, counts = np.unique(doc[mine], return_counts=True)
            yield s, ids[present], counts.astype(np.uint32), start[mine].astype(np.uint32), run[mine] if s >= 0 else run[:0]


def _index(splits: int, size: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            held.sort(key=lambda x: x[0])
            # Known repeats need no index; they travel as splits below 0, spread by their first id.
            rows = [
                (s if s >= 0 else -1 - int(d[0]) % splits, _doc_deltas(d), c.tobytes(), _starts_written(t, c), r.tobytes())
                for s, d, c, t, r in index_block([i for i, _ in held], [w for _, w in held], splits, size)
            ]
            types = [pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names=["split", "docs", "counts", "starts", "runs"])

        held: list[tuple[int, np.ndarray]] = []
        total = 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                words = word_hashes(text.as_py())
                if len(words) >= size:
                    held.append((doc.as_py(), words))
                    total += len(words)
                if total >= BLOCK_WORDS:
                    yield block(held)
                    held, total = [], 0
        if held:
            yield block(held)

    return entries


def _starts_written(starts: np.ndarray, counts: np.ndarray) -> bytes:
    """Starts as steps from the one before in the same document, in 16 bits where all steps fit."""
    steps = np.diff(starts.astype(np.int64), prepend=0)
    firsts = np.cumsum(counts) - counts
    steps[firsts] = starts[firsts]
    small = steps.max() < 1 << 16
    return bytes([2 if small else 4]) + steps.astype(np.uint16 if small else np.uint32).tobytes()


def _starts_read(written: bytes, counts: np.ndarray) -> np.ndarray:
    steps = np.frombuffer(written, np.uint16 if written[0] == 2 else np.uint32, offset=1).astype(np.int64)
    total = np.cumsum(steps)
    firsts = np.cumsum(counts) - counts
    return total - np.repeat(total[firsts] - steps[firsts], counts)


def _repeats(table: pa.Table) -> pa.Table:
    """The runs of one split of the index that start earlier as well.

    They are dealt to buckets of documents, each with its ids and starts in one row, so that the number
    of rows does not grow with the splits a document's runs lie in.
    """
    splits = table["splits"][0].as_py()
    columns = {name: table[name].to_pylist() for name in ("docs", "counts", "starts", "runs")}
    counts = [np.frombuffer(c, np.uint32).astype(np.int64) for c in columns["counts"]]
    doc = np.concatenate([np.repeat(np.cumsum(np.frombuffer(d, np.int64)), c) for d, c in zip(columns["docs"], counts)])
    start = np.concatenate([_starts_read(s, c) for s, c in zip(columns["starts"], counts)])
    if table["split"][0].as_py() >= 0:
        run = np.concatenate([np.frombuffer(r, np.uint64) for r in columns["runs"]])
        order = np.argsort(run, kind="stable")
        equal = run[order][1:] == run[order][:-1]
        several = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])] if len(run) else order
        run, doc, start = run[several], doc[several], start[several]
        order = np.lexsort((start, doc, run))
        run, doc, start = run[order], doc[order], start[order]
        first = np.flatnonzero(np.diff(run, prepend=run[:1] + np.uint64(1)) != 0)
        source = np.repeat(first, np.diff(np.append(first, len(run))))
        later = (doc != doc[source]) | (start != start[source])
        doc, start = doc[later], start[later]
    bucket = (mixed(doc.view(np.uint64)) % np.uint64(splits)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    doc, start, bucket = doc[order], start[order].astype(np.int32), bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    pieces = list(zip(cuts, np.append(cuts[1:], len(bucket))))
    return pa.table({
        "bucket": pa.array(bucket[cuts], pa.int64()),
        "docs": pa.array([doc[a:b].tobytes() for a, b in pieces], pa.binary()),
        "starts": pa.array([start[a:b].tobytes() for a, b in pieces], pa.binary()),
    })


def merged_spans(doc: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, first word, end) to cut out, given where runs with an earlier source start.

    A span goes on as long as the next run has a source or begins within the words already covered.
    """
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    if not len(doc):
        return doc, start, start
    breaks = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] - start[:-1] > size))
    firsts, lasts = np.append(0, breaks + 1), np.append(breaks, len(doc) - 1)
    return doc[firsts], start[firsts], start[lasts] + size


def _spans_by_document(size: int):
    def merge(table: pa.Table) -> pa.Table:
        doc = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
        start = np.concatenate([np.frombuffer(s, np.int32) for s in table["starts"].to_pylist()])
        doc, first, end = merged_spans(doc, start, size)
        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        offsets = pa.array(np.append(cuts, len(doc)), pa.int32())
        return pa.table({
            "id": pa.array(doc[cuts], pa.int64()),
            "firsts": pa.ListArray.from_arrays(offsets, pa.array(first, pa.int32())),
            "ends": pa.ListArray.from_arrays(offsets, pa.array(end, pa.int32())),
        })

    return merge


def _cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
    n_words, n_removed, kept = [], [], []
    for text, first, end in zip(texts, firsts, ends):
        words = (text.as_py() or b"").split()
        total = len(words)
        if first.is_valid:
            for a, b in zip(reversed(first.as_py()), reversed(end.as_py())):
                del words[a:b]
        n_words.append(total)
        n_removed.append(total - len(words))
        kept.append(b"\x20".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())], names=["n_words", "n_removed", "kept"]
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut out every passage of ``min_words`` or more words that starts earlier, too: in a document of
    smaller id, or further up in the same one.

    Returns one row per input row: (id, n_words, n_removed, kept), kept being the UTF-8 bytes of the
    words left, joined by single spaces. Ids are integers. Null texts have no words. Every row is a document
    of its own: rows without an id come before all others, and among equal ids a hash decides which is
    earlier. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    key = F.coalesce("id", F.lit(_NO_ID))
    if ids_repeat(rows):
        rows, key = numbered(rows, "passages"), F.col("key")
    rows = rows.select(F.col("id").alias("given"), key.alias("id"), "text")
    splits = max(16, 2 * rows.rdd.getNumPartitions())
    index = rows.select("id", "text").mapInArrow(_index(splits, min_words), _ENTRY)
    repeats = index.withColumn("splits", F.lit(splits)).groupBy("split").applyInArrow(_repeats, "bucket long, docs binary, starts binary")
    of_doc = repeats.groupBy("bucket").applyInArrow(_spans_by_document(min_words), "id long, firsts array<int>, ends array<int>")
    cut = F.arrow_udf(_cut, "struct<n_words: long, n_removed: long, kept: binary>")
    cut = rows.join(of_doc, "id", "left").select("given", cut("text", "firsts", "ends").alias("c"))
    return cut.select(F.col("given").alias(id_col), "c.*")


def passages_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated passages, with a digest in place of the text kept."""
    return with_digests(without_repeats(read_table(spark, data_dir, "documents")))


def with_digests(cut: DataFrame) -> DataFrame:
    """Replace the kept text by its SHA-256."""
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
