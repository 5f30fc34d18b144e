"""Packing documents into fixed training windows by non-negative least squares.

Each document gives full windows plus one remainder. For a buffer of remainders, all combinations of
up to three lengths that fill a window exactly are enumerated, and the number of times to repeat each
is the non-negative least-squares fit of the length histogram. The rounded repeats are filled with
pieces; what is left is packed greedily, cutting a piece only to close a gap. Tasks pack their own
rows, so no document moves and memory holds one buffer.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexifact.llm.chunk_encoder import MAX_CHUNKS, tokenizer_definition, tokenizers_encoder
from lexifact.sources.tables import read_table

WINDOW = 1024
BUFFER_TOKENS = 4_000_000
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    doc: Any
    start: int
    ids: bytes  # little-endian, four bytes each
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


@lru_cache(maxsize=4)
def combinations(window: int) -> np.ndarray:
    """All multisets of two or three lengths that sum to ``window``, as rows padded with 0."""
    a, b = np.meshgrid(np.arange(window // 3 + 1), np.arange(window), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = window - a - b
    keep = (a <= b) & (b <= c) & (b > 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(histogram: np.ndarray, window: int, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Fit repeats x >= 0 of the combinations so that the lengths they use match ``histogram``.

    Coordinate descent on the squared error: each round moves the combinations of largest gain that
    share no length to their best value. Returns the combinations in use and their repeats.
    """
    present = histogram > 0
    present[0] = True
    rows = combinations(window)
    rows = rows[present[rows].all(axis=1)]
    if not len(rows):
        return rows, np.zeros(0)
    same = (rows[:, 0] == rows[:, 1]).astype(int) + (rows[:, 1] == rows[:, 2]) + (rows[:, 0] == rows[:, 2])
    norm = (rows > 0).sum(axis=1) + 2.0 * same  # squared length of the combination's column
    rest = histogram.astype(float)
    rest[0] = 0.0
    x = np.zeros(len(rows))
    for _ in range(rounds):
        step = np.maximum(rest[rows].sum(axis=1) / norm, -x)
        gain = norm * step * step
        best = np.argsort(-gain)[:256] if len(gain) <= 256 else np.argpartition(-gain, 256)[:256]
        used: set[int] = set()
        moved = 0.0
        for i in best[np.argsort(-gain[best], kind="stable")]:
            lengths = [n for n in rows[i].tolist() if n]
            if used.isdisjoint(lengths):
                used.update(lengths)
                x[i] += step[i]
                np.subtract.at(rest, lengths, step[i])
                moved = max(moved, abs(step[i]))
        if moved < 0.25:
            break
    keep = x > 0
    return rows[keep], x[keep]


def fill(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Pack pieces shorter than ``window`` into full sequences; returns them and the unfinished rest."""
    by_length: dict[int, list[Piece]] = defaultdict(list)
    for p in pieces:
        by_length[p.length].append(p)
    histogram = np.zeros(window + 1, int)
    for n, held in by_length.items():
        histogram[n] = len(held)
    full: list[list[Piece]] = []
    rows, repeats = repeat_counts(histogram, window)
    for i in np.argsort(-repeats, kind="stable"):
        lengths = [n for n in rows[i].tolist() if n]
        for _ in range(round(repeats[i])):
            if any(len(by_length[n]) < lengths.count(n) for n in lengths):
                break
            full.append([by_length[n].pop() for n in lengths])
    # Greedy remainder: the longest piece that fits, and a cut where none does.
    left = sorted(n for n, held in by_length.items() for _ in held)
    open_, gap = [], window
    while left:
        at = bisect.bisect_right(left, gap) - 1
        piece = by_length[left.pop(max(at, 0))].pop()
        if at < 0:
            piece, tail = piece.cut(gap)
            by_length[tail.length].append(tail)
            bisect.insort(left, tail.length)
        open_.append(piece)
        gap -= piece.length
        if not gap:
            full.append(open_)
            open_, gap = [], window
    return full, open_


def finish(pieces: list[Piece]) -> list[list[Piece]]:
    """Split the last unfinished sequence into sequences whose lengths are powers of two."""
    out: list[list[Piece]] = []
    total = sum(p.length for p in pieces)
    waiting = list(reversed(pieces))
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out.append([])
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, tail = piece.cut(room)
                waiting.append(tail)
            out[-1].append(piece)
            room -= piece.length
    return out


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = 0,
         max_chunks: int = MAX_CHUNKS) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack all ids into sequences of ``window``.

    Returns one row per piece: (id, start, length, doc_tokens, sequence_id, offset, ids), where ids
    holds little-endian 32-bit numbers. Every id lies in exactly one piece. All sequences are full,
    save up to log2(window) at the end of each task, whose lengths are powers of two. Null and empty
    texts consist of the end id alone; ids of documents may be null or repeat; other columns are ignored.
    A smaller ``max_chunks`` takes less memory and more time, with the same result.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType)]
        + [T.StructField(n, T.LongType()) for n in names] + [T.StructField("ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers_encoder(held.value, max_chunks)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        id_type = None

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, p.length, p.doc_tokens, sequence, offset, p.ids))
                    offset += p.length
                sequence += 1
            columns = list(zip(*out)) or [()] * 7
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[id_col, *names, "ids"])

        def in_parts(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            # Small batches, as the task and the JVM each hold a whole one in several copies.
            for at in range(0, len(sequences), SEQUENCES_PER_BATCH):
                yield rows(sequences[at : at + SEQUENCES_PER_BATCH])

        short: list[Piece] = []
        full: list[list[Piece]] = []
        size = 0
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                size += total
                pieces = [Piece(doc.as_py(), at, ids[4 * at : 4 * (at + window)], total) for at in range(0, total, window)]
                if pieces[-1].length < window:
                    short.append(pieces.pop())
                full += [[piece] for piece in pieces]
                if len(full) >= SEQUENCES_PER_BATCH:
                    yield from in_parts(full)
                    full = []
                if size >= BUFFER_TOKENS:
                    packed, short = fill(short, window)
                    yield from in_parts(full + packed)
                    full, size = [], 0
        if id_type is not None:
            packed, short = fill(short, window)
            yield from in_parts(full + packed + finish(short))

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def packed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed, with a checksum in place of the ids of each piece."""
    return with_checksums(pack(read_table(spark, data_dir, "documents"), tokenizer_definition()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their crc32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
