"""Token ids in compact binary files: Simple-8b words in blocks of documents.

A 64-bit word holds a selector in its top four bits and as many ids as fit below it, from sixty of
one bit to one of sixty bits. Ids that need more are escapes, kept beside the words with their
positions. A word never spans two documents. Files are Parquet, so any store Spark reaches can hold
them; each row is a block of whole documents with their numbers of ids and words and its escapes, and
decodes without a loop over ids.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexifact.llm.chunk_encoder import tokenizer_definition, tokenizers_encoder
from lexifact.sources.tables import read_table
from lexifact.sources.workspace import new_job_dir

# Ids per word by selector; each id gets 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
BLOCK_TOKENS = 1 << 18
_SLICE_TOKENS = 1 << 18


def encode_words(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code the ids of several documents, whose ``lengths`` add up to them.

    Returns the words, the number of words of each document and the positions of the escapes, whose
    places in the words hold 0.
    """
    ids = ids.astype(np.uint64)
    escapes = np.flatnonzero(ids >> np.uint64(60))
    small = ids.copy()
    small[escapes] = 0
    ends = np.cumsum(lengths)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64), escapes
    left = np.repeat(ends, lengths) - np.arange(len(ids))  # ids up to the end of the document
    bits = np.frexp(small.astype(float))[1].astype(np.uint8)  # rounding can only ask for a bit too many
    best = np.zeros(len(ids), np.uint8)
    widest, covered = bits, 1  # the most bits needed among ``covered`` ids from each place
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        if count > len(ids):
            break
        if count > covered:
            shifted = np.zeros_like(widest)
            shifted[: len(ids) - (count - covered)] = widest[count - covered :]
            widest, covered = np.maximum(widest, shifted), count
        fits = (widest <= width) & (left >= count)
        if not fits.any():
            break  # nor will more ids of fewer bits
        best[fits] = selector
    follow = (np.arange(len(ids)) + COUNTS[best]).tolist()
    starts, at, end = [], 0, len(ids)
    add = starts.append
    while at < end:
        add(at)
        at = follow[at]
    starts = np.array(starts)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[mine] |= small[starts[mine] + k] << np.uint64(k * WIDTHS[selector])
    per_doc = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
    return words, per_doc, escapes


def decode_words(words: np.ndarray) -> np.ndarray:
    """All ids that ``words`` hold, with 0 in the place of escapes."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[starts[mine] + k] = words[mine] >> np.uint64(k * WIDTHS[selector]) & mask
    return out


def code_documents(ids: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """The ids of several documents as (n_tokens, words, escapes), one row per document.

    Escapes are pairs of 64-bit numbers, the position in the document and the id; null without any.
    """
    words, per_doc, at = encode_words(ids, sizes)
    cuts = np.concatenate([[0], np.cumsum(per_doc)])
    escapes: list[bytes | None] = [None] * len(sizes)
    if len(at):
        ends = np.cumsum(sizes)
        doc = np.searchsorted(ends, at, "right")
        pairs = np.stack([(at - (ends - sizes)[doc]).astype("<u8"), ids[at].astype("<u8")], axis=1)
        for d in np.unique(doc):
            escapes[d] = pairs[doc == d].tobytes()
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.array(escapes, pa.binary())],
        names=["n_tokens", "words", "escapes"],
    )


def coded_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Encode every whole text plus ``end_id`` into (id, n_tokens, words, escapes)."""
    held = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<n_tokens: long, words: binary, escapes: binary>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizers_encoder(held.value)
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            coded: list[pa.StructArray] = []
            waiting: list[bytes] = []

            def flush() -> None:
                sizes = np.array([len(x) // 4 for x in waiting], np.int64)
                coded.append(code_documents(np.frombuffer(b"".join(waiting), "<u4"), sizes))
                waiting.clear()

            size = 0
            for text in texts:
                waiting.append(encoder.encode(text.as_py()) + end)
                size += len(waiting[-1]) // 4
                if size >= _SLICE_TOKENS:
                    flush()
                    size = 0
            flush()
            yield pa.concat_arrays(coded)

    return docs.select(F.col(id_col).alias("doc_id"), code(F.col(text_col)).alias("_c")).select("doc_id", "_c.*")


def write_token_files(coded: DataFrame, path: str) -> None:
    """Write coded documents to ``path`` in ascending id order, one file per id range. Ids are numbers.

    A row is a block: its shard and the shard's tokens before it, per document the id and the numbers of
    ids and of words, then the words, and the escapes as pairs of position in the block and id.
    """
    id_type = coded.schema["doc_id"].dataType
    ids = coded.select("doc_id")
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("first_token", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("n_tokens", T.ArrayType(T.LongType())),
        T.StructField("n_words", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType()), T.StructField("escapes", T.BinaryType()),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        ids: list = []
        sizes: list[int] = []
        words: list[bytes] = []
        escapes: list[bytes] = []
        kind = None

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([first], pa.int64()), pa.array([ids], pa.list_(kind)),
                 pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([[len(w) // 8 for w in words]], pa.list_(pa.int64())), pa.array([b"".join(words)], pa.binary()),
                 pa.array([b"".join(escapes)], pa.binary())],
                names=schema.names,
            )

        for batch in batches:
            kind = batch.column(0).type
            for doc, size, coded_ids, pairs in zip(*(c.to_pylist() for c in batch.columns)):
                if pairs:
                    escapes.append((np.frombuffer(pairs, "<u8").reshape(-1, 2) + np.array([sum(sizes), 0], "<u8")).tobytes())
                ids.append(doc)
                sizes.append(size)
                words.append(coded_ids)
                if sum(sizes[-1:]) >= BLOCK_TOKENS or len(sizes) % 64 == 0 and sum(sizes) >= BLOCK_TOKENS:
                    yield block()
                    first += sum(sizes)
                    ids, sizes, words, escapes = [], [], [], []
        if sizes:
            yield block()

    # Ranges are cut by the ids alone; a range partitioning would encode all texts once more to sample them.
    files = max(1, ids.rdd.getNumPartitions())
    cuts = ids.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [1.0], 10 * files)).first()[0] or []
    range_ = F.size(F.filter(F.lit(sorted(set(cuts))).cast(T.ArrayType(id_type)), lambda cut: cut < F.col("doc_id")))
    ordered = coded.select("doc_id", "n_tokens", "words", "escapes").repartitionById(len(set(cuts)) + 1, F.greatest(range_, F.lit(0)))
    ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_bits: int = 32) -> DataFrame:
    """Decode token files into (doc_id, start, n_tokens, ids), ids as little-endian numbers of ``id_bits``.

    ``start`` counts the ids of all documents before this one. Ids that need more than 32 bits are read
    with ``id_bits=64``; a narrower reading of them fails.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType
    # One row of two numbers per file, less than the file listing that the driver holds anyway.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = totals.select("shard", before.alias("base"))
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("doc_id", id_type), T.StructField("at", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, first, docs, sizes, words, escapes = (batch.column(k)[i] for k in range(6))
                sizes = sizes.values.to_numpy()
                ids = decode_words(np.frombuffer(words.as_py(), "<u8"))
                pairs = np.frombuffer(escapes.as_py(), "<u8").reshape(-1, 2)
                ids[pairs[:, 0].astype(np.int64)] = pairs[:, 1]
                if id_bits < 64 and len(ids) and int(ids.max()) >> id_bits:
                    raise ValueError(f"an id needs more than {id_bits} bits")
                ids = ids.astype(f"<u{id_bits // 8}")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard.as_py())), docs.values, pa.array(first.as_py() + ends - sizes),
                     pa.array(sizes), pa.array([ids[b - n : b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                    names=["shard", "doc_id", "at", "n_tokens", "ids"],
                )

    columns = ["shard", "first_token", "doc_ids", "n_tokens", "words", "escapes"]
    return (
        blocks.select(columns).mapInArrow(decode, schema).join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")
    )


def token_files_of_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and report what reading them back gives.

    Null and empty texts consist of the end id alone.
    """
    path = posixpath.join(out_dir or new_job_dir(spark, "token-files"), "tokens")
    write_token_files(coded_documents(read_table(spark, data_dir, "documents"), tokenizer_definition()), path)
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
