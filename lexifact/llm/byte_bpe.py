"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary.

A rank file lists byte strings by merge rank. The same merges come out of a sentencepiece BPE model
whose pieces are those byte strings, written with one printable character per byte, and whose scores
are the negative ranks: both join the neighbouring pair of lowest rank first. The model is
serialised here field by field; nothing is trained. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.chunk_encoder import ChunkEncoder
from lexifact.sources.tables import read_table

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes are shown as characters of one contiguous range of letters, free of spaces and controls.
_BYTE_BASE = 0x4E00
_BYTE_CHARS = {b: chr(_BYTE_BASE + b) for b in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """Byte strings by rank from the lines ``base64 rank``; ranks must run from 0 without gaps."""
    ranks = {int(r): base64.b64decode(t) for t, r in (x.split() for x in lines.splitlines() if x)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised sentencepiece ModelProto of a byte-level vocabulary; piece id equals rank."""
    pieces = [
        _message(1, _message(1, t.decode("latin-1").translate(_BYTE_CHARS).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, t in enumerate(tokens)
    ]
    unknown = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens)))  # type BPE, size, id of <unk>
    # Identity: no character map, no dummy prefix, white space neither removed nor escaped.
    normalizer = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


class ByteBpe:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self._tokens = tokens
        self._whole = {t: i for i, t in enumerate(tokens)}
        self._split = regex.compile(pattern)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._chunks = ChunkEncoder(self._encode_all, self._encode_pretoken)

    def _encode_pretoken(self, text: str) -> list[int]:
        raw = text.encode()
        rank = self._whole.get(raw)  # a pre-token that is itself in the vocabulary is one token
        return self._model.EncodeAsIds(raw.decode("latin-1").translate(_BYTE_CHARS)) if rank is None else [rank]

    def _encode_all(self, text: str) -> list[int]:
        return [i for pretoken in self._split.findall(text) for i in self._encode_pretoken(pretoken)]

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self._chunks.encode(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


_LOADED: dict[int, ByteBpe] = {}


def _loaded(lines: bytes) -> ByteBpe:
    key = hash(lines)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(read_ranks(lines))
    return _LOADED[key]


def rank_file(path: str | None = None) -> bytes:
    """Read a rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_column(spark: SparkSession, text: F.Column, ranks: bytes) -> F.Column:
    """The ids of a text column as array<int>; a null text has none."""
    held = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(held.value)
        for texts in batches:
            yield pa.array([bpe.encode(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return encode(text)


def decode_column(spark: SparkSession, ids: F.Column, ranks: bytes) -> F.Column:
    """The bytes that an array<int> column of ids stands for; null stays null."""
    held = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(held.value)
        for rows in batches:
            yield pa.array([None if not r.is_valid else bpe.decode(r.as_py()) for r in rows], pa.binary())

    return decode(ids)


def token_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and return (id, n_tokens, ids_sha256, decoded_sha256).

    The digests are made where the ids are, so neither ids nor texts leave the task. Null and empty
    texts have no tokens; ids may be null or repeat; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(held.value)
        decimal = [str(i) for i in range(len(bpe._tokens))]
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text.as_py())
                rows.append((
                    len(ids),
                    hashlib.sha256("\x20".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest(),
                ))
            n, ids_sha, decoded_sha = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("_t")).select(id_col, "_t.*")


def tokens_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, data_dir, "documents"), rank_file())
