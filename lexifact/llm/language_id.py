"""Language of texts, word by word, with spans for texts that mix languages.

A word's script narrows the languages it can be in; the letter sequences of the word score the ones
left. A Viterbi pass over the words, with a penalty for each switch, labels the text in spans, and
the language of most letters is the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.chunk_encoder import release_encoders
from lexifact.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2_000
"""About this many labelled texts of each language, chosen by a hash, are read whole to fit the model."""
SWITCH_PENALTY = 12.0
_BINS = 1 << 16
_ORDERS = (2, 3, 4)
_SLICE = 1_000_000
_BATCH = 6_000_000  # characters labelled at a time

# First code points of scripts (and of what lies between them), in ascending order.
_SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80, 0x0C00, 0x0C80,
    0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1380, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x30A0,
    0x3100, 0xAC00, 0xD7B0,
])


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and its lower-case form where that is one character."""
    points = range(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    lower = np.arange(len(points), dtype=np.uint32)
    for c in np.flatnonzero(letter[:0x20000]).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    lower[~letter] = 0x20
    return letter, lower


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points (padded), starts and ends of the words, and each word's script."""
    letter, lower = _characters()
    codes = np.frombuffer((text + "\x20\x20").encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letter[codes]
    edges = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return lower[codes], starts, ends, np.searchsorted(_SCRIPT_STARTS, codes[starts], "right") - 1


def _bins(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bin of the letter sequence that ends at each position."""
    mixed = codes.astype(np.uint32)
    shifted = mixed
    for order in range(2, max(_ORDERS) + 1):
        shifted = np.concatenate([[np.uint32(0x20)], shifted[:-1]])
        mixed = mixed * np.uint32(0x9E3779B1) + shifted
        if order in _ORDERS:
            yield (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """The text in slices of bounded length, cut at spaces where there are any."""
    at = 0
    while at < len(text):
        end = at + _SLICE
        if end < len(text):
            end = text.rfind("\x20", at, end) + 1 or end
            end = end if end > at else at + _SLICE
        yield at, text[at:end]
        at = end


class LanguageModel:
    """Letter-sequence scores of each language, and the scripts each is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        logs = np.log(smooth / smooth.sum(axis=2, keepdims=True)) / len(_ORDERS)
        self.tables = np.ascontiguousarray(logs.transpose(1, 2, 0), np.float32)  # order, bin, language
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        allowed = share.T > 0.01
        allowed[~allowed.any(axis=1)] = True  # a script that no language uses rules none out
        self.barred = np.where(allowed, 0, -50).astype(np.float32)  # script, language

    def score_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and lengths of the words and their score in each language."""
        starts, lengths, scores = [], [], []
        for at, piece in _pieces(text):
            codes, s, e, script = _words(piece)
            if not len(s):
                continue
            each = sum(table[b] for table, b in zip(self.tables, _bins(codes)))
            bounds = np.stack([s, e + 1], axis=1).ravel()  # the sequence that ends the word counts too
            scores.append(np.add.reduceat(each, bounds, axis=0)[::2] + self.barred[script])
            starts.append(s + at)
            lengths.append(e - s)
        if not starts:
            return np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(self.languages)), np.float32)
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(scores)


def label_words(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of the words of several texts at once; ``sizes`` are their numbers of words."""
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    firsts = offsets[order]
    longest = int(sizes.max(initial=0))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), "right")
    n_languages = scores.shape[1]
    every = np.arange(n_languages, dtype=np.min_scalar_type(n_languages))
    came_from = np.empty(scores.shape, every.dtype)
    total = np.zeros((len(sizes), n_languages))
    for t in range(longest):
        k = active[t]
        at = firsts[:k] + t
        best = total[:k].argmax(axis=1)
        switched = total[np.arange(k), best][:, None] - penalty
        came_from[at] = np.where(total[:k] >= switched, every, best[:, None])
        total[:k] = np.maximum(total[:k], switched) + scores[at]
    state = total.argmax(axis=1)
    labels = np.empty(len(scores), every.dtype)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = firsts[:k] + t
        labels[at] = state[:k]
        state[:k] = came_from[at, state[:k]]
    return labels


_RESULT = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


def _detect(model: LanguageModel, texts: list[str | None]) -> pa.Array:
    parts = [model.score_words(t or "") for t in texts]
    sizes = np.array([len(p[0]) for p in parts], int)
    starts, lengths, scores = (np.concatenate([p[i] for p in parts]) for i in range(3))
    labels = label_words(scores, sizes)
    doc = np.repeat(np.arange(len(texts)), sizes)
    letters = np.zeros((len(texts), len(model.languages)), int)
    np.add.at(letters, (doc, labels), lengths)
    winner = letters.argmax(axis=1)
    score = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
    names = np.array(model.languages, object)
    first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(labels.astype(int), prepend=-1) != 0))
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[first], pa.int32()), pa.array((starts + lengths)[last], pa.int32()), pa.array(names[labels[first]], pa.string())],
        names=["start", "end", "lang"],
    )
    cuts = np.searchsorted(doc[first], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(np.where(sizes > 0, names[winner], UNKNOWN), pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)],
        names=["lang", "score", "spans"],
    )


def language_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Language, share of letters in it, and labelled spans of a text column, as one struct.

    A null text or one without letters is ``und`` with score 0 and no spans.
    """
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_encoders()
        for texts in batches:
            done, waiting, size = [], [], 0
            for text in texts.to_pylist():
                waiting.append(text)
                size += len(text or "")
                if size >= _BATCH:
                    done.append(_detect(held.value, waiting))
                    waiting, size = [], 0
            yield pa.concat_arrays([*done, _detect(held.value, waiting)] if waiting or not done else done)

    return detect(text)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of the rows (id, text, lang) that have a text and a language.

    Counts are made by Spark tasks; the driver adds up a fixed-size table per language and task, and
    the sample is spread over eight tasks at most.
    """
    rows = labelled.toDF("id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, len(_ORDERS), _BINS)), np.zeros((1, len(_SCRIPT_STARTS))))
    limit = F.lit(None).cast("double")
    for lang in languages:
        limit = F.when(F.col("lang") == lang, min(1.0, per_language / totals[lang])).otherwise(limit)
    chance = F.pmod(F.xxhash64("id", "lang"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(chance < limit).select("text", "lang").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                mine = grams.setdefault(lang, np.zeros((len(_ORDERS), _BINS), np.float32))
                seen = scripts.setdefault(lang, np.zeros(len(_SCRIPT_STARTS)))
                for _, piece in _pieces(text):
                    codes, starts, _, script = _words(piece)
                    near_word = np.concatenate([[False], codes[:-1] != 0x20]) | (codes != 0x20)
                    for order, bins in enumerate(_bins(codes)):
                        mine[order] += np.bincount(bins[near_word], minlength=_BINS)
                    seen += np.bincount(script, minlength=len(seen))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(grams), pa.string()), pa.array([g.tobytes() for g in grams.values()], pa.binary()),
             pa.array([s.tobytes() for s in scripts.values()], pa.binary())],
            names=["lang", "grams", "scripts"],
        )

    counts = np.zeros((len(languages), len(_ORDERS), _BINS))
    scripts = np.zeros((len(languages), len(_SCRIPT_STARTS)))
    for r in sample.mapInArrow(count, "lang string, grams binary, scripts binary").collect():
        at = languages.index(r["lang"])
        counts[at] += np.frombuffer(r["grams"], np.float32).reshape(counts[at].shape)
        scripts[at] += np.frombuffer(r["scripts"])
    return LanguageModel(languages, counts, scripts)


def held_out(id_col: str | Column) -> Column:
    """The quarter of the rows that no model is fitted on, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """Fit on the labelled documents that are not held out."""
    return fit_languages(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))


def languages_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents: (doc_id, held_out, lang_pred, score, spans)."""
    docs = read_table(spark, data_dir, "documents")
    found = language_column(spark, F.col("text"), fit_on_documents(docs))
    return docs.select("doc_id", found.alias("_l")).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.spans"
    )
