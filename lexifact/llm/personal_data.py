"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for the rest.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by pattern. Others are
written in ways no pattern lists. They stand in short runs of words that hold digits or an @ sign;
the model splits each run into segments and gives each a type, scoring whole segments (their digits,
groups, separators and the word before) and choosing boundaries and types jointly. It is fitted on a
bounded sample of runs whose types the patterns tell, also with their tell-tale marks left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
MAX_WORDS = 6
SAMPLE_RUNS = 3_000
"""At most this many runs of words, chosen by a hash, are collected to fit the model."""
MIN_MARGIN = 3.0
_FEATURES = 1 << 12
_AT_ONCE = 1_000  # words of a run whose segments are held together

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits: what fails at its start fails further on as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile("[0-9@]")
_REST_OF_WORD = re.compile(r"\S*")
_DIGITS = re.compile("[0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield Span("email", start, free)
        at = text.find("@", max(free, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and start."""
    out = list(_emails(text))
    out += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m[0]))
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(Span("card", *m.span()))
    if "+" in text:
        out += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return out


class Run(NamedTuple):
    """Neighbouring words that hold digits or an @ sign, with the word before them."""

    words: list[tuple[int, int]]
    before: str


def marked_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of neighbouring words that all hold a digit or an @ sign. Every character is read once or twice."""
    end = 0
    while mark := _MARK.search(text, end):
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = _REST_OF_WORD.match(text, mark.end()).end()
        while text.startswith("\x20", end):
            following = _REST_OF_WORD.match(text, end + 1).end()
            if not _MARK.search(text, end + 1, following):
                break
            end = following
        yield start, end


def runs(text: str) -> Iterator[Run]:
    for start, end in marked_stretches(text):
        words, at = [], start
        for word in text[start:end].split("\x20"):
            core = word.strip(".,;:!?\"'<>[]|")
            begin = at + word.find(core)
            if core:
                words.append((begin, begin + len(core)))
            at += len(word) + 1
        previous = text[max(0, start - 20) : start].split()
        if words:
            yield Run(words, previous[-1].lower() if previous else "")


def features(segment: str, before: str, n_words: int) -> list[int]:
    """Bins of what a whole segment looks like."""
    groups = _DIGITS.findall(segment)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", segment))))
    domain = segment.rpartition("@")[2] if "@" in segment else ""
    seen = (
        f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 8)}", f"marks {marks[:8]}", f"words {n_words}",
        f"letters {bool(re.search('[A-Za-z]', segment))}", f"longest {min(max(map(len, groups), default=0), 12)}",
        f"luhn {len(digits) >= 13 and passes_luhn(digits)}", f"domain {'.' in domain}",
        f"octets {len(groups) == 4 and all(int(g[:4]) <= 255 for g in groups)} {'.' in marks}", f"before {before.strip('.,:;')}", "any",
    )
    return [hash_bin(s) for s in seen]


def hash_bin(feature: str) -> int:
    import zlib

    return zlib.crc32(feature.encode()) % _FEATURES


class SegmentModel:
    """Weights of the features for each label; ``none`` segments are single words."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((_FEATURES, len(LABELS))) if weights is None else weights

    def candidates(self, text: str, run: Run, after: int = 0, count: int | None = None) -> list[tuple[int, int, list[int]]]:
        """All segments (first word, end, features) of at most MAX_WORDS words that end in the ``count`` words ``after`` some."""
        out = []
        for b in range(after + 1, len(run.words) + 1 if count is None else min(after + count, len(run.words)) + 1):
            for a in range(max(0, b - MAX_WORDS), b):
                before = run.before if a == 0 else text[slice(*run.words[a - 1])].lower()
                out.append((a, b, features(text[run.words[a][0] : run.words[b - 1][1]], before, b - a)))
        return out

    def scores(self, candidates: list[tuple[int, int, list[int]]]) -> np.ndarray:
        total = self.weights[np.array([f for _, _, f in candidates])].sum(axis=1)
        total[[b - a > 1 for a, b, _ in candidates], 0] = -np.inf
        return total

    def best(self, text: str, run: Run) -> list[tuple[int, int, int, float]]:
        """The best segmentation as (first word, end, label, margin over ``none`` words in its place)."""
        total, back, plain = [0.0] + [-np.inf] * len(run.words), [None] * (len(run.words) + 1), [0.0] * (len(run.words) + 1)
        for after in range(0, len(run.words), _AT_ONCE):
            candidates = self.candidates(text, run, after, _AT_ONCE)
            scores = self.scores(candidates)
            for (a, b, _), s in zip(candidates, scores):
                if b - a == 1:
                    plain[b] = s[0]
            for (a, b, _), s, label in zip(candidates, scores, scores.argmax(axis=1)):
                if total[a] + s[label] > total[b]:
                    total[b] = total[a] + s[label]
                    back[b] = (a, b, int(label), float(s[label] - sum(plain[i] for i in range(a + 1, b + 1))))
        out, b = [], len(run.words)
        while b:
            out.append(back[b])
            b = back[b][0]
        return out[::-1]

    def fit(self, examples: list[tuple[str, Run, dict[tuple[int, int], int]]], epochs: int = 8, rate: float = 0.2) -> SegmentModel:
        """Maximise the likelihood of the given segmentations by stochastic gradient steps.

        Examples name the typed segments; all other words are ``none``. Expected segment counts come from
        the forward and backward sums over all segmentations.
        """
        prepared = []
        for text, run, typed in examples:
            candidates = self.candidates(text, run)
            inside = {i for a, b in typed for i in range(a, b)}
            truth = np.zeros((len(candidates), len(LABELS)))
            for k, (a, b, _) in enumerate(candidates):
                if (a, b) in typed:
                    truth[k, typed[a, b]] = 1
                elif b - a == 1 and a not in inside:
                    truth[k, 0] = 1
            prepared.append((candidates, np.array([f for _, _, f in candidates]), truth, len(run.words)))
        order = np.random.default_rng(0)
        for epoch in range(epochs):
            for i in order.permutation(len(prepared)):
                candidates, bins, truth, n = prepared[i]
                scores = self.scores(candidates)
                segment = np.logaddexp.reduce(scores, axis=1)
                forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                forward[0] = backward[n] = 0
                for (a, b, _), s in zip(candidates, segment):
                    forward[b] = np.logaddexp(forward[b], forward[a] + s)
                for (a, b, _), s in sorted(zip(candidates, segment), key=lambda x: -x[0][0]):
                    backward[a] = np.logaddexp(backward[a], backward[b] + s)
                ends = np.array([forward[a] + backward[b] - forward[n] for a, b, _ in candidates])
                step = rate / (1 + epoch) * (truth - np.exp(scores + ends[:, None]))
                np.add.at(self.weights, bins.ravel(), np.repeat(step, bins.shape[1], axis=0))
        return self


def _variants(text: str, typed: Span | None) -> Iterator[tuple[str, Span | None]]:
    """A run as it stands, and phone numbers without their plus sign."""
    yield text, typed
    if typed and typed.kind == "phone":
        yield text[: typed.start] + text[typed.start + 1 :], Span("phone", typed.start, typed.end - 1)


def examples_of(text: str) -> Iterator[tuple[str, Run, dict[tuple[int, int], int]]]:
    """Training examples from a short text, typed by the patterns."""
    spans = pattern_spans(text)
    for shown, span in _variants(text, spans[0] if len(spans) == 1 else None):
        for run in runs(shown):
            typed = {}
            for s in [span] if span else spans:
                inside = [i for i, (a, b) in enumerate(run.words) if a < s.end and b > s.start]
                if inside and len(inside) <= MAX_WORDS:
                    typed[inside[0], inside[-1] + 1] = LABELS.index(s.kind)
            if len({i for a, b in typed for i in range(a, b)}) == sum(b - a for a, b in typed) and len(run.words) <= 40:
                yield shown, run, typed


def fit_on_texts(texts: DataFrame, limit: int = SAMPLE_RUNS) -> SegmentModel:
    """Fit a model on runs of words from a column of texts. The sample is bounded, and each run short."""

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                for start, end in marked_stretches(text or ""):
                    if end - start <= 200:
                        found.append(text[max(0, start - 20) : end].partition("\x20")[2] or text[start:end])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["run"])

    chosen = texts.mapInArrow(snippets, "run string").distinct().orderBy(F.xxhash64("run"), "run").limit(limit).collect()
    return SegmentModel().fit([e for r in chosen for e in examples_of(r["run"])])


def personal_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and those the model adds beside them."""
    base = pattern_spans(text)
    taken, added, passed = sorted((s.start, s.end) for s in base), [], 0
    ends = list(accumulate((end for _, end in taken), max))
    for run in runs(text):
        for a, b, label, margin in model.best(text, run):
            start, end = run.words[a][0], run.words[b - 1][1]
            while passed < len(taken) and ends[passed] <= start:
                passed += 1
            overlaps = any(e > start for _, e in takewhile(lambda t: t[0] < end, islice(taken, passed, None)))
            if label and margin >= MIN_MARGIN and not overlaps:
                added.append(Span(LABELS[label], start, end))
    return base, added


def _written(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def personal_column(spark: SparkSession, text: Column, model: SegmentModel) -> Column:
    """Personal data of a text column as struct<base, spans>, both ``kind:start:end`` joined by commas.

    Positions count characters from 0, the end is exclusive. Null and empty texts have none.
    """
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<base: string, spans: string>")
    def find(texts: pa.Array) -> pa.Array:
        found = [personal_spans(t or "", held.value) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([_written(b) for b, _ in found], pa.string()), pa.array([_written(b + a) for b, a in found], pa.string())], names=["base", "spans"]
        )

    return find(text)


def personal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: (id, n_email, n_ip, n_card, n_phone, base_sha256, spans). Ids may be null or repeat."""
    model = fit_on_texts(docs.select(text_col))
    found = docs.select(F.col(id_col), personal_column(docs.sparkSession, F.col(text_col), model).alias("_p")).select(id_col, "_p.*")
    counts = [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(id_col, *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def personal_data_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_report(read_table(spark, data_dir, "documents"))
