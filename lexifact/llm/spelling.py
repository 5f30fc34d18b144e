"""Spelling variants: rare words grouped under the common words they are one letter away from.

Two words are near when one inserted, deleted or replaced letter turns one into the other. One letter
can spoil only one half of a word, so the other half still matches exactly. Each word is therefore
looked up twice in an FM-index of the vocabulary: once its left half is matched and the search goes on
to the right, once its right half is matched and the search goes on to the left, and one error is allowed
on the way. Both searches read intervals of suffix ranks, and delimiters keep a match within one word.

Words that share a half meet in one block of the vocabulary, each block has an index of its own, and no
block grows with the corpus. Only counts and the best neighbour leave a block, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexifact.llm.staging import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 50_000
"""Words in one index, about; a key with more of them is spread over several blocks."""
_AT_ONCE = 10_000


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text, with A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of whole texts that are long and frequent enough to be compared."""
    words = docs.select(F.explode(letter_runs(F.col(text_col))).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class SuffixIntervals:
    """FM-index of some words that extends matches to the right, letter by letter.

    The words are laid out backwards, each closed by a delimiter, so that the index's backward steps
    read them forwards. An interval of suffix ranks stands for all places where a match ends.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join([w[::-1] + "\0" for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.size = n = len(text)
        ends = np.cumsum(lengths + 1) - 1
        # Each delimiter is a letter of its own while suffixes are sorted, which keeps the order within words.
        rank = text + len(words)
        rank[ends] = np.arange(len(words))
        span = 1
        while True:
            pair = rank * (rank.max() + 1) + np.roll(rank, -span)
            _, rank = np.unique(pair, return_inverse=True)
            if rank.max() == n - 1:
                break
            span *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = text[suffixes - 1]
        order = np.argsort(self.before, kind="stable")
        self._steps = self.before[order] * n + order
        owner = np.repeat(np.arange(len(words)), lengths + 1)
        self.words_in_order = owner[suffixes[order[: len(words)]]]

    def step(self, letters: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Either end of an interval after one more letter; the delimiter is letter 0."""
        return np.searchsorted(self._steps, letters * self.size + ranks)

    def continuations(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, letter, low, high) of every letter that can follow each interval, delimiters left out.

        Equal intervals are read once, so this costs no more than the words below them.
        """
        nodes, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        node_low, node_high = nodes // (self.size + 1), nodes % (self.size + 1)
        sizes = node_high - node_low
        node = np.repeat(np.arange(len(nodes)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + node_low[node]
        found = np.unique(node * (1 << 32) + self.before[at])
        node, letter = found >> 32, found & ((1 << 32) - 1)
        node, letter = node[letter > 0], letter[letter > 0]
        first = np.searchsorted(node, np.arange(len(nodes) + 1))
        counts = np.diff(first)[which]
        row = np.repeat(np.arange(len(low)), counts)
        child = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[which][row]
        letter, parent = letter[child], node[child]
        return row, letter, self.step(letter, node_low[parent]), self.step(letter, node_high[parent])


def one_error_matches(index: SuffixIntervals, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) numbers of all words one error away whose first half is that of the query.

    A query of ``m`` letters must match exactly in its first ``m // 2``.
    """
    lengths = np.fromiter(map(len, queries), np.int64, len(queries))
    letters = np.frombuffer("".join([q + "\0" for q in queries]).encode("utf-32-le"), np.uint32).astype(np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    half = lengths // 2
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(index.words_in_order), np.int64)
    query, place = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    spoiled = tuple(np.zeros(0, np.int64) for _ in range(4))  # query, place, low and high after the error
    found = []
    while len(query) or len(spoiled[0]):
        # Matches without an error so far: those past the first half may take one here.
        free = place >= half[query]
        q, p, lo, hi = query[free], place[free], low[free], high[free]
        row, letter, child_low, child_high = index.continuations(lo, hi)
        here = letters[begins[q] + p]
        other = (letter != here[row]) & (here[row] > 0)
        more = here > 0
        added = (q[row], p[row], child_low, child_high)
        replaced = (q[row][other], p[row][other] + 1, child_low[other], child_high[other])
        dropped = (q[more], p[more] + 1, lo[more], hi[more])
        spoiled = tuple(map(np.concatenate, zip(spoiled, added, replaced, dropped)))

        # Both kinds go on with their query's next letter; the delimiter ends a match.
        letter = letters[begins[query] + place]
        low, high = index.step(letter, low), index.step(letter, high)
        alive = (letter > 0) & (low < high)
        query, place, low, high = query[alive], place[alive] + 1, low[alive], high[alive]
        q, p, lo, hi = spoiled
        letter = letters[begins[q] + p]
        lo, hi = index.step(letter, lo), index.step(letter, hi)
        ended = (letter == 0) & (lo < hi)
        found.append(np.stack([q[ended], index.words_in_order[lo[ended]]]))
        alive = (letter > 0) & (lo < hi)
        spoiled = (q[alive], p[alive] + 1, lo[alive], hi[alive])
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _block_neighbours(backwards: bool, rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbour count and best neighbour of the words of one block that ask for them."""
    rows = rows.groupby("word", sort=False).agg({"n": "first", "listed": "max", "asks": "max"}).reset_index()
    listed = rows[rows["listed"]]
    texts, counts = listed["word"].to_numpy(object), listed["n"].to_numpy(np.int64)
    plain = [w[::-1] for w in texts] if backwards else list(texts)
    order = sorted(range(len(plain)), key=lambda i: (-counts[i], plain[i]))
    standing = np.empty(len(plain), np.int64)
    standing[order] = np.arange(len(plain))
    asking = rows.loc[rows["asks"], "word"].to_numpy(object)
    names, sizes, tops = [], [], []
    index = SuffixIntervals(list(texts)) if len(texts) else None
    for first in range(0, len(asking) if index else 0, _AT_ONCE):
        queries = asking[first : first + _AT_ONCE]
        query, word = one_error_matches(index, list(queries))
        if backwards:
            # Pairs that share the left half as well were found by the search to the right.
            new = [not plain[w].startswith(queries[q][: -(len(queries[q]) // 2) - 1 : -1]) for q, w in zip(query.tolist(), word.tolist())]
            query, word = query[new], word[new]
        best = np.full(len(queries), len(plain), np.int64)
        np.minimum.at(best, query, standing[word])
        n_near = np.bincount(query, minlength=len(queries))
        has = np.nonzero(n_near)[0]
        names += [q[::-1] for q in queries[has]] if backwards else queries[has].tolist()
        sizes += n_near[has].tolist()
        tops += [order[i] for i in best[has]]
    return pd.DataFrame({
        "word": pd.Series(names, dtype=object), "n_near": np.array(sizes, np.int64),
        "near": pd.Series([plain[i] for i in tops], dtype=object), "near_n": np.array([counts[i] for i in tops], np.int64),
    })


def neighbours(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, near, near_n`` for the ``words`` (word, n) with at least one near word.

    ``near`` is the near word of largest n, the first in code-point order among equals. A word is listed
    under both halves that a neighbour of another length may ask for. Halves shared by more than
    ``block`` words are spread: every part of their list meets every part of their queries in a task of its own.
    """
    length = F.length("word")
    entries = None
    for backwards in (False, True):
        oriented = words.select((F.reverse("word") if backwards else F.col("word")).alias("word"), "n", F.lit(backwards).alias("backwards"))
        halves = F.array(F.floor((length - 1) / 2).cast("int"), F.floor((length + 1) / 2).cast("int"))
        side = oriented.select("*", F.explode(halves).alias("half")).select(
            "backwards", F.xxhash64("backwards", F.substring("word", F.lit(1), F.col("half"))).alias("key"), "word", "n",
            (F.col("half") == F.floor(length / 2)).alias("asks"),
        )
        entries = side if entries is None else entries.unionByName(side)
    entries = staged(entries, "spelling-entries")
    blocks = max(1, math.ceil(entries.count() / block))
    crowded = entries.groupBy("key").count().where(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), parts)
    every = F.sequence(F.lit(0), parts - 1)
    # A cell is one part of a key's list and one part of its queries.
    listed = F.transform(every, lambda j: F.struct(mine.alias("list"), j.cast("long").alias("query"), F.lit(True).alias("listed"), F.lit(False).alias("asks")))
    asking = F.transform(every, lambda i: F.struct(i.cast("long").alias("list"), mine.alias("query"), F.lit(False).alias("listed"), F.lit(True).alias("asks")))
    cells = entries.join(crowded, "key", "left").select(
        "backwards", "key", "word", "n", F.explode(F.when(F.col("asks"), F.concat(listed, asking)).otherwise(listed)).alias("cell")
    )
    dealt = cells.select(
        "backwards", F.pmod(F.xxhash64("key", "cell.list", "cell.query"), F.lit(blocks)).cast("int").alias("block"),
        "word", "n", "cell.listed", "cell.asks",
    )

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _block_neighbours(bool(key[0]), rows)

    found = dealt.repartition(2 * blocks, "backwards", "block").groupBy("backwards", "block").applyInPandas(
        search, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("m"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.near").alias("near"), (-F.col("b.m")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form`` links: each round doubles how far a word sees.

    A form is several times as frequent as its word, so chains end and stay short.
    """
    reach = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reach.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(reach.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reach = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reach


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5, block: int = BLOCK
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts that is long and frequent enough.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times as often as the word,
    else null; ``root`` is the end of the chain of forms, the word itself if it has none. Null and empty texts
    have no words, repeated rows count again, and other columns are ignored. An empty table gives no rows.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError("words need 2 letters and forms a ratio of 2 at least")
    words = staged(vocabulary(docs, text_col, min_letters, min_count), "spelling-words")
    joined = words.join(neighbours(words, block), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = staged(joined.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
