"""Secrets in texts, with weak candidates confirmed by the parts found beside them.

Assignments, access key ids and long hex strings count wherever they stand. Account names, bare
40-character keys and endpoints are everyday text by themselves; they are reported only when the
parts that complete a credential lie in the same scope. The interval join behind that is two sweeps
over a text's parts in order of position, one remembering the last identifier and secret before each
part, one those after it, so no pairs are formed. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.sources.tables import read_table

SCOPE = 400
"""Parts belong together when at most this many characters and no blank line lie between them."""


class Kind(NamedTuple):
    name: str
    pattern: str
    least: int  # characters of the group below; shorter matches are dropped
    group: int = 0


BASE_KINDS = (
    Kind("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    # In a run of these characters only the longest match can be long enough, so the least length
    # can stand in the pattern, which spares most of the matching.
    Kind("access", "AKIA[A-Z0-9]{12,}", 16),
    Kind("hex", "(?<![0-9a-f])[0-9a-f]{32,}", 32),
)
ACCOUNT = Kind("account", r"""(?:(?i)client_id|account|user_?name|login|user)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+""", 8)
BARE_KEY = Kind("bare_key", "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 40)
ENDPOINT = Kind("endpoint", r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""", 8)
_BREAK = Kind("break", r"\n[\x20\t\r\n]*\n", 1)
KINDS = (*BASE_KINDS, ACCOUNT, BARE_KEY, ENDPOINT, _BREAK)

_PART = "struct<start: int, rank: int, end: int, before: int>"
_PARTS = f"array<{_PART}>"
_IDENTIFIERS = [KINDS.index(k) for k in KINDS if k.name in ("access", "account")]
_SECRETS = [KINDS.index(k) for k in KINDS if k.name in ("assign", "hex", "bare_key")]
_NONE = -(1 << 30)
_RUN = 128


def _scanned(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array in order; ``step`` takes a state and an item and gives the next state and an
    array of results. Returns all results, an array of type ``kind``.

    Appending copies what is there, so results are gathered in runs of items and joined at the end.
    """

    def item_step(acc: Column, x: Column) -> Column:
        after, found = step(acc["state"], x)
        return F.struct(after.alias("state"), F.concat(acc["out"], found).alias("out"))

    def run_step(acc: Column, run: Column) -> Column:
        begin = F.struct(acc["state"].alias("state"), F.array().cast(kind).alias("out"))
        return F.aggregate(
            run, begin, item_step, lambda done: F.struct(done["state"].alias("state"), F.concat(acc["out"], F.array(done["out"])).alias("out"))
        )

    def all_runs(array: Column) -> Column:
        last = F.floor(F.greatest(F.size(array) - 1, F.lit(0)) / _RUN).cast("int")
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(array, i * _RUN + 1, _RUN))
        begin = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(runs, begin, run_step, lambda acc: F.flatten(acc["out"]))

    return F.transform(F.array(items), all_runs)[0]  # names the array, so that it is computed once


def _parts(text: Column, kind: Kind) -> Column:
    """Positions of all matches of one kind: what lies between the matches gives the offsets."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("found"), judged.alias("judged"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["found"])
        part = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(0).alias("before"))
        return F.coalesce(end, at), F.when(F.length(x["judged"]) >= kind.least, F.array(part)).otherwise(F.array().cast(_PARTS))

    return F.when(text.rlike(kind.pattern), _scanned(steps, F.lit(0), step, _PARTS)).otherwise(F.array().cast(_PARTS))


def _sweep(parts: Column, forward: bool) -> Column:
    """Mark each part whose scope holds an identifier (bit 1) or a secret (bit 2) on one side of it."""

    def step(last: Column, p: Column) -> tuple[Column, Column]:
        edge = F.when(F.lit(forward), p["end"]).otherwise(-p["start"])
        here = F.when(F.lit(forward), p["start"]).otherwise(-p["end"])
        seen = F.when(here - last["identifier"] <= SCOPE, 1).otherwise(0) + F.when(here - last["secret"] <= SCOPE, 2).otherwise(0)
        marked = F.struct(p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end"), p["before"].bitwiseOR(seen).alias("before"))

        def latest(name: str, ranks: list[int]) -> Column:
            return F.when(p["rank"].isin(ranks), edge).when(p["rank"] == KINDS.index(_BREAK), _NONE).otherwise(last[name]).alias(name)

        return F.struct(latest("identifier", _IDENTIFIERS), latest("secret", _SECRETS)), F.array(marked)

    return _scanned(parts, F.struct(F.lit(_NONE).alias("identifier"), F.lit(_NONE).alias("secret")), step, _PARTS)


def secret_spans(text: Column) -> Column:
    """All reported spans of a text as array<struct<start, rank, end, before>>, ordered by start and kind.

    ``rank`` indexes KINDS; positions count characters from 0, the end is exclusive. Null and empty
    texts have none.
    """
    body = F.coalesce(text, F.lit(""))
    parts = lambda kinds: F.sort_array(F.concat(*[_parts(body, k) for k in kinds]))
    marked = F.reverse(_sweep(F.reverse(_sweep(parts(KINDS), True)), False))
    needs = {ACCOUNT: 2, BARE_KEY: 1, ENDPOINT: 3}

    def reported(p: Column) -> Column:
        out = p["rank"] < len(BASE_KINDS)
        for kind, mask in needs.items():
            out = out | ((p["rank"] == KINDS.index(kind)) & (p["before"].bitwiseAND(F.lit(mask)) == mask))
        return out

    # Most texts have no weak candidates, and then the scopes do not matter.
    weak = reduce(or_, [body.rlike(k.pattern) for k in needs])
    return F.when(weak, F.filter(marked, reported)).otherwise(parts(BASE_KINDS))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: (id, n_assign, n_access, n_hex, base_sha256, spans), spans as ``kind:start:end`` joined by commas.

    Rows stay as they are given, so ids may be null or repeat; other columns are ignored.
    """
    found = docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("found"))

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        id_col, *[count(i).alias(f"n_{k.name}") for i, k in enumerate(BASE_KINDS)],
        F.sha2(_written(F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
    )


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every stretch of spans replaced by ``mark``; overlapping spans are one stretch."""

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        before = F.array(F.substring(text, at + 1, s["start"] - at), F.lit(mark))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, before).otherwise(F.array().cast("array<string>"))

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(_scanned(spans, F.lit(0), step, "array<string>"), ""), rest)).otherwise(text)


def secrets_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets_report(read_table(spark, data_dir, "documents"))
