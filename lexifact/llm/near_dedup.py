"""Near duplicates of texts by the overlap of their five-word shingles, counted with repeats.

BagMinHash signatures estimate the weighted Jaccard similarity of two bags. Every shingle owns Poisson
processes over the axis of its weight, cut into the shells [0,1), [1,2), [2,4), [4,8)...; points come
in order of time, fall on a random signature slot, and count where they lie below the weight. Times
stop early, once every slot has a smaller one. Bands of a signature bring similar texts into buckets,
where their full bags are compared:

1. every member with the bucket's first text, which settles large groups in one step each;
2. members of buckets that hold more than one group after that, in blocks of bounded size.

Texts linked directly or through others form one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.chunk_encoder import release_encoders
from lexifact.llm.shingles import mixed, run_hashes, word_hashes
from lexifact.llm.staging import connected_components, grouped_by_row, staged
from lexifact.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 8
"""At similarity 0.8 a pair shares a bucket with probability 0.997, at 0.85 with more than 0.9999."""
BLOCK = 512
_SLICE_WORDS = 500_000


def bag(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and their counts; a text under five words is one shingle."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words))), return_counts=True)


def bag_minhash(shingles: np.ndarray, weights: np.ndarray, doc: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """Signatures of several bags at once: the first time at which each slot is hit, per bag."""
    shells = np.where(weights > 1, np.floor(np.log2(np.maximum(weights - 1, 1))).astype(int) + 2, 1)
    at = np.repeat(np.arange(len(shingles)), shells)
    shell = np.arange(len(at)) - np.repeat(np.cumsum(shells) - shells, shells)
    low = np.where(shell > 0, 1 << np.maximum(shell - 1, 0), 0)
    width = np.maximum(low, 1)
    seed = mixed(shingles[at] + shell.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    doc, weight = doc[at], weights[at]
    time = np.zeros(len(at))
    first = np.full(n_docs * slots, np.inf)
    drawn, draws = 0, 1
    while len(seed):
        number = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64)
        random = mixed(seed[:, None] + number * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        random = mixed(random)
        place = low[:, None] + ((random >> np.uint64(32)).astype(float) * 2.0**-32 * width[:, None]).astype(np.int64)
        below = place < weight[:, None]
        slot = (random % np.uint64(slots)).astype(np.int64) + doc[:, None] * slots
        np.minimum.at(first, slot[below], times[below])
        latest = first.reshape(n_docs, slots).max(axis=1)
        open_ = times[:, -1] < latest[doc]
        seed, doc, weight, low, width, time = (x[open_] for x in (seed, doc, weight, low, width, times[:, -1]))
        drawn += draws
        draws = min(2 * draws, 32)
    return first.reshape(n_docs, slots)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; times are rounded, as logarithms can differ in the last bit between machines."""
    rows = signatures.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    import xxhash

    release_encoders()
    for texts in batches:
        contents: list[bytes | None] = []
        keys: list[np.ndarray] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> None:
            sizes = [len(s) for s, _ in waiting]
            doc = np.repeat(np.arange(len(waiting)), sizes)
            has_words = np.array(sizes) > 0
            compact = np.cumsum(has_words) - 1
            signatures = bag_minhash(
                np.concatenate([s for s, _ in waiting]), np.concatenate([w for _, w in waiting]), compact[doc], int(has_words.sum()), BANDS * BAND_ROWS
            )
            found = iter(band_keys(signatures))
            keys.extend(next(found) if has else np.zeros(0, np.int64) for has in has_words)
            waiting.clear()

        size = 0
        for text in texts:
            words = word_hashes(text.as_py())
            contents.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
            waiting.append(bag(words))
            size += len(words)
            if size >= _SLICE_WORDS:
                flush()
                size = 0
        if waiting:
            flush()
        cuts = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
        values = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
        yield pa.StructArray.from_arrays(
            [pa.array(contents, pa.binary()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)], names=["content", "bands"]
        )


def _profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The bag as a sorted set of 32-bit hashes, in which the n-th copy of a shingle is an element of its own."""
    for texts in batches:
        out = []
        for text in texts:
            shingles, counts = bag(word_hashes(text.as_py()))
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = mixed(np.repeat(shingles, counts) + copy.astype(np.uint64)) >> np.uint64(32)
            out.append(np.sort(elements.astype(np.uint32)).tobytes())
        yield pa.array(out, pa.binary())


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two profiles."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(len(both) - shared, 1)


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = ((np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)) for a, b in zip(left, right))
    return pa.array(
        [min(len(a), len(b)) >= MIN_SIMILARITY * max(len(a), len(b)) and similarity(a, b) >= MIN_SIMILARITY for a, b in pairs], pa.bool_()
    )


def shared_elements(profiles: list[np.ndarray]) -> np.ndarray:
    """The overlap of every two profiles of a block, as a matrix."""
    owner = np.repeat(np.arange(len(profiles)), [len(p) for p in profiles])
    values, column, counts = np.unique(np.concatenate(profiles), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(profiles), len(profiles)), np.float32)
    step = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        present = np.zeros((len(profiles), step), np.float32)
        np.add.at(present, (owner[a:b], column[a:b] - start), 1)
        total += present @ present.T
    return total


def _link_groups(table: pa.Table) -> pa.Table:
    """Links between groups of one block: enough of them to join all groups that any pair joins."""
    ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
    profiles = [np.frombuffer(p.as_py(), np.uint32) for p in table["profile"]]
    sizes = np.array([len(p) for p in profiles])
    shared = shared_elements(profiles)
    similar = shared >= MIN_SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    a, b = np.nonzero(np.triu(similar, 1) & (groups[:, None] != groups[None, :]))
    _, first = np.unique(np.stack([np.minimum(groups[a], groups[b]), np.maximum(groups[a], groups[b])]), axis=1, return_index=True)
    return pa.table({"a": pa.array(ids[a[first]], pa.int64()), "b": pa.array(ids[b[first]], pa.int64())})


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members (band, id, component) of mixed buckets to blocks in which all groups still meet.

    The largest group of a bucket is already linked inside, so its members meet only the others. Each
    block holds two parts of about BLOCK members.
    """
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
    parts = staged(
        largest.select(
            "band", F.col("top.component").alias("main"), F.ceil(F.col("top.n") / BLOCK).cast("int").alias("main_parts"),
            F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("other_parts"),
        ), "near-blocks",
    )
    dealt = members.join(parts, "band")
    is_main = F.col("component") == F.col("main")
    part = F.pmod(F.xxhash64("id"), F.when(is_main, F.col("main_parts")).otherwise(F.col("other_parts"))).cast("int")
    others = F.sequence(F.lit(0), F.col("other_parts") - 1)
    with_main = F.transform(F.sequence(F.lit(0), F.col("main_parts") - 1), lambda m: F.struct(F.col("part").alias("i"), (-1 - m).alias("j")))
    with_others = F.transform(others, lambda o: F.struct(F.least("part", o).alias("i"), F.greatest("part", o).alias("j")))
    meets = F.when(is_main, F.transform(others, lambda o: F.struct(o.alias("i"), (-1 - F.col("part")).alias("j")))).otherwise(
        F.concat(with_main, with_others)
    )
    return dealt.withColumn("part", part).select("band", "id", "component", F.explode(meets).alias("m")).select("band", "m.i", "m.j", "id", "component")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, group_id, kept), group_id being the smallest id of its group.

    Texts with a similarity of MIN_SIMILARITY or more are linked; equal texts always are. Ids are
    integers. Rows without an id or without words form no group: their group_id is their own id, and
    they are kept. Rows that share an id are judged each by its own text, and one of a group is kept. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return grouped_by_row(rows, "group_id", "near", _groups).withColumnRenamed("id", id_col)


def _groups(rows: DataFrame) -> DataFrame:
    """(id, group_id, kept) of the rows (id, text), whose ids are unique or null."""
    sketch = F.arrow_udf(_sketches, "struct<content: binary, bands: array<long>>")
    profile = F.arrow_udf(_profile, "binary")
    similar = F.arrow_udf(_similar, "boolean")
    sketches = staged(rows.select("id", sketch("text").alias("s")).select("id", "s.*"), "near-sketches")
    usable = sketches.where("id IS NOT NULL AND content IS NOT NULL")
    contents = staged(usable.groupBy("content").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "near-contents")
    entries = contents.select(F.col("first_id").alias("id"), F.explode("bands").alias("band"))
    buckets = staged(entries.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1"), "near-buckets")
    members = staged(entries.join(buckets, "band"), "near-members")

    ids = members.select("id").distinct()
    profiles = staged(rows.join(staged(ids, "near-ids"), "id").select("id", profile("text").alias("profile")), "near-profiles")
    pairs = staged(members.where("id <> leader").select("id", "leader").distinct(), "near-pairs")
    compared = pairs.join(profiles, "id").join(
        profiles.select(F.col("id").alias("leader"), F.col("profile").alias("leader_profile")), "leader"
    )
    links = staged(compared.where(similar("profile", "leader_profile")).select(F.col("id").alias("a"), F.col("leader").alias("b")), "near-links")
    groups = staged(connected_components(links), "near-groups")

    # A bucket of two is settled; so is one whose members are in one group by now.
    larger = members.where("members > 2").select("band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    larger = staged(larger.select("band", "id", F.coalesce("component", "id").alias("component")), "near-larger")
    mixed_bands = staged(larger.groupBy("band").agg((F.min("component") < F.max("component")).alias("mixed")).where("mixed").select("band"), "near-mixed")
    blocks = staged(_blocks(larger.join(mixed_bands, "band")), "near-dealt")
    more = staged(blocks.join(profiles, "id").groupBy("band", "i", "j").applyInArrow(_link_groups, "a long, b long"), "near-more-links")
    if not more.isEmpty():
        groups = staged(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)), "near-groups")

    of_content = staged(
        contents.select("content", F.col("first_id").alias("node")).join(groups, "node", "left")
        .select("content", F.coalesce("component", "node").alias("group_id")), "near-result",
    )
    out = sketches.select("id", "content").join(of_content, "content", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))
    return out.select("id", group.alias("group_id"), group.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicates_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
