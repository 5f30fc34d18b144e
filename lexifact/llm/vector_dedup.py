"""Near duplicates among vectors with the same label: an exact range join in metric space.

On the unit sphere a cosine limit is a distance limit r. A vector lives in the cell of its nearest
pivot and visits every other cell whose border, the plane halfway between both pivots, is at most r away;
by the triangle inequality all its partners then see it in their own cell. Cells are joined independently, large ones in blocks,
and each task returns counts and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm.staging import connected_components, grouped_by_row, staged
from lexifact.sources.tables import read_table

MIN_COSINE = 0.98
MAX_PIVOTS = 256
VECTORS_PER_PIVOT = 8192
BLOCK = 2048


def _units(vectors: pa.Array) -> pa.Array:
    """Vectors scaled to length one, as bytes of doubles; null for those that have no direction."""
    out = []
    for v in vectors:
        values = v.as_py()
        unit = None
        if values and None not in values:
            x = np.array(values, float)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x /= top  # so that squares neither overflow nor vanish
                unit = (x / np.sqrt(x @ x)).tobytes()
        out.append(unit)
    return pa.array(out, pa.binary())


def visited_cells(units: np.ndarray, pivots: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and a matrix of the cells it has to be seen in."""
    near = units @ pivots.T
    home = near.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-6
    return home, near[np.arange(len(units)), home][:, None] - near <= reach * between[home] + 1e-9


def _cells(pivots_by_size: dict[int, np.ndarray], min_cosine: float):
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            raw = [v.as_py() for v in vectors]
            out: list[list[int]] = [[0] for _ in raw]
            for size in {len(v) for v in raw} & set(pivots_by_size):
                rows = [i for i, v in enumerate(raw) if len(v) == size]
                home, seen = visited_cells(np.frombuffer(b"".join(raw[i] for i in rows)).reshape(len(rows), -1), pivots_by_size[size], min_cosine)
                for i, h, s in zip(rows, home.tolist(), seen):
                    out[i] = [h, *(c for c in np.flatnonzero(s).tolist() if c != h)]  # the home cell comes first
            yield pa.array(out, pa.list_(pa.int32()))

    return cells


def _joined(min_cosine: float):
    def joined(table: pa.Table) -> pa.Table:
        """Join the residents of one block with its visitors: links per resident, and the group each vector is in."""
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        resident = table["resident"].to_numpy(zero_copy_only=False)
        units = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)
        a, b = np.flatnonzero(resident), np.flatnonzero(~resident)
        close = units[a] @ units[b].T >= min_cosine
        close |= ids[a][:, None] == ids[b][None, :]  # rounding must not part a vector from itself
        links = close @ copies[b]
        group_a, group_b = ids[a].copy(), ids[b].copy()
        none = np.iinfo(np.int64).max
        while len(a) and len(b):
            low = np.minimum(group_a, np.where(close, group_b, none).min(axis=1))
            group_b = np.minimum(group_b, np.where(close, low[:, None], none).min(axis=0))
            if (low == group_a).all():
                break
            group_a = low
        return pa.table({
            "first_id": pa.array(np.concatenate([ids[a], ids[b]]), pa.int64()),
            "links": pa.array(np.concatenate([links, np.zeros(len(b), np.int64)]), pa.int64()),
            "group": pa.array(np.concatenate([group_a, group_b]), pa.int64()),
        })

    return joined


def vector_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept), comparing vectors of equal, non-null label.

    n_links counts the other vectors with a cosine of ``min_cosine`` or more, component_id is the
    smallest id that links reach, and kept marks the vector that has it. Vectors that are null, empty,
    zero or hold null or non-finite values link with nothing, nor do vectors of different length. Ids
    are integers; a row without an id links with nothing, and rows that share one are vectors of their own.
    Other columns are ignored.
    """
    unit = F.arrow_udf(_units, "binary")
    rows = staged(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), unit(vector_col).alias("unit")), "vectors")
    return grouped_by_row(rows, "component_id", "vectors", lambda unique: _groups(unique, min_cosine)).withColumnRenamed("id", id_col)


def _groups(rows: DataFrame, min_cosine: float) -> DataFrame:
    """(id, n_links, component_id, kept) of the rows (id, label, unit), whose ids are unique or null."""
    # Equal vectors are compared once and counted as often as they occur.
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND unit IS NOT NULL")
    distinct = staged(usable.groupBy("label", "unit").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors-distinct")

    wanted = min(MAX_PIVOTS, distinct.count() // VECTORS_PER_PIVOT + 1)
    chosen = distinct.select("unit", F.xxhash64("unit", "label").alias("h")).orderBy("h", "unit").limit(wanted).collect()
    by_size: dict[int, list[bytes]] = {}
    for r in chosen:
        by_size.setdefault(len(r["unit"]), []).append(bytes(r["unit"]))
    pivots = {size: np.frombuffer(b"".join(p)).reshape(len(p), -1) for size, p in by_size.items()}
    cells = F.arrow_udf(_cells(pivots, min_cosine), "array<int>")

    place = ["label", "size", "cell"]
    seen = distinct.withColumn("size", F.length("unit")).withColumn("cells", cells("unit"))
    seen = staged(seen.select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells"), "vectors-cells")
    counts = seen.groupBy(place).agg(
        F.ceil(F.count_if(F.col("visit") == 0) / BLOCK).cast("int").alias("resident_parts"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")
    )
    dealt = seen.join(staged(counts.where("resident_parts > 0"), "vectors-parts"), place)
    mine = lambda parts: F.pmod(F.xxhash64("first_id"), F.col(parts)).cast("int")
    each = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    as_visitor = F.transform(each("resident_parts"), lambda i: F.struct(i.alias("i"), mine("parts").alias("j"), F.lit(False).alias("resident")))
    as_resident = F.transform(each("parts"), lambda j: F.struct(mine("resident_parts").alias("i"), j.alias("j"), F.lit(True).alias("resident")))
    both = F.when(F.col("visit") == 0, F.concat(as_visitor, as_resident)).otherwise(as_visitor)
    blocks = dealt.withColumn("b", F.explode(both)).select(*place, "b.*", "first_id", "copies", "unit")
    found = staged(blocks.groupBy(*place, "i", "j").applyInArrow(_joined(min_cosine), "first_id long, links long, group long"), "vectors-links")

    links = found.groupBy("first_id").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("group").alias("b")), "vectors-groups")
    result = staged(
        distinct.select("label", "unit", "first_id").join(links, "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "unit", "n_links", F.coalesce("component", "first_id").alias("component_id")), "vectors-result",
    )
    # Rows that lack a part of the key match nothing.
    out = rows.withColumn("label", F.when(F.col("id").isNotNull(), F.col("label"))).join(result, ["label", "unit"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def vectors_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
