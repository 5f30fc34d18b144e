"""A keyed table that takes in micro-batches and stays cheap to read.

Each micro-batch writes its changes into a folder of its own, overwritten if the batch is replayed. Every few
batches, the changes since the last snapshot are merged with it into a new one. A snapshot counts only once Spark
has marked it as complete, so a crash leaves the table as it was. Readers take the last snapshot and the changes after it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexifact.sources.workspace import list_dirs, path_exists, remove_folders


class MergedTable:
    """The table under ``path``; ``merge`` turns rows of several batches into one per key.

    ``merge`` must not care in which order rows come, nor how often. Changes and snapshots that this object
    wrote are deleted once a newer snapshot holds them; those of earlier runs are left alone and no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], batches_per_snapshot: int = 10):
        self._spark, self._schema, self._merge, self._every = spark, schema, merge, batches_per_snapshot
        self._changes, self._snapshots = posixpath.join(path, "changes"), posixpath.join(path, "snapshots")
        self._own: list[str] = []

    def _ids(self, folder: str) -> dict[int, str]:
        """Complete folders by the number of their (last) batch."""
        names = {int(name.partition("=")[2]): posixpath.join(folder, name) for name in list_dirs(self._spark, folder)}
        return {i: path for i, path in names.items() if path_exists(self._spark, posixpath.join(path, "_SUCCESS"))}

    def _parts(self) -> tuple[dict[int, str], dict[int, str]]:
        """The last snapshot, if any, and the changes after it."""
        snapshots = self._ids(self._snapshots)
        last = {i: snapshots[i] for i in [max(snapshots)]} if snapshots else {}
        return last, {i: path for i, path in self._ids(self._changes).items() if i > max(last, default=-1)}

    def _write(self, rows: DataFrame, path: str) -> None:
        new = not path_exists(self._spark, path)
        rows.write.mode("overwrite").parquet(path)
        if new:
            self._own.append(path)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Take in the changes of a micro-batch."""
        self._write(self._merge(rows), posixpath.join(self._changes, f"batch={batch_id}"))
        if len(self._parts()[1]) >= self._every:
            self.compact()

    def compact(self) -> None:
        """Merge all changes into a new snapshot."""
        last, changes = self._parts()
        if changes:
            own = self._own
            self._own = []
            self._write(self.read(), posixpath.join(self._snapshots, f"upto={max(changes)}"))
            remove_folders(self._spark, own)

    def read(self) -> DataFrame:
        """One row per key; without recent changes this is a plain scan of the snapshot."""
        last, changes = self._parts()
        if not last and not changes:
            return self._spark.createDataFrame([], self._schema)
        rows = self._spark.read.schema(self._schema).parquet(*last.values(), *changes.values())
        return self._merge(rows) if changes else rows
