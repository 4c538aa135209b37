"""Tables that change by atomic commits, for jobs that merge, append or resume.

A versioned table is a folder of immutable version folders (``v000001`` ...) and one
small ``_CURRENT`` file naming the committed version and the batches it contains.  A
job reads the committed version, writes the next one beside it, and commits by
replacing ``_CURRENT`` (write then rename).  A job that stops before the rename leaves
an uncommitted folder that the next run simply writes again, so every batch is applied
exactly once and readers never see a partial table.  Spark cannot overwrite a folder it
is reading, which is why a merge always writes a new version rather than in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import store


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer(self) -> dict:
        text = store.read_text(self.spark, f"{self.root}/_CURRENT")
        return json.loads(text) if text else {"version": 0, "batches": []}

    @property
    def version(self) -> int:
        return int(self._pointer()["version"])

    @property
    def batches(self) -> list[str]:
        """Names of the batches the committed version contains, in commit order."""
        return list(self._pointer()["batches"])

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current(self, part: str = "data") -> DataFrame | None:
        """The committed content of one part of the table, or None before the first commit."""
        v = self.version
        return store.read_table(self.spark, f"{self.path(v)}/{part}") if v else None

    def commit(self, parts: dict[str, DataFrame], batches=()) -> int:
        """Write ``parts`` as the next version and make it current, recording ``batches``.

        All parts of a version become visible together, with the single pointer update.
        """
        pointer = self._pointer()
        nxt = int(pointer["version"]) + 1
        for name, df in parts.items():
            store.replace_table(df, f"{self.path(nxt)}/{name}")
        pointer = {"version": nxt, "batches": list(pointer["batches"]) + list(batches)}
        store.write_text(self.spark, f"{self.root}/_CURRENT", json.dumps(pointer))
        return nxt
