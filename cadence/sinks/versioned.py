"""Versioned tables: every write goes to a new folder, and a manifest names the committed ones.

Overwriting a Parquet folder that the same job reads fails after deleting the data, and readers see a half
written folder. Here a merge reads version n and writes version n + 1; only after the write succeeds does a
manifest row make n + 1 current, so readers always see a complete version. Older versions stay on disk, and a
version whose writer died before committing it stays unreferenced.

One ``VersionedTables`` object is the single writer of its root: it reads the manifest once and keeps it in
memory, reserves version numbers under a lock, and appends manifest rows one at a time, so commits of different
tables may run from several threads at once. Readers in other processes read the manifest folder.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "table_name string, version int, path string, replaces string, last_key bigint"


class VersionedTables:
    """A set of named tables under ``root``, each a sequence of immutable Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/manifest"
        self._lock = threading.Lock()
        self._state: dict[str, list[tuple]] | None = None
        self._reserved: dict[str, int] = {}

    def _load(self) -> dict[str, list[tuple]]:
        """Per table its manifest rows in order, as (version, path, replaced path, last key)."""
        if self._state is None:
            state: dict[str, list[tuple]] = {}
            try:
                self.spark.read.parquet(self.manifest)
                rows = self.spark.read.schema(MANIFEST).parquet(self.manifest).collect()
            except Exception as err:  # no manifest yet: no table has a version
                if not any(s in str(err) for s in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
                    raise
                rows = []
            for r in rows:
                state.setdefault(r["table_name"], []).append((r["version"], r["path"], r["replaces"], r["last_key"]))
            self._state = {k: sorted(v, key=lambda row: row[0]) for k, v in state.items()}
        return self._state

    def paths(self, name: str) -> list[str]:
        """Every committed version of ``name`` in order, without replaced ones; for append-only tables each is one part."""
        with self._lock:
            rows = self._load().get(name, [])
            replaced = {old for _, _, old, _ in rows}
            return [path for _, path, _, _ in rows if path not in replaced]

    def version(self, name: str) -> int:
        with self._lock:
            versions = self._load().get(name, [])
        return versions[-1][0] if versions else 0

    def last_key(self, name: str) -> int:
        """The largest key committed to ``name`` so far, by the commits that named their key column; 0 before the first."""
        with self._lock:
            return max((key or 0 for _, _, _, key in self._load().get(name, [])), default=0)

    def current(self, name: str) -> DataFrame | None:
        """The current version of a table, or None before its first commit."""
        paths = self.paths(name)
        return self.spark.read.parquet(paths[-1]) if paths else None

    def commit(self, name: str, df: DataFrame, replaces: str | None = None, key: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and make it current; returns the committed table.

        ``replaces`` is the path of a part that the new one stands for from then on. The largest value of the column
        ``key`` is kept with the commit.
        """
        with self._lock:
            committed = self._load().get(name, [])
            version = self._reserved[name] = max([v for v, *_ in committed] + [self._reserved.get(name, 0)]) + 1
            # A unique suffix: a version written by an attempt that died before its manifest row is never
            # reused or overwritten; it stays unreferenced.
            path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        last_key = None
        if key:
            seen = Observation()
            df.observe(seen, F.max(key).alias("last")).write.mode("errorifexists").parquet(path)
            last_key = seen.get["last"]
        else:
            df.write.mode("errorifexists").parquet(path)
        marker = self.spark.createDataFrame([(name, version, path, replaces, last_key)], MANIFEST)
        with self._lock:
            marker.coalesce(1).write.mode("append").parquet(self.manifest)
            self._state.setdefault(name, []).append((version, path, replaces, last_key))
            self._state[name].sort(key=lambda row: row[0])
        return self.spark.read.parquet(path)
