"""Loads files that keep arriving below a folder, each of them once.

A table of loaded files is committed after every run. It also names the folder with the rows of each file, so one
commit makes a run's files and rows count together. A run that stops earlier leaves rows that no commit names.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.sinks.versioned import VersionedTables
from cadence.sources.files import file_manifest, stage_json_by_name

LISTED = "path string, length bigint, rows_path string"


class LoadedFiles:
    """The JSON files below ``source`` as one table below ``root``, whose columns take the values of equally named keys."""

    def __init__(self, spark: SparkSession, source: str, root: str, schema: T.StructType, glob: str = "*.json"):
        self.spark, self.source, self.root, self.schema, self.glob = spark, source, root.rstrip("/"), schema, glob
        self.commits = VersionedTables(spark, self.root)

    def files(self) -> DataFrame:
        """The loaded files with ``path``, ``length`` in bytes and ``rows_path``."""
        paths = self.commits.paths("files")
        return self.spark.read.schema(LISTED).parquet(*paths) if paths else self.spark.createDataFrame([], LISTED)

    def rows(self) -> DataFrame:
        """The rows of all loaded files."""
        folders = [r.rows_path for r in self.files().select("rows_path").distinct().collect()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def load_new(self) -> int:
        """Load the files that are not listed yet, at any depth, and return their number.

        Keys without a column are ignored and columns without a key are NULL. A file counts as known by its path. The
        reader lists files on the driver anyway, so handing it the new paths adds nothing that grows faster.
        """
        found = file_manifest(self.spark, self.source, self.glob).select("path", "length")
        new = found.join(self.files().select("path"), "path", "left_anti").collect()
        if new:
            rows_path = f"{self.root}/rows/{uuid.uuid4().hex}"
            # Brackets, braces and the like in file names are no patterns.
            paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r.path) for r in new]
            stage_json_by_name(self.spark, paths, self.schema).write.parquet(rows_path)
            listed = self.spark.createDataFrame([(r.path, r.length, rows_path) for r in new], LISTED)
            self.commits.commit("files", listed)
        return len(new)
