"""JSON records packed in zip archives, read on the executors.

Archives are listed and loaded by the ``binaryFile`` source, one archive per row, spread over tasks; each task opens
its archives with ``zipfile`` inside an Arrow-batched ``mapInPandas`` and emits one text row per JSON record, which
``from_json`` then types with the declared schema on the JVM side. Entries that are folders, hidden files
(``.DS_Store``) or not ``.json`` are skipped.
"""

from __future__ import annotations

import io
import json
import posixpath
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ENTRY_SCHEMA = "archive string, entry string, record string"


def zip_entries(spark: SparkSession, path: str, suffix: str = ".json") -> DataFrame:
    """One row per JSON value, on one line or several, inside every ``*.zip`` below ``path``: archive, entry and the record text.

    The expansion runs on the executors; it is a closure over standard-library modules only, so the Python
    workers need nothing but the function itself. Each archive is loaded whole into a task (a binary column is
    limited to 2 GB), and up to ``spark.sql.execution.arrow.maxRecordsPerBatch`` archives share one Arrow batch;
    lower that setting when archives are large.
    """

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def wanted(name: str) -> bool:
            base = posixpath.basename(name)
            return (bool(base) and not base.startswith(".") and not name.startswith("__MACOSX/")
                    and base.endswith(suffix))

        def values(text: str) -> Iterator[str]:
            """The text of each JSON value; what does not parse comes as it is, up to the end of its line."""
            at, decoder = 0, json.JSONDecoder()
            while at < len(text):
                if text[at] in " \t\r\n":
                    at += 1
                    continue
                try:
                    end = decoder.raw_decode(text, at)[1]
                except ValueError:
                    end = text.find("\n", at) + 1 or len(text)
                yield text[at:end]
                at = end

        for pdf in batches:
            archives, entries, records = [], [], []
            for archive_path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not wanted(info.filename):
                            continue
                        for record in values(zf.read(info).decode("utf-8")):
                            archives.append(archive_path)
                            entries.append(info.filename)
                            records.append(record)
            yield pd.DataFrame({"archive": archives, "entry": entries, "record": records})

    archives = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .option("pathGlobFilter", "*.zip").load(path).select("path", "content"))
    return archives.mapInPandas(expand, schema=_ENTRY_SCHEMA)


def _parsed(entries: DataFrame, schema: T.StructType) -> DataFrame:
    with_fault = T.StructType([*schema.fields, T.StructField("_fault", T.StringType())])
    return entries.withColumn("r", F.from_json("record", with_fault, {"columnNameOfCorruptRecord": "_fault"}))


def read_zipped_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of every ``.json`` entry of every zip archive below ``path``, typed by ``schema``.

    Records that do not parse are left out; :func:`faulty_records` lists them.
    """
    return _parsed(zip_entries(spark, path), schema).filter("r._fault IS NULL").select(
        *[F.col("r")[f.name].alias(f.name) for f in schema.fields])


def faulty_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Archive, entry and text of the records that are not JSON of the given schema."""
    return _parsed(zip_entries(spark, path), schema).filter("r._fault IS NOT NULL").drop("r")
