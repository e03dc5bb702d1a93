"""Removal of passages that repeat within or across documents, byte by byte.

Every window of ``LENGTH`` bytes is named by its anchor, the short piece inside it with the least hash. Equal windows
have equal anchors, so only stretches of text around anchors that occur twice can repeat. Of these, equal stretches
are told by their hashes; each different one enters a run-length index that finds the long matches it shares in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.row_keys import with_row_key
from cadence.llm.run_length_index import RunLengthIndex
from cadence.sinks.tables import settle
from cadence.tables import table_path

LENGTH = 100
ANCHOR = 24  # bytes hashed for an anchor
BUCKET_BYTES = 2 << 20  # text that one index holds, if no anchor alone has more
CROWDED = 50_000  # different stretches around one anchor, from which on windows are compared by hash instead

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32)) ^ np.uint64(salt)) * _MIX
    return values ^ (values >> np.uint64(29))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    n = len(data) - ANCHOR + 1
    return _mixed(_mixed(_mixed(words[:n], 1) + words[8:8 + n], 2) + words[16:16 + n], 3)


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the first window's start, number of windows, anchor hash and text hash."""
    if len(text) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = _piece_hashes(np.frombuffer(text, dtype=np.uint8))
    least, place, width, span = hashes, np.arange(len(hashes), dtype=np.int32), 1, LENGTH - ANCHOR + 1
    while width < span:  # the leftmost least hash of ever wider spans
        step = min(width, span - width)
        right = least[step:] < least[:-step]
        least, place = np.where(right, least[step:], least[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    windows = np.diff(np.append(starts, len(place)))
    # Pieces from both ends cover the whole stretch, which is shorter than eight of them.
    last = starts + windows + LENGTH - 1 - ANCHOR
    content = windows.astype(np.uint64)
    for k in range(4):
        content = _mixed(_mixed(content + hashes[starts + k * ANCHOR], 4) + hashes[last - k * ANCHOR], 5)
    return starts, windows, hashes[place[starts]].view(np.int64), content.view(np.int64)


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts; ``again`` marks those that already stand earlier within the same batch."""
    for batch in (b for b in batches if b.num_rows):
        parts = [stretches(t.as_py() or b"") for t in batch.column(2)]
        docs, rows = (np.repeat(batch.column(k).to_numpy(), [len(p[0]) for p in parts]) for k in (0, 1))
        starts, windows, anchors, contents = (np.concatenate(c).astype(np.int64) for c in zip(*parts))
        order = np.lexsort((starts, rows, docs, contents))
        same = (contents[order][1:] == contents[order][:-1]) & (anchors[order][1:] == anchors[order][:-1])
        again = np.zeros(len(docs), dtype=bool)
        again[order[1:]] = same
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(rows), pa.array(starts.astype(np.int32)), pa.array(windows.astype(np.int16)),
             pa.array(anchors), pa.array(contents), pa.array(again)],
            names=["id", "row", "start", "windows", "anchor", "content", "again"])


def _index_bucket(table: pa.Table) -> pa.Table:
    """Spans of one bucket's stretches whose windows also start earlier."""
    table = table.sort_by([("id", "ascending"), ("row", "ascending"), ("start", "ascending")])
    texts = table["piece"].to_pylist()
    places = RunLengthIndex(texts).repeated(LENGTH)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    piece = np.searchsorted(begins, places, "right") - 1
    first = table["start"].to_numpy()[piece] + places - begins[piece]
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(piece) != 0) | (np.diff(first) != 1)])) if len(piece) else piece
    ends = first[np.append(cut[1:], len(piece)) - 1] + LENGTH if len(piece) else first
    return pa.table({"id": table["id"].to_numpy()[piece[cut]], "row": table["row"].to_numpy()[piece[cut]], "start": first[cut].astype(np.int64), "end": ends.astype(np.int64)})


def _crowded_spans(pieces: DataFrame) -> DataFrame:
    """The same spans by hashes of single windows, which are counted per task before they meet."""
    windows = F.transform(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH), lambda i: F.struct(
        (F.col("start") + i).cast("long").alias("start"), F.sha1(F.substring("piece", i + 1, F.lit(LENGTH))).alias("window")))
    listed = pieces.select("id", "row", F.inline(windows))
    first = listed.groupBy("window").agg(F.min(F.struct("id", "row", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return listed.join(first, "window").filter(F.struct("id", "row", "start") > F.col("first")).select(
        "id", "row", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, row: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, row, start, end)``: spans of bytes covered by windows of 100 bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one. Ids are integers, and several rows may
    have the same one: ``row`` names a column with a lasting number that differs between rows with equal ids, and of
    these the one with the smaller number comes first. The spans may overlap. Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(row).alias("row"), F.col(text).cast("binary").alias("text")).dropna(subset=["id"])
    listed = docs.mapInArrow(_list_stretches, "id long, row long, start int, windows short, anchor long, content long, again boolean")
    # Stretches already known to repeat need no partner and are dealt out evenly.
    listed = listed.withColumn("anchor", F.when(F.col("again"), F.xxhash64("row", "start")).otherwise(F.col("anchor")))
    around = Window.partitionBy("anchor")
    in_order = around.orderBy("content", "id", "row", "start")
    shared = settle(
        listed.withColumns({
            "again": F.col("again") | F.coalesce(F.lag("content").over(in_order) == F.col("content"), F.lit(False)),
            "varied": F.min("content").over(around) != F.max("content").over(around)})
        .filter("again or varied").select("id", "row", "start", "windows", "anchor", "again"), "shared-stretches")
    whole = shared.filter("again").select(
        "id", "row", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("windows") + LENGTH - 1).cast("long").alias("end"))

    varied = shared.filter("not again")
    cut = varied.groupBy("id", "row").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("cuts"))
    pieces = settle(docs.join(cut, ["id", "row"]).select("id", "row", F.inline(F.transform("cuts", lambda c: F.struct(
        c["anchor"].alias("anchor"), c["start"].alias("start"),
        F.substring("text", c["start"] + 1, c["windows"] + LENGTH - 1).alias("piece"))))), "stretch-texts")
    crowded = settle(pieces.groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor"), "crowded-anchors")
    size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(size // BUCKET_BYTES + 1))
    indexed = pieces.join(crowded, "anchor", "left_anti").groupBy(bucket.alias("bucket")).applyInArrow(
        _index_bucket, "id long, row long, start long, end long")
    return whole.unionByName(indexed).unionByName(_crowded_spans(pieces.join(crowded, "anchor", "left_semi")))


def _without(text: Column, spans: Column) -> Column:
    """What is left of a binary text without the given spans, and the spans merged where they touch."""
    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, listed in zip(texts, spans):
            data, kept, removed, at = value.as_py(), [], [], 0
            if listed.is_valid:
                starts, ends = (listed.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(starts)
                starts, reach = starts[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
                removed = [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist())]
            for span in removed:
                kept.append(data[at:span["start"]])
                at = span["end"]
            rows.append({"kept": b"".join([*kept, data[at:]]), "removed": removed})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))
    return cut(text, spans)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the bytes left of each text) and ``removed`` (the spans cut out of it) to each document.

    A byte goes if any window of 100 bytes over it also starts earlier in the collection; what a text loses does not
    change what others are compared with. Null texts count as empty. A document without an id keeps its whole text.
    If a row stands several times, one copy keeps its text.
    """
    others = [c for c in docs.columns if c not in ("kept", "removed")]
    docs = with_row_key(docs.select(F.struct(*others).alias("doc"), F.col(id_col).cast("long").alias("id"), F.col(text).cast("binary").alias("text")), "row")
    spans = repeated_spans(docs, "row", "id", "text").groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans, ["id", "row"], "left")
    return joined.withColumn("cut", _without(F.coalesce("text", F.lit(b"")), F.col("spans"))).select("doc.*", "cut.kept", "cut.removed")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
