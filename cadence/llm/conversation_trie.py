"""A prefix tree of conversations: which beginnings they share, and how much a cache of shared beginnings would save.

Conversations become rows of a padded matrix of turn ids. In sorted order the conversations below a node are
neighbours, so the columns in which a row differs from the one before tell which nodes start there. Spark deals sorted
ranges of rows to tasks. Nodes that lie across the border of two ranges are summed afterwards.

Long conversations are cut into sections of ``SECTION_TURNS`` turns. A section sorts after the turns before it, so no
row grows with a conversation. What later sections add to a node is carried back to the earlier ones first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.keys import assign_surrogate_keys
from cadence.session import shared_dir
from cadence.sinks.tables import settle
from cadence.tables import table_path

SECTION_TURNS = 32
ID_BYTES = 16

ROWS_IN_A_RANGE = 1 << 16

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def number_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, turn_id, n_bytes)``: the turns of each conversation from place 0 on, with an id of role and text.

    Turns without a number come first. Turns with equal numbers follow in an order that depends on their content
    alone, and repeated rows are turns of their own. Rows without a conversation id are left out. The places come from
    one sorted table of all turns, so that a conversation of any length is numbered by many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("turn_id"))
    keyed = assign_surrogate_keys(settle(turns, "turns"), ["conv_id", F.asc_nulls_first("turn"), "turn_id"], "key", start=0)
    firsts = keyed.groupBy("conv_id").agg(F.min("key").alias("first"))
    return keyed.join(firsts, "conv_id").select("conv_id", (F.col("key") - F.col("first")).alias("place"), "turn_id", "n_bytes")


def _sections(turns: DataFrame, conv_ids: DataFrame, section_turns: int) -> DataFrame:
    """One row for each section of each conversation; conversations without turns have one empty section.

    ``path`` holds the section's turn ids in a row and ``sizes`` their bytes of text. ``before`` and ``upto`` identify all
    turns before the section and all up to its end. ``goes_on`` says whether another section follows.
    """
    section = F.floor(F.col("place") / section_turns).cast("int").alias("section")
    cut = turns.select("conv_id", section, F.struct("place", "turn_id", "n_bytes").alias("turn")).unionByName(
        conv_ids.select("conv_id", F.lit(0).alias("section")), allowMissingColumns=True)
    held = cut.groupBy("conv_id", "section").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "section", F.unhex(F.array_join("turns.turn_id", "")).alias("path"), F.col("turns.n_bytes").alias("sizes"))
    by_section = Window.partitionBy("conv_id").orderBy("section")
    digest = F.concat(*(F.lpad(F.hex(F.bit_xor(F.xxhash64("section", "path", F.lit(k))).over(by_section)), 16, "0") for k in range(2)))
    return held.withColumn("upto", F.unhex(digest)).withColumns({
        "before": F.coalesce(F.lag("upto").over(by_section), F.lit(bytes(ID_BYTES))),
        "goes_on": F.lead("section").over(by_section).isNotNull()})


def _in_sorted_ranges(sections: DataFrame) -> DataFrame:
    """The sections in sorted ranges, one for each partition, with the neighbours that lie across the borders.

    The first row of a range has the last one of the range before as ``prior`` and the first one of the next range as
    ``later``. The ranges are written to the shared folder, so they stay as they are if a task runs again. There are as
    many pairs of neighbours as partitions, and each holds two sections at most.
    """
    spark = sections.sparkSession
    shared_dir(spark)
    order = ["section", "before", "path", "goes_on", "conv_id"]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sections.count() // ROWS_IN_A_RANGE))
    placed = sections.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumns(
        {"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    edge = F.struct("section", "before", "path")
    borders = placed.groupBy("range").agg(F.min("row").alias("row"), F.min_by(edge, "row").alias("first"), F.max_by(edge, "row").alias("last"))
    by_range = Window.orderBy("range")
    beside = borders.select("row", F.lag("last").over(by_range).alias("prior"), F.lead("first").over(by_range).alias("later"))
    return placed.join(F.broadcast(beside), "row", "left").drop("row")


class SortedRange:
    """The sections of one range as matrices with a row for each section, in sorted order.

    ``starts[:, d]`` says whether a row is the first of its node d turns into the section, and ``next_starts[:, d]`` whether
    the row below it is the first of another one. ``repeated[:, d]`` is the size of turn d where an earlier row has it in the same node.
    ``leaf`` marks the rows at whose end no conversation goes on.
    """

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        beside = [[edge for edge in table.column(side).to_pylist() if edge] for side in ("prior", "later")]
        rows = beside[0] + table.select(["section", "before", "path"]).to_pylist() + beside[1]
        own = slice(len(beside[0]), len(rows) - len(beside[1]))
        n_turns = np.array([len(r["path"]) // ID_BYTES for r in rows])
        width = max(n_turns.max(), 1)
        filled = np.arange(width) < n_turns[:, None]
        ids = np.zeros((len(rows), width, 2), dtype=np.uint64)
        ids[filled] = np.frombuffer(b"".join(r["path"] for r in rows), dtype=">u8").reshape(-1, 2)
        before = np.frombuffer(b"".join(r["before"] for r in rows), dtype=">u8").reshape(-1, 2)
        keys = np.column_stack([np.array([r["section"] for r in rows], dtype=np.uint64), before, ids.reshape(len(rows), -1)])

        conv_id, goes_on = table.column("conv_id").to_numpy(), table.column("goes_on").to_numpy(zero_copy_only=False)
        order = np.lexsort((conv_id, goes_on, *keys[own].T[::-1]))
        keys[own], filled = keys[own][order], filled[own][order]
        differs = keys[1:] != keys[:-1]
        changed = np.ones((len(rows) + 1, width + 1), dtype=bool)
        changed[1:-1, 0] = differs[:, :3].any(axis=1)
        changed[1:-1, 1:] = differs[:, 3::2] | differs[:, 4::2]
        changed = np.logical_or.accumulate(changed, axis=1)

        self.table = table.take(pa.array(order))
        self.conv_id, self.goes_on, self.n_turns = conv_id[order], goes_on[order], n_turns[own][order]
        self.starts, self.next_starts = changed[own.start:own.stop], changed[own.start + 1:own.stop + 1]
        self.repeated = np.zeros(filled.shape, dtype=np.int64)
        self.repeated[filled] = self.table.column("sizes").combine_chunks().flatten().to_numpy()
        self.repeated[self.starts[:, 1:]] = 0
        self.leaf = ~self.goes_on & self.next_starts[np.arange(len(order)), self.n_turns]

    def column(self, name: str) -> np.ndarray:
        return self.table.column(name).to_numpy()


def _section_totals(sections: DataFrame) -> DataFrame:
    """What each section adds to all nodes above it, and whether it is the first of a node after one turn."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [b for b in batches if b.num_rows]:
            held = SortedRange(batches)
            columns = held.conv_id, held.column("section"), held.starts[:, 1], held.leaf, held.repeated.sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["conv_id", "section", "begins", "leaves", "saved"])

    return _in_sorted_ranges(sections).mapInArrow(totals, "conv_id long, section long, begins long, leaves long, saved long")


def _with_later_sections(sections: DataFrame) -> DataFrame:
    """Add what later sections of the same conversation add to its nodes: ``begins``, ``leaves`` and ``saved``."""
    totals = settle(_section_totals(sections.filter("section > 0")), "section-totals")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("section"))
    later = totals.select("conv_id", (F.col("section") - 1).cast("int").alias("section"), "begins",
                          F.sum("leaves").over(from_here).alias("leaves"), F.sum("saved").over(from_here).alias("saved"))
    return sections.join(later, ["conv_id", "section"], "left").fillna(0, ["begins", "leaves", "saved"])


def _range_nodes(sections: DataFrame, section_turns: int) -> DataFrame:
    """The nodes of every range, as far as the range has them.

    A node that has a part in another range, or children in a later section, has a ``key``, which is the same in all its
    parts. Its children have that key as ``parent_key`` and no ``parent_conv_id`` yet. ``ends`` lists the ids of the
    conversations that end at a node, the smallest of which is ``first_end``.
    """
    def key_of(row: dict, depth: int) -> bytes:
        if depth == section_turns:
            return row["upto"]
        if depth == 0 and row["section"]:
            return row["before"]
        return hashlib.blake2b(b"%d:" % row["section"] + row["before"] + row["path"][:ID_BYTES * depth], digest_size=16).digest()

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [b for b in batches if b.num_rows]):
            return
        held = SortedRange(batches)
        section, names = held.column("section"), held.conv_id.astype(str)
        leaves = held.leaf + held.column("leaves")
        saved = held.repeated[:, ::-1].cumsum(axis=1)[:, ::-1] + held.column("saved")[:, None]
        above = None
        for depth in range(held.n_turns.max() + 1):
            member = np.flatnonzero(held.n_turns >= depth)
            stays = held.n_turns[member] == depth
            starts = held.starts[member, depth].copy()
            starts[0] = True
            at = np.flatnonzero(starts)
            top, bottom = member[at], member[np.append(at[1:], len(member)) - 1]
            children = np.where(stays, held.goes_on[member] * held.column("begins")[member],
                                held.starts[member, np.minimum(depth + 1, held.starts.shape[1] - 1)])
            counts = np.ones(len(member), dtype=np.int64), children, leaves[member], saved[member, max(depth - 1, 0)]
            sums = [np.add.reduceat(c.astype(np.int64), at) for c in counts]
            least = np.minimum.reduceat(held.conv_id[member], at)

            ended = member[stays & ~held.goes_on[member]]
            first_end, ends = np.full((2, len(at)), None, dtype=object)
            firsts, lasts = np.searchsorted(ended, top), np.searchsorted(ended, bottom, side="right")
            for k in np.flatnonzero(firsts < lasts):
                first_end[k], ends[k] = held.conv_id[ended[firsts[k]]], ",".join(names[ended[firsts[k]:lasts[k]]])

            shared = np.logical_or.reduceat(stays & held.goes_on[member], at)
            shared |= ~held.starts[top, depth] | ~held.next_starts[bottom, depth] | ((section[top] > 0) & (depth == 0))
            keys = np.full(len(at), None, dtype=object)
            for k in np.flatnonzero(shared):
                keys[k] = key_of(held.table.slice(top[k], 1).to_pylist()[0], depth)

            parent, parent_key = np.full((2, len(at)), None, dtype=object)
            if depth:
                up = np.searchsorted(above[0], top, side="right") - 1
                parent_key = above[2][up]
                parent = np.where(np.equal(parent_key, None), above[1][up], None)
            above = top, least, keys
            told = np.flatnonzero((section[top] == 0) | (depth > 0))
            columns = [keys, parent_key, least, section[top].astype(np.int64) * section_turns + depth, parent, *sums, first_end, ends]
            yield pa.RecordBatch.from_arrays([pa.array(c[told], f.type) for c, f in zip(columns, fields)], schema=fields)

    numbers = "conv_id", "depth", "parent_conv_id", *COUNTS, "first_end"
    fields = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *((c, pa.int64()) for c in numbers),
                        ("ends", pa.string())])
    told = ", ".join(["key binary", "parent_key binary", *(f"{c} long" for c in numbers), "ends string"])
    return _in_sorted_ranges(sections).mapInArrow(nodes, told)


def _digests(parts: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` from the parts of each node's list, hashed one after another and never joined."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, empty = None, None, True
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if part["key"] != key:
                    done.append((key, digest and digest.hexdigest()))
                    key, digest, empty = part["key"], hashlib.sha256(), True
                if part["ends"]:
                    digest.update(("" if empty else ",").encode() + part["ends"].encode())
                    empty = False
            yield named(done)
        yield named([(key, digest and digest.hexdigest())])

    def named(done: list[tuple]) -> pa.RecordBatch:
        done = [d for d in done if d[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                          names=["key", "ends_sha256"])

    return parts.select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(
        digests, "key binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame, section_turns: int = SECTION_TURNS) -> DataFrame:
    """The prefix tree of conversations, one row for each node.

    ``turns`` has ``conv_id``, ``place`` (0, 1, ...), ``turn_id`` (32 hexadecimal digits) and ``n_bytes``; ``conv_ids`` names
    every conversation once, also those without turns. A node stands for a distinct beginning of ``depth`` turns and
    its members are the conversations that begin so:

    * ``conv_id``: the smallest member; ``parent_conv_id``: that of the node one turn shorter, null for the root
    * ``n_convs``: members; ``n_children``: distinct next turns; ``n_leaves``: beginnings from here on that nothing follows
    * ``saved_tokens``: bytes of text that a cache of shared beginnings saves here and below, all members but one of each node
    * ``ends_sha256``: digest of the ids of the members that end here, ascending, with commas between them

    No conversations give no nodes.
    """
    sections = settle(_with_later_sections(settle(_sections(turns, conv_ids, section_turns), "sections")), "whole-sections")
    nodes = settle(_range_nodes(sections, section_turns), "range-nodes")
    parts = nodes.filter("key IS NOT NULL")
    joined = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in COUNTS))
    joined = settle(joined.join(_digests(parts), "key"), "joined-nodes")
    whole = nodes.filter("key IS NULL").withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    columns = "conv_id", "depth", "parent_key", "parent_conv_id", *COUNTS, "ends_sha256"
    return whole.select(*columns).unionByName(joined.select(*columns)).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), *COUNTS, "ends_sha256")


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """The prefix tree of a table of turns (``conv_id``, ``turn``, ``role``, ``text``), as ``prefix_nodes`` gives it."""
    turns = settle(number_turns(conversations), "numbered-turns")
    return prefix_nodes(turns, turns.select("conv_id").distinct())


def shared_openings(turns: DataFrame, most: int = 9, together: int = 5) -> DataFrame:
    """Conversations rebuilt so that neighbours share openings, as ``(conv_id, place, turn_id, n_bytes)``.

    Each conversation begins with the first turns of the one whose id is the next multiple of ``together`` below it, and
    goes on with its own turns after as many. How many, below ``most``, depends on its id alone.
    """
    opening = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most))
    lead = F.col("conv_id") - F.pmod("conv_id", F.lit(together))
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    leads = lengths.select(F.col("conv_id").alias("lead"), F.col("n_turns").alias("lead_turns"))
    plans = settle(lengths.select("conv_id", opening.alias("opening"), lead.alias("lead")).join(leads, "lead", "left").withColumn(
        "taken", F.least("opening", F.coalesce("lead_turns", F.lit(0)))), "openings")
    first = turns.filter(F.col("place") < most).withColumnRenamed("conv_id", "lead").join(plans, "lead").filter("place < taken")
    own = turns.join(plans, "conv_id").filter("place >= opening").withColumn("place", F.col("place") - F.col("opening") + F.col("taken"))
    return first.select(*turns.columns).unionByName(own.select(*turns.columns))


def shared_opening_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, after neighbours were given shared openings."""
    turns = settle(number_turns(spark.read.parquet(table_path(root, "conversations"))), "numbered-turns")
    return prefix_nodes(settle(shared_openings(turns), "rebuilt-turns"), turns.select("conv_id").distinct())
