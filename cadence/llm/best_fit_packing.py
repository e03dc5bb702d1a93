"""Training sequences of many documents with little padding: each piece goes where the least space stays free.

Every task packs the documents it reads, one after another, into a fixed number of open sequences. Placing a piece
takes a few operations on a bit set, and no row is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.tables import table_path

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 512
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
TOKENS_AT_ONCE = 1 << 19

# How byte-level tokenizers of this kind cut a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _byte_level_encoding(path: str):
    """The vocabulary as a ``tiktoken`` encoding, which is several times faster, or None if that could give other ids."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, cut, added = told["model"], told["pre_tokenizer"] or {}, told["added_tokens"]
    plain = (told["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
             and not cut.get("add_prefix_space") and model["type"] == "BPE" and not any(
                 model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in added}
    by_character = _bytes_by_character()
    ranks = {bytes(by_character[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or any(bytes([b]) not in ranks for b in range(256)):
        return None
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts, exactly as the ``tokenizers`` library gives them without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.fast = _byte_level_encoding(path)
        self.plain = None if self.fast else Tokenizer.from_file(path)

    def encode(self, text: str) -> np.ndarray:
        ids = (self.fast.encode(text, allowed_special="all") if self.fast
               else self.plain.encode(text, add_special_tokens=False).ids)
        return np.array(ids, dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return TextEncoder(path)


class OpenSequences:
    """A bounded number of unfinished sequences, found by their free space.

    Bit ``f`` of ``sizes`` tells whether a sequence with ``f`` free tokens is open. The lowest bit from a piece's
    length on is the tightest fit. If a new sequence is one too many, the fullest open one is closed.
    """

    def __init__(self, capacity: int, most: int, first_id: int = 0):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.sizes, self.open = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, at_least: int) -> tuple[int, int]:
        fitting = self.sizes >> at_least
        free = at_least + (fitting & -fitting).bit_length() - 1
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.sizes ^= 1 << free
        self.open -= 1
        return sequence, free

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to and its offset there."""
        if self.sizes >> length:
            sequence, free = self._take(length)
        else:
            sequence, free = self.next_id, self.capacity
            self.next_id += 1
            if self.open == self.most and length < self.capacity:
                self._take(0)
        if left := free - length:
            self.by_free[left].append(sequence)
            self.sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_best_fit(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text",
                  capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                  end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: id, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is its token ids and ``end_id``. One that fits a sequence stays whole; a longer one is cut into full
    sequences, after a shorter first piece if they don't add up. ``ids`` are little-endian 32-bit numbers. Pieces
    read together are placed longest first. A null or empty text has one piece with the end id alone. Repeated
    rows are packed as often as they occur, and no document gives no row.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)

        def placed(keys: pa.Array, pieces: list[tuple]) -> pa.RecordBatch:
            pieces.sort(key=lambda piece: -piece[3])
            rows, *columns = zip(*pieces)
            places = zip(*(sequences.place(length) for length in columns[2]))
            return pa.RecordBatch.from_arrays([keys.take(pa.array(rows)), *map(pa.array, [*columns, *places], types)],
                                              names=schema.names)

        for batch in batches:
            keys, pieces, tokens = batch.column(0), [], 0
            for row, value in enumerate(batch.column(1)):
                ids = np.append(_encoder(vocabulary).encode((value.as_py() or b"").decode("utf-8", "replace")),
                                np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                pieces += [(row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                tokens += len(ids)
                if tokens > TOKENS_AT_ONCE:
                    yield placed(keys, pieces)
                    pieces, tokens = [], 0
            if pieces:
                yield placed(keys, pieces)

    schema = (StructType().add(id_col, docs.schema[id_col].dataType).add("piece", "integer").add("start", "long")
              .add("length", "long").add("ids", "binary").add("sequence_id", "long").add("offset", "long"))
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return docs.select(id_col, F.col(text).cast("binary")).mapInArrow(pack, schema)


def best_fit_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences, with a checksum of each piece.

    ``tokenizers`` is the folder of tokenizer files on every machine (by default, what TOKENIZER_DIR names).
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_best_fit(spark.read.parquet(table_path(root, "documents")), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
