"""Training sequences without padding: each document is cut into pieces of power-of-two lengths.

A piece is a sequence of its own, so no sequence holds text of two documents, and pieces of equal length form the
buckets that a trainer draws its batches from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.tables import table_path

SEQUENCE_TOKENS = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
CACHE_BYTES = 2 << 20
ROWS_AT_ONCE = 64
ENDINGS = b".,;:!?*#$%&"


class WordEncoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    A tokenizer that keeps case, or whose tokens hold white space or letters with punctuation, encodes whole texts.
    Each distinct word is tokenized when it first appears and then looked up. The table of words is emptied when it
    holds ``CACHE_BYTES`` of them, which bounds its memory and changes no result. Other tokenizers lower-case words and
    part letters from punctuation, so plain words share the entry of their lower-case letters, and these go
    straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.held = 0
        apart = [self._whole(part) for part in (b"the", b"cat", b",", b"b1", b".")]
        self.by_word = self._whole(b"The  cAT,\nB1.") == b"".join(apart)

    def _whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text)
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        return b"".join([self[word] for word in text.split()])

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(ENDINGS)
        if stem.isalpha() and stem.islower() and stem == word:
            found = np.array([token.id for token in self.model.tokenize(word.decode())], dtype="<u4").tobytes()
        elif word.isascii() and b"<|" not in word and stem[-1:].isalnum() and (lower := stem.lower()) != word:
            self[word] = found = self[lower] + (self[word[len(stem):]] if stem != word else b"")
            return found
        else:
            found = self._whole(word)
        self[word] = found
        self.held += len(word)
        return found


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return WordEncoder(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Whole sequences first, then the powers of two that the rest adds up to, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text",
                   longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` are little-endian 32-bit numbers and ``longest`` is a power of two. A piece's ``length`` names its
    bucket. Every sequence holds one piece, at offset 0, and needs no padding. A null or empty text has one piece
    with the end id alone. Repeated rows are packed as often as they occur.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                rows = []
                for row, value in enumerate(part.column(1)):
                    ids = _encoder(vocabulary).encode(value.as_py() or b"") + end_id.to_bytes(4, "little")
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((row, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                        start += length
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *map(pa.array, columns)], names=schema.names)

    id_type = docs.schema[id_col].dataType
    schema = (StructType().add(id_col, id_type).add("start", "long").add("length", "long").add("ids", "binary")
              .add("doc_tokens", "long"))
    return docs.select(id_col, F.col(text).cast("binary")).mapInArrow(pack, schema).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder for each length, so that a batch reads sequences of one length."""
    pieces.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences, with a checksum of each piece.

    ``tokenizers`` is the folder of tokenizer files on every machine (by default, what TOKENIZER_DIR names).
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_documents(spark.read.parquet(table_path(root, "documents")), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
