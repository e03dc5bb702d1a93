"""Token ids of a SentencePiece model and back, tokenizing each distinct word once.

The model marks white space with a symbol. Where none of its pieces holds that mark behind another character, words
are tokenized independently of each other, so a table of distinct marked words gives the same ids as the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from cadence.tables import table_path

MODEL = "piece_bpe_32k.model"
MARK = "▁"
MARKED_WORD = re.compile(rf"[ {MARK}]+[^ {MARK}]*")
CACHE_CHARS = 4 << 20
ROWS_AT_ONCE = 64


class PieceTable:
    """Ids of marked words, filled as new words appear and emptied when it holds ``CACHE_CHARS`` characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.independent = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces) and self._keeps_text()
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.held = 0

    def _keeps_text(self) -> bool:
        """Whether the model leaves text as it is but for one mark in front, and spells unknown characters as bytes."""
        sample = "  Aé ﬁ́ \n\t b▁ \U0001f600  "
        return self.model.decode(self.model.encode(sample)) == sample.replace(MARK, " ")

    def encode(self, text: str) -> np.ndarray:
        """The ids that the model gives the whole text."""
        if not text or not self.independent:
            return np.array(self.model.encode(text), dtype=np.int32)
        words = MARKED_WORD.findall(" " + text)
        new = {w for w in words if w not in self.known}
        if new and self.held > CACHE_CHARS:
            self.known, self.held, new = {}, 0, set(words)
        new = list(new)
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            ids = ids if len(word) > 1 else self._mark_alone()
            self.known[word] = np.array(ids, dtype=np.int32).tobytes()
            self.held += len(word)
        return np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.int32)

    def _mark_alone(self) -> list[int]:
        """The ids of a single mark, which no text has by itself: an empty text has no ids."""
        return [self.model.piece_to_id(MARK)]


@lru_cache(maxsize=1)
def _table(path: str) -> PieceTable:
    return PieceTable(path)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, ids)`` per document: its text's ids as an array of integers. A null text counts as empty and has none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                rows = [_table(model).encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add("ids", ArrayType(IntegerType()))
    return docs.select(id_col, text).mapInArrow(encode, schema)


def decode(ids: Column, model: str) -> Column:
    """The text of an array of ids; null for null."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decoded = (_table(model).model.decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows)
        return pa.array(decoded, pa.string())
    return texts(ids)


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizers`` is the folder of tokenizer files on every machine (by default, what TOKENIZER_DIR names).
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return encode_documents(spark.read.parquet(table_path(root, "documents")), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"))
