"""Packing token sequences into windows of fixed length.

Every partition keeps a fixed number of open windows.  A piece goes to the
fullest window that still has room for it; when none has, the fullest window is
emitted and a new one opened.  Windows left open at the end are merged in a
second pass over their sizes alone.
"""

from __future__ import annotations

import itertools
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, read_table
from cobuy.llm.tokens import encoder, share_tokenizer, tokenizer_file
from cobuy.llm.words import arrow_chunks
from cobuy.session import materialise

PIECE_SCHEMA = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
                "_window long, _at long, _open boolean{ids}")
#: Left-over windows that one task merges; a few bytes each.
MERGE_ROWS = 100_000


class OpenWindows:
    """At most ``slots`` windows of ``size`` tokens, with the room left in each kept sorted."""

    def __init__(self, size: int, slots: int):
        self.size, self.slots = size, slots
        self._open: list[tuple[int, int]] = []  # (room left, number)
        self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """The window for a piece and the piece's offset in it."""
        i = bisect_right(self._open, (length, -1))
        if i < len(self._open):
            room, number = self._open.pop(i)  # the least room that suffices
        else:
            if len(self._open) >= self.slots:
                self._open.pop(0)  # the fullest window is emitted
            room, number = self.size, self._next
            self._next += 1
        if room > length:
            insort(self._open, (room - length, number))
        return number, self.size - room

    def still_open(self) -> set[int]:
        return {number for _, number in self._open}


def _task_number() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId() << 40


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, open_windows: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of tokenised documents with their places in windows of ``window`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    just ``end_id``.  Documents longer than a window are cut into full windows and a rest,
    and repeated rows are packed as often as they occur.  One row per piece: doc_id,
    start, length, ids_crc32 (CRC-32 of its little-endian 32-bit ids), doc_tokens,
    sequence_id, offset, and with ``with_ids`` the ids themselves.  Each sequence is filled from offset 0
    without gaps.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer_path)
    end = end_id.to_bytes(4, "little")
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, task = OpenWindows(window, open_windows), _task_number()
        last: dict[int, list[tuple]] = {}  # pieces of windows that are still open
        batch = None
        for batch in batches:
            docs_left = (doc.as_py() for doc in batch.column(0))
            # Texts become Python strings a few at a time, and their pieces are handed on before the next ones.
            for texts in arrow_chunks(batch.column(1)):
                for doc, ids in zip(itertools.islice(docs_left, len(texts)), encoder(definition.value).encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        part = ids[4 * start:4 * (start + window)]
                        number, at = windows.place(len(part) // 4)
                        piece = (doc, start, len(part) // 4, zlib.crc32(part), total, task + number, at)
                        last.setdefault(number, []).append(piece + (part,) * with_ids)
                is_open = windows.still_open()
                closed = [piece for n in [n for n in last if n not in is_open] for piece in last.pop(n)]
                yield table(closed, False, batch.schema.types[0])
        if batch is not None:
            yield table([piece for pieces in last.values() for piece in pieces], True, batch.schema.types[0])

    def table(pieces: list[tuple], is_open: bool, id_type: pa.DataType) -> pa.RecordBatch:
        doc_ids, *numbers = zip(*pieces) if pieces else [()] * (7 + with_ids)
        columns = [pa.array(doc_ids, id_type), *(pa.array(n, pa.int64()) for n in numbers[:6]),
                   pa.array([is_open] * len(pieces), pa.bool_())]
        if with_ids:
            ends = np.cumsum([0, *numbers[1]], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(numbers[6]), "<i4")))
        return pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = PIECE_SCHEMA.format(id=kind, ids=", ids array<int>" if with_ids else "")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "_window", "_at", "_open"] + ["ids"] * with_ids
    # Written once: window numbers depend on which rows a task read, so later steps must not recompute them.
    pieces = materialise(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
                         .mapInArrow(pack, schema))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, task = OpenWindows(window, MERGE_ROWS), _task_number() + (1 << 39)
        for batch in batches:
            batch = batch.sort_values(["_length", "_window"], ascending=[False, True])
            places = [windows.place(int(n)) for n in batch["_length"]]
            yield pd.DataFrame({"_window": batch["_window"], "_merged": [task + n for n, _ in places],
                                "_shift": [at for _, at in places]})

    left = pieces.where("_open").groupBy("_window").agg(F.sum("length").alias("_length"))
    tasks = -(-pieces.where("_open").select("_window").distinct().count() // MERGE_ROWS) or 1
    merged = materialise(left.repartition(tasks).mapInPandas(merge, "_window long, _merged long, _shift long"))
    return (pieces.join(broadcast_if_small(merged), "_window", "left")
            .withColumn("sequence_id", F.coalesce("_merged", "_window"))
            .withColumn("offset", F.col("_at") + F.coalesce("_shift", F.lit(0)))
            .drop("_window", "_at", "_open", "_merged", "_shift"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document, tokenised and packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"),
                          tokenizer_path or tokenizer_file("word_bpe_49k.json"))
