"""Product quantisation of embedding vectors, with codebooks fitted on all vectors.

Vectors are cut into parts, and each part position has a codebook.  Lloyd's rounds
keep the parts in groups owned by (position, entry, salt).  An owner knows the
sum of its resident parts, so new entries come from a few sums per owner.  Parts are then assigned
anew where they lie, and only those that change their entry are moved by the
next shuffle.  The salt spreads an entry with very many parts over as many owners as there are partitions.

All arithmetic is on integers, so the result does not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, read_table
from cobuy.llm.vectors import as_matrix, is_complete
from cobuy.session import fresh_dir, materialise

#: Parts in one row of the table of members.
GROUP_PARTS = 256
#: Parts whose distances to all entries are held at once.
BLOCK_PARTS = 4096
#: Scaled components saturate here, which keeps squared distances exact in doubles for parts of up to 128 components.
LARGEST = 1 << 21
MEMBERS = "position int, entry int, salt int, moved boolean, parts binary, total array<long>, n long"


def scaled(vectors, scale: int) -> np.ndarray:
    """Components as floor(scale * x)."""
    return np.clip(np.floor(scale * as_matrix(vectors)), -LARGEST, LARGEST).astype(np.int32)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and its squared distance."""
    entries = entries.astype(np.float64)
    norms = (entries ** 2).sum(1)
    chosen, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), BLOCK_PARTS):
        block = parts[at:at + BLOCK_PARTS].astype(np.float64)
        distances = norms - 2 * block @ entries.T
        best = distances.argmin(1)
        chosen[at:at + BLOCK_PARTS] = best
        errors[at:at + BLOCK_PARTS] = distances[np.arange(len(block)), best] + (block ** 2).sum(1)
    return chosen, errors


def _member_rows(position: int, entry: np.ndarray, moved: np.ndarray, parts: np.ndarray, salts: int) -> Iterator[tuple]:
    """Rows of the table of members: parts of one entry together, those that moved apart from those that stay."""
    order = np.lexsort((moved, entry))
    entry, moved, parts = entry[order], moved[order], parts[order]
    starts = np.flatnonzero(np.concatenate([[True], (entry[1:] != entry[:-1]) | (moved[1:] != moved[:-1])]))
    task = TaskContext.get().partitionId()
    for start, end in zip(starts, np.append(starts[1:], len(parts))):
        for number, at in enumerate(range(start, end, GROUP_PARTS)):
            group = parts[at:min(at + GROUP_PARTS, end)]
            yield (position, int(entry[at]), (task + number) % salts, bool(moved[at]), group.tobytes(),
                   group.sum(0, dtype=np.int64), len(group))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Integer codebooks of shape (parts, entries, components), fitted on all usable vectors.

    They start as the parts of the ``entries`` usable vectors with the smallest ids (of equal ids, the smaller
    vector), or of all if there are fewer.  In each round every part joins its nearest entry, and each entry
    becomes the rounded-down mean of its parts; entries without parts stay.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))
    first = rows.orderBy("_id", "_vector").limit(entries).select("_vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(scaled([r[0] for r in first], scale).astype(np.int64), parts, axis=1))
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [c.split()[0] for c in MEMBERS.split(", ")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cut = np.split(scaled(batch["_vector"], scale), parts, axis=1)
                yield pd.DataFrame([row for p, part in enumerate(cut) for row in _member_rows(
                    p, nearest(part, books[p])[0], np.ones(len(part), bool), part, salts)], columns=columns)

    def reassign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for position, group in batch.groupby("position"):
                part = np.frombuffer(b"".join(group["parts"]), np.int32).reshape(group["n"].sum(), -1)
                before = np.repeat(group["entry"].to_numpy(), group["n"])
                now = nearest(part, books[position])[0]
                found += _member_rows(int(position), now, now != before, part, salts)
            yield pd.DataFrame(found, columns=columns)

    folder = fresh_dir(spark, "vector-codes")
    members = rows.mapInPandas(place, MEMBERS)
    for number in range(rounds):
        members.write.parquet(f"{folder}/{number}")
        members = spark.read.schema(MEMBERS).parquet(f"{folder}/{number}")
        totals = (members.select("position", "entry", "n", F.posexplode("total").alias("_at", "_sum"))
                  .groupBy("position", "entry", "_at").agg(F.sum("_sum").alias("total"), F.sum("n").alias("n")))
        updated = books.copy()
        for row in totals.collect():  # one number per component of the codebooks
            updated[row["position"], row["entry"], row["_at"]] = row["total"] // row["n"]
        books = updated
        moved = members.where("moved").repartition("position", "entry", "salt")
        members = members.where("not moved").unionByName(moved).mapInPandas(reassign, MEMBERS)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024, id_col: str = "vec_id",
                   vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns ``keep``, code (bytes, one per part) and error (squared distance, in scaled components) of each usable vector."""
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [nearest(part, book) for part, book in zip(np.split(scaled(batch[vector_col], scale), len(books), axis=1), books)]
                codes = np.stack([chosen for chosen, _ in found], 1).astype(np.uint8)
                yield batch[[id_col, *keep]].assign(code=[c.tobytes() for c in codes], error=sum(e for _, e in found))

    schema = ", ".join(f"`{c}` {types[c]}" for c in (id_col, *keep)) + ", code binary, error long"
    return vectors.select(id_col, *keep, vector_col).mapInPandas(encode, schema)


def usable_vectors(vectors: DataFrame, parts: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors that hold finite numbers only and can be cut into ``parts``, with the length of the one with the smallest id."""
    whole = vectors.where(is_complete(vector_col) & (F.size(vector_col) % parts == 0))
    first = whole.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    return whole.where(F.size(vector_col) == F.lit(first[0] if first else 0))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id_col``, ``label_col``, code and error of each usable vector, and the codebooks.

    Vectors that are null, empty, hold null or non-finite components or differ in length from the first are left
    out.  Repeated rows are all returned.  Fewer vectors than ``entries`` give smaller codebooks, none an empty result.
    ``entries`` is at most 256, so that a code takes one byte per part.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    usable = usable_vectors(vectors, parts, id_col, vector_col)
    books = fit_codebooks(usable, parts, entries, rounds, scale, id_col, vector_col)
    return encode_vectors(usable, books, scale, id_col, vector_col, (label_col,)), books


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors, those of each label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, source_dir, "embeddings"))
    coded = materialise(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(broadcast_if_small(of_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
