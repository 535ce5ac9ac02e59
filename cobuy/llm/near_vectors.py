"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a cosine bound is a bound on distance, so the triangle
inequality applies.  Every vector belongs to the cell of its nearest pivot.  The
way from a vector to any member of another cell crosses the plane midway between the two
pivots, so a vector is copied to that cell only if this plane is within reach.  A cell then
compares its members with each other and with the copies, without any other cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import read_table
from cobuy.llm.graph import connected_components
from cobuy.llm.vectors import as_matrix, is_complete
from cobuy.session import materialise

#: Vectors for each pivot.  Pivots are broadcast, so their number has a bound; larger tables get larger cells.
CELL_ROWS = 20_000
MOST_PIVOTS = 65_536
#: Distances to pivots that a task holds at a time.
DISTANCES = 2_000_000
#: Members of a cell that a task compares with as many vectors of that cell.
BLOCK_ROWS = 2048


def _unit(vectors) -> np.ndarray:
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _spread(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that links connect each row and each column to; -1 for columns without a link."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for i in range(len(rows)):
        if rows[i] < 0:
            rows[i], front = i, np.array([i])
            while len(front):
                met = np.flatnonzero(linked[front].any(axis=0) & (columns < 0))
                columns[met] = i
                front = np.flatnonzero(linked[:, met].any(axis=1) & (rows < 0))
                rows[front] = i
    return rows, columns


def copies_to_cells(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell, and whether it is the row's own, for each cell with members that may lie within ``reach`` of a row."""
    square = np.maximum(0, 2 - 2 * unit @ pivots.T)
    home = square.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots[home] @ pivots.T))
    # Both sides are the distance to the plane between two pivots, times twice the distance of the pivots.
    row, cell = np.nonzero(square - square.min(axis=1, keepdims=True) <= 2 * reach * apart + 1e-9)
    return row, cell, home[row] == cell


def near_vector_groups(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label") -> DataFrame:
    """``id_col``, n_links, component_id and kept of each vector.

    Vectors with the same label and length link when their cosine is at least
    ``cosine``.  n_links counts the other vectors linked to a vector directly, component_id is the
    smallest id reachable by links, and kept marks one vector of each group.
    Vectors without label or direction (null, empty, zero, or holding a null or
    non-finite number) link with nothing.  Repeated rows count as vectors of their own.
    """
    # A little wider than the bound, so rounding loses no link; cosines decide.
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    vector = F.col(vector_col)
    valid = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & is_complete(vector)
             & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))
    # Equal vectors become one row that carries their number.
    distinct = materialise(
        vectors.where(valid).groupBy(F.col(label_col).alias("_label"), vector.alias("_vector"))
        .agg(F.min(id_col).alias("_id"), F.count("*").alias("_copies")).withColumn("_size", F.size("_vector")))

    pivots: dict[int, np.ndarray] = {}
    for size, rows in distinct.groupBy("_size").count().collect():  # one row for each vector length
        chosen = (distinct.where(F.col("_size") == size).orderBy(F.xxhash64("_id"), "_label")
                  .limit(min(MOST_PIVOTS, -(-rows // CELL_ROWS))).select("_vector").collect())
        pivots[size] = _unit([r[0] for r in chosen])
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("_size"):
                step = max(1, DISTANCES // len(shared.value[size]))
                for part in (rows.iloc[i:i + step] for i in range(0, len(rows), step)):
                    unit = _unit(part["_vector"])
                    row, cell, home = copies_to_cells(unit, shared.value[size], reach)
                    out = part.iloc[row].drop(columns="_vector")
                    yield out.assign(_cell=cell, _home=home, _unit=[u.tobytes() for u in unit[row]])

    id_type = vectors.schema[id_col].dataType.simpleString()
    label_type = vectors.schema[label_col].dataType.simpleString()
    cells = materialise(distinct.mapInPandas(assign, f"_label {label_type}, _id {id_type}, _copies long, _size int, "
                                             "_cell int, _home boolean, _unit binary"))
    key = ["_label", "_size", "_cell"]
    count_blocks = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    blocks = (cells.groupBy(*key).agg(count_blocks(F.count_if("_home")).alias("_member_blocks"),
                                      count_blocks(F.count("*")).alias("_blocks")).where("_member_blocks > 0"))
    placed = cells.join(blocks, key)
    block_of = lambda n: F.pmod(F.xxhash64("_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Each task compares one block of a cell's members with one block of all that the cell holds.
    tasks = (placed.where("_home").withColumn("_member", F.lit(True))
             .withColumn("_a", block_of("_member_blocks")).withColumn("_b", every("_blocks"))
             .unionByName(placed.withColumn("_member", F.lit(False))
                          .withColumn("_a", every("_member_blocks")).withColumn("_b", block_of("_blocks"))))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        members, others = part[part["_member"]], part[~part["_member"]]
        if members.empty or others.empty:
            return pd.DataFrame({"_id": members["_id"], "_links": 0, "_root": members["_id"]})
        left, right = (np.stack([np.frombuffer(u) for u in side["_unit"]]) for side in (members, others))
        ids, other_ids = members["_id"].to_numpy(), others["_id"].to_numpy()
        linked = (left @ right.T >= cosine) & (ids[:, None] != other_ids[None, :])
        root, other_root = _spread(linked)
        met = other_root >= 0
        # A vector's own cell holds all of its neighbours, so its links are counted there alone.
        return pd.DataFrame({"_id": np.concatenate([ids, other_ids[met]]),
                             "_links": np.concatenate([linked @ others["_copies"].to_numpy(), np.zeros(met.sum(), np.int64)]),
                             "_root": ids[np.concatenate([root, other_root[met]])]})

    found = materialise(tasks.groupBy(*key, "_a", "_b").applyInPandas(join, f"_id {id_type}, _links long, _root {id_type}"))
    links = found.groupBy("_id").agg(F.sum("_links").alias("_links"))
    groups = connected_components(found, "_id", "_root")
    of_vector = (distinct.join(links, "_id").join(groups, F.col("_id") == F.col("node"), "left")
                 .select("_label", "_vector", (F.col("_links") + F.col("_copies") - 1).alias("_links"),
                         F.coalesce("component", "_id").alias("_component")))
    rows = vectors.select(F.col(id_col), F.when(valid, F.col(label_col)).alias("_l"), F.when(valid, vector).alias("_v"))
    return (rows.join(of_vector, (F.col("_l") == F.col("_label")) & (F.col("_v") == F.col("_vector")), "left")
            .select(id_col, F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("_component", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more, over all vectors."""
    return near_vector_groups(read_table(spark, source_dir, "embeddings"))
