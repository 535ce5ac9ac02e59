"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each source are the leaves of a tree, and the roots of these trees the leaves
of another.  Every node is labelled by the interval of leaf ranks that it covers.
A node is an ancestor of a leaf if its interval contains the leaf's rank, and a
leaf's siblings on a level are what remains of the parent's interval without the node's own.

Levels are taken in buckets of LEVELS.  Within a bucket, nodes and leaves are
joined by the interval of the ancestor at its top.  A tree of n leaves therefore takes
log(n) / LEVELS shuffles, each FAN ** LEVELS times smaller than the one before,
and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, fold, read_table
from cobuy.operators.ranking import number_rows
from cobuy.session import materialise

#: Nodes under one parent.
FAN = 3
#: Levels of a tree that one join climbs.
LEVELS = 6
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ':' and the value, or '-' if null, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree: the number of powers of FAN below its size."""
    powers = [FAN ** k for k in range(64) if FAN ** k < 1 << 63]
    return sum(((size > F.lit(p)).cast("int") for p in powers), F.lit(0))


def _siblings(level: Column, place: Column) -> Column:
    """Digests beside the node at ``place`` under its parent: those before it, and those after it."""
    own = F.pmod(place, F.lit(FAN))
    nodes = [(k, F.get(level, (place - own + k).cast("int"))) for k in range(FAN)]
    return F.struct(F.concat_ws("", *(F.when(own > k, node) for k, node in nodes)).alias("left"),
                    F.concat_ws("", *(F.when(own < k, node) for k, node in nodes)).alias("right"))


def with_proofs(nodes: DataFrame, extend: Callable[[DataFrame], DataFrame] = lambda tops: tops) -> DataFrame:
    """``tree``, ``node``, ``steps`` and ``root`` of each node of ``nodes``.

    ``nodes`` has the columns tree, size (the tree's number of nodes), rank (0 to size - 1) and node, a
    struct with the field digest.  ``steps`` has the siblings of the node and of each of its ancestors, from below.
    ``extend`` may lengthen the steps of the few topmost nodes before they are handed down.
    """
    width = FAN ** LEVELS
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("rank") / width).alias("block"))
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "node"))), lambda m: m["node"]).alias("members"))
              .withColumn("height", _height(F.col("size"))).withColumn("level0", F.transform("members", lambda m: m["digest"])))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        parents = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int")), lambda i: F.sha2(
            F.concat_ws("", *(F.get(below, i * FAN + j) for j in range(FAN))), 256))
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("height") > k, parents).otherwise(below))
    blocks = materialise(blocks.withColumn("top", F.get(f"level{LEVELS}", F.lit(0))).drop(f"level{LEVELS}"))

    tops = blocks.select("tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("rank"),
                         F.struct(F.col("top").alias("digest"), "block").alias("node"))
    if tops.where("size > 1").isEmpty():
        above = tops.select("tree", F.col("rank").alias("block"), F.col("node.digest").alias("root"),
                            F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("above"))
    else:
        above = with_proofs(tops).select("tree", F.col("node.block").alias("block"), "root", F.col("steps").alias("above"))

    def climb(member: Column, place: Column) -> Column:
        steps = [F.when(F.col("height") > k, _siblings(F.col(f"level{k}"), F.floor(place / FAN ** k))) for k in range(LEVELS)]
        return F.struct(member.alias("node"), F.array_compact(F.array(*steps)).alias("steps"))

    return (blocks.join(extend(above), ["tree", "block"])
            .select("tree", "root", "above", F.explode(F.transform("members", climb)).alias("_m"))
            .select("tree", "_m.node", F.concat("_m.steps", "above").alias("steps"), "root"))


def fold_proof(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def manifest(docs: DataFrame, received_text: Column | None = None, columns: tuple[str, ...] = LEAF_COLUMNS,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id_col``, leaf, subroot, root, steps and received_leaf of each row.

    The rows of a source, null included, are ordered by id, and sources by their
    bytes, null first.  Rows that share an id are ordered by their digests, and a null id comes first.  ``steps`` holds
    the digests left and right of each node on the way to the root.  ``received_leaf`` is the digest of the row
    with ``received_text`` in place of its text, for checking a copy of the data.  Columns that ``columns`` does
    not name take no part.  An empty table gives an empty manifest.
    """
    values = [F.col(c) for c in columns]
    received = values if received_text is None else [received_text if c == text_col else F.col(c) for c in columns]
    leaves = materialise(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                                     leaf_digest(values).alias("digest"), leaf_digest(received).alias("received")))
    ranked = number_rows(leaves, (F.asc_nulls_first("_source"), F.asc_nulls_first("_id"), F.asc("digest"), F.asc("received")),
                         "_rank")
    # A source is a tree, named by the rank of its first row.
    trees = materialise(ranked.groupBy("_source").agg(F.min("_rank").alias("tree"), F.count("*").alias("size")))
    named = trees.withColumnRenamed("_source", "_s")
    nodes = (ranked.join(broadcast_if_small(named), F.col("_source").eqNullSafe(F.col("_s")))
             .select("tree", "size", (F.col("_rank") - F.col("tree")).alias("rank"), F.struct("digest", "received", "_id").alias("node")))

    def to_dataset_root(tops: DataFrame) -> DataFrame:
        """Carry the steps on from the root of each source to the root of all."""
        tops = materialise(tops)
        sources = number_rows(tops.groupBy("tree").agg(F.first("root").alias("digest")), (F.asc("tree"),), "_rank")
        sources = sources.select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("size"), (F.col("_rank") - 1).alias("rank"),
                                 F.struct("digest", F.col("tree").alias("source")).alias("node"))
        of_source = with_proofs(sources).select(F.col("node.source").alias("tree"), F.col("steps").alias("_more"),
                                                F.col("root").alias("_root"))
        return tops.join(of_source, "tree").select(
            "tree", "block", F.struct(F.col("root").alias("source"), F.col("_root").alias("all")).alias("root"),
            F.concat("above", "_more").alias("above"))

    return with_proofs(nodes, to_dataset_root).select(
        F.col("node._id").alias(id_col), F.col("node.digest").alias("leaf"), F.col("root.source").alias("subroot"),
        F.col("root.all").alias("root"), "steps", F.col("node.received").alias("received_leaf"))


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, and whether a copy that lost line breaks in half of them still matches it."""
    text = F.col("text")
    damaged = F.when(fold("doc_id", 2) == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    rows = manifest(read_table(spark, source_dir, "documents"), damaged)
    proof = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                        fold_proof(F.col("received_leaf"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
