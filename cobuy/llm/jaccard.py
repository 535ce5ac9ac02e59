"""Exact Jaccard join of documents on their word n-grams.

Two sets that are similar enough differ in few elements.  Splitting the hash
range into more parts than that leaves at least one part with the same elements
in both, so sets that share no equal part are never compared.  Sets that do share
one are gathered around the smallest of them, and each gathering is joined on its own:

* sets that can't reach the threshold with any other of their gathering leave it first, judged by small
  histograms of their hashes, so that only texts of likely partners are moved;
* index lists name the sets that hold an n-gram, in order of set size, and only
  the stretch of a list whose sizes can reach the threshold is read;
* a set's overlaps are derived from those of the most similar set before it, by
  the lists of the n-grams in which the two differ.

Equal sets are compared once, and links come back as spanning trees, so a group
of copies costs rows in proportion to its size and not to its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, read_table
from cobuy.llm.graph import connected_components
from cobuy.llm.words import Words, arrow_chunks, chunks, mix, split_words
from cobuy.session import materialise

#: Sets of one gathering that a task joins with each other or with as many others.
BLOCK_SETS = 1024
#: Counts that are compared at most to drop sets from a gathering before their texts are read.
MOST_COMPARED = 1 << 26
_EMPTY = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(words: Words, texts: int, n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-gram hashes of each text; shorter texts give their whole word sequence."""
    hashes = words.hashes()
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        grams += np.uint64(2 * k + 3) * mix(hashes[k:len(hashes) - n + 1 + k] + np.uint64(k))
    grams = mix(grams)
    sets = []
    for i in range(texts):
        a, b = words.first[i], words.first[i + 1]
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            sets.append(mix(np.array([np.sum(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)))], np.uint64)))
        else:
            sets.append(grams[:0])
    return sets


@lru_cache(maxsize=4)
def _size_ranges(percent: int) -> list[tuple[int, int, int, int]]:
    """(smallest, largest, parts, slack) of each range of set sizes.

    A pair is sought in the range that its larger set's size begins; ``smallest``
    also lets in the smaller partners.  ``parts`` exceeds the elements in which
    such a pair may differ by 1 + ``slack``, the number of parts that may be empty.
    """
    ranges, low = [], 1
    while low < 1 << 40:
        high = max(low, low * 3 // 2 - 1)
        smallest = -(-percent * low // 100)
        differ = (100 - percent) * 2 * high // (100 + percent)
        slack = 0
        for _ in range(20):
            parts = differ + 1 + slack
            empty = parts * math.exp(smallest * math.log1p(-1 / parts)) if parts > 1 else 0.0
            slack = math.ceil(empty + 3 * math.sqrt(empty) - 0.05)
        ranges.append((smallest, high, differ + 1 + slack, slack))
        low = high + 1
    return ranges


def part_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; two sets of the given similarity or more share at least one."""
    if not len(elements):
        return elements.astype(np.int64)
    mixed, keys = mix(elements), []
    for number, (smallest, largest, parts, slack) in enumerate(_size_ranges(percent)):
        if smallest > len(elements):
            break
        if len(elements) > largest:
            continue
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the elements are
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        names = part[starts] + np.uint64(number << 40)
        keys.append(mix(np.add.reduceat(mixed, starts) + mix(names)))
        if parts - len(starts) > slack:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts])
            keys.append(mix(_EMPTY + mix(empty + np.uint64(number << 40))))
    return np.concatenate(keys).view(np.int64)


def set_id(elements: np.ndarray) -> int | None:
    """A 64-bit fingerprint of a whole set; None for the empty set."""
    return int(mix(np.array([mix(elements ^ _EMPTY).sum()], np.uint64)).view(np.int64)[0]) if len(elements) else None


def histogram(elements: np.ndarray) -> bytes:
    """Counts of a set's hashes in equal parts of the hash range, about eight to a part, one byte each."""
    bits = max(5, round(math.log2(max(len(elements), 1) / 8)))
    return np.minimum(np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def may_link(histograms: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be linked with another one of the list.

    The summed difference of two histograms never exceeds the number of elements in which the sets differ.
    """
    parts = min(map(len, histograms))
    if len(sizes) ** 2 * parts > MOST_COMPARED:
        return np.ones(len(sizes), bool)  # too many for a short look; the join itself decides
    counts = np.stack([np.frombuffer(h, np.uint8).reshape(parts, -1).sum(1, dtype=np.int32) for h in histograms])
    found = np.zeros(len(sizes), bool)
    for i in range(len(sizes) - 1):
        near = (100 + percent) * np.abs(counts[i + 1:] - counts[i]).sum(1) <= (100 - percent) * (sizes[i + 1:] + sizes[i])
        found[i] |= near.any()
        found[i + 1:] |= near
    return found


class IndexLists:
    """For each element, the sets that hold it, by position; sets are numbered by size."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = len(sets)
        held = np.repeat(np.arange(self.sets), [len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.elements = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
        self._entries = np.sort(codes * self.sets + held)

    def overlaps(self, elements: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``elements`` each set from position ``low`` up to ``high`` holds; the rest of a list is skipped."""
        if high <= low or not len(elements):
            return np.zeros(max(high - low, 0), np.int64)
        begin = np.searchsorted(self._entries, elements * self.sets + low)
        length = np.searchsorted(self._entries, elements * self.sets + high) - begin
        at = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        return np.bincount(self._entries[at] % self.sets - low, minlength=high - low)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set; sets are in one group when links of the given similarity connect them."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    group = np.arange(len(sets))
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        linked = 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)
        return np.zeros(2, int) if linked else group
    sets = [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    lists = IndexLists(sets)
    reach = np.searchsorted(size, size * 100 // percent, side="right")
    known: dict[int, np.ndarray] = {}
    parent, best = np.full(len(sets), -1), np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        low, high, own, p = i + 1, int(reach[i]), lists.elements[i], int(parent[i])
        if p >= 0 and size[i] + size[p] - 2 * best[i] < size[i]:
            until = int(reach[p])
            derived = (known[p][low - p - 1:]
                       + lists.overlaps(np.setdiff1d(own, lists.elements[p], assume_unique=True), low, until)
                       - lists.overlaps(np.setdiff1d(lists.elements[p], own, assume_unique=True), low, until))
            overlap = np.concatenate([derived, lists.overlaps(own, max(low, until), high)])
        else:
            overlap = lists.overlaps(own, low, high)
        known[i] = overlap.astype(np.int32)
        closer = overlap > best[low:high]
        parent[low:high][closer] = i
        best[low:high][closer] = overlap[closer]
        linked = np.flatnonzero(100 * overlap >= percent * (size[i] + size[low:high] - overlap)) + low
        joined = np.unique(group[np.append(linked, i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    out = np.empty(len(sets), int)
    out[order] = group
    return out


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, n_shingles and component_id of each document.

    A document's set holds its distinct sequences of ``words`` words, lower-cased
    in A-Z; two documents link when their sets' intersection is at least
    ``percent`` % of their union.  component_id is the smallest id reachable by
    links, the document's own included.  Documents without words link with nothing.  A row whose id is
    null has a null component_id.  Repeated rows are all returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def sets_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (s for texts in arrow_chunks(batch.column("_text")) for s in shingle_sets(split_words(texts), len(texts), words))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s), histogram(s)) for s in sets_of(batch)]
            sizes, numbers, counts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({"n_shingles": pa.array(sizes, pa.int64()), "_set": pa.array(numbers, pa.int64()),
                                              "_counts": pa.array(counts, pa.binary()), "_id": batch.column("_id")})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_id(s), part_keys(s, percent)) for s in sets_of(batch)]
            yield pa.RecordBatch.from_pydict({"_set": pa.array([number for number, _ in found], pa.int64()),
                                              "_keys": pa.array([k for _, k in found], pa.list_(pa.int64())),
                                              "_id": batch.column("_id")})

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    prints = materialise(rows.mapInArrow(fingerprints, f"n_shingles long, _set long, _counts binary, _id {id_type}"))
    # Of equal sets only the first is spread by its keys; the others are found by their ids, without moving any keys.
    usable = prints.where("_set is not null and _id is not null")
    shared = usable.groupBy("_set").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    spare = materialise(usable.select("_set", "_id").join(broadcast_if_small(materialise(shared)), "_set")
                        .where("_id > _first").select("_set", "_id"))
    # Keys take more room than the texts, so they are made when they are dealt out and never stored.
    spread = (rows.where("_id is not null").mapInArrow(keys, f"_set long, _keys array<long>, _id {id_type}").where("_set is not null")
              .join(broadcast_if_small(spare), ["_set", "_id"], "left_anti").select("_set", F.explode("_keys").alias("_key")))
    same_part = Window.partitionBy("_key")
    gathered = materialise(
        spread.withColumn("_head", F.min("_set").over(same_part)).withColumn("_last", F.max("_set").over(same_part))
        .where("_head < _last").select("_head", "_set").distinct())
    one_of_each = usable.groupBy("_set").agg(F.min(F.struct("_id", "n_shingles", "_counts")).alias("_one"))
    gathered = materialise(_with_possible_links(gathered.join(one_of_each, "_set").select("_head", "_set", "_one.*"), percent))
    edges = _join_gatherings(rows, gathered, words, percent)
    linked = connected_components(edges, "_set", "_root")
    grouped = (prints.select("_id", "n_shingles", "_set").join(linked, F.col("_set") == F.col("node"), "left")
               .select("_id", "n_shingles", F.coalesce("component", "_set").alias("_group")))
    first = grouped.where("_group is not null").groupBy("_group").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    return (grouped.join(first.where("_n > 1"), "_group", "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.when(F.col("_id").isNotNull(), F.coalesce("_first", "_id")).alias("component_id")))


def _with_possible_links(gathered: DataFrame, percent: int) -> DataFrame:
    """The members (_head, _set, _id) of each gathering that may be linked with another member."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rest, large = ["_head", "_set", "_id"], None, None
        for batch in batches:
            if large is not None:
                yield batch.loc[batch["_head"] == large, columns]
                batch = batch[batch["_head"] != large]
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = batch["_head"] == batch["_head"].iloc[-1] if len(batch) else batch["_head"] == 0
            yield from kept(batch[~last])
            rest = batch[last]  # its other members may be in the next batch
            if len(rest) > BLOCK_SETS:  # a large gathering is joined whole
                large = rest["_head"].iloc[0]
                yield rest[columns]
                rest = None
        if rest is not None:
            yield from kept(rest)

    def kept(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(batch):
            heads = batch["_head"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
            counts, sizes = batch["_counts"].tolist(), batch["n_shingles"].to_numpy()
            chosen = [may_link(counts[a:b], sizes[a:b], percent) for a, b in zip(starts, np.append(starts[1:], len(batch)))]
            yield batch.loc[np.concatenate(chosen), ["_head", "_set", "_id"]]

    kind = gathered.schema["_id"].dataType.simpleString()
    return (gathered.repartition("_head").sortWithinPartitions("_head")
            .mapInPandas(choose, f"_head long, _set long, _id {kind}"))


def _join_gatherings(rows: DataFrame, gathered: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different sets of each gathering, as (_set, _root) with one root for each linked group."""

    wanted = gathered.groupBy("_id").agg(F.first("_set").alias("_any")).select("_id")
    texts = rows.join(broadcast_if_small(wanted), "_id", "left_semi")

    # Large gatherings are cut into blocks, and each pair of blocks is joined on its own.
    blocks = F.ceil(F.count("*").over(Window.partitionBy("_head")) / BLOCK_SETS).cast("int")
    tasks = (gathered.withColumn("_blocks", blocks)
             .withColumn("_block", F.pmod(F.xxhash64("_set"), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("_head", "_set", "_id", F.least("_block", "_other").alias("_a"), F.greatest("_block", "_other").alias("_b")))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            sets = (s for texts in chunks(batch["_text"]) for s in shingle_sets(split_words(texts), len(texts), words))
            for head, a, b, number, elements in zip(batch["_head"], batch["_a"], batch["_b"], batch["_set"], sets):
                if set_id(elements) == number:  # an id that repeats may bring other texts
                    yield head, a, b, number, elements

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for _, group in groupby(members(batches), key=lambda row: row[:3]):
            held = {row[3]: row[4] for row in group}
            ids = sorted(held)
            if len(ids) < 2:
                continue
            numbers = linked_groups([held[i] for i in ids], percent)
            root: dict[int, int] = {}
            found += [(i, root[n]) for i, n in zip(ids, numbers.tolist()) if root.setdefault(n, i) != i]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["_set", "_root"])
                found = []
        yield pd.DataFrame(found, columns=["_set", "_root"], dtype="int64")

    # Texts are shuffled rather than their sets, which are larger.
    return (tasks.join(texts, "_id").drop("_id").repartition("_head", "_a", "_b").sortWithinPartitions("_head", "_a", "_b")
            .mapInPandas(join, "_set long, _root long"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences, over all documents."""
    return jaccard_groups(read_table(spark, source_dir, "documents"), words=3, percent=90)
