"""Token codec, Merkle manifest and vector codes against plain versions, on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.llm import bpe, merkle, vector_codes
from cobuy.llm.tokens import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, leaf int"


def random_text(rng: random.Random, length: int) -> str:
    """Letters of several scripts, marks, white space of all kinds and punctuation."""
    return "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x2FFF), rng.randrange(0xE000, 0x1FFFF),
                                   32, 10, 0x301, 0x3A3, 0x85, 0x1C, 9])) for _ in range(length))


def texts() -> list[str | None]:
    rng = random.Random(11)
    return [None, "", " ", "\n\n", "one", "It's THE end.\n", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "ab" * 1500,
            " ".join(["word"] * 5000), *(random_text(rng, rng.randrange(1, 60)) for _ in range(1500))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_tokenizer_library(spark, name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    library = Tokenizer.from_file(path)
    rows = list(enumerate(texts())) + [(1, ""), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    found = sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in bpe.encode_texts(docs, path).collect())
    encoded = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert found == sorted((str(i), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))
                           for i, ids in encoded)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_merges_take_the_lowest_rank_and_then_the_leftmost():
    ranks, merged = {(1, 1): 0, (2, 1): 1, (1, 3): 2}, [2, 3, 4]
    assert bpe.merge_all([1, 1, 1, 1, 1], ranks, merged) == [2, 3]
    assert bpe.merge_all([1, 3, 1], ranks, merged) == [4, 1]


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 10_007
            rows.append((i, [None, "", f"text {i}\nnext line", "no break", "\n"][i % 5], [None, "en"][i % 2], source,
                         i if i % 3 else None, "own", 1))
    return rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and the siblings left and right on each node's way to it."""
    paths, owners, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for n in run:
                step = "".join(level[m] for m in run if m < n), "".join(level[m] for m in run if m > n)
                for leaf in owners[n]:
                    paths[leaf].append(step)
        level, owners = ["".join(level[n] for n in run) for run in runs], [[i for n in run for i in owners[n]] for run in runs]
        level = [sha(text) for text in level]
    return level[0], paths


@pytest.mark.parametrize("levels,sizes", [
    (6, {None: 1, "a": 3, "é": 730, "b": 4, "B": 28}), (2, {"a": 100, None: 83, "b": 9, "c": 1}), (1, {"a": 10}), (2, {"a": 1})])
def test_manifest_equals_hashing_level_by_level(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(value, (r[0], r[3], r[2], r[4], text))))
    trees = {s: sorted(r for r in rows if r[3] == s) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    climbed = {s: climb([leaf(r, r[1]) for r in group]) for s, group in trees.items()}
    root, above = climb([top for top, _ in climbed.values()])
    expected = {}
    for (source, group), more in zip(trees.items(), above):
        for row, path in zip(group, climbed[source][1]):
            expected[row[0]] = (leaf(row, row[1]), climbed[source][0], root, path + more, leaf(row, row[1] and row[1].replace("\n", "")))
    received = F.replace("text", F.lit("\n"), F.lit(""))
    found = merkle.manifest(docs, received).withColumn("folded", merkle.fold_proof(F.col("received_leaf"), F.col("steps"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps], r.received_leaf) == expected[r.doc_id]
        assert (r.folded == r.root) == (r.leaf == r.received_leaf)


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None, None, None, None), (1, "a", None, "s", 1, None, None),
                                  (1, "a", None, "s", 1, None, None), (1, "b" * 300_000, None, "s", 1, None, None)], DOCS)
    found = merkle.manifest(docs).collect()
    assert len(found) == 4 and len({r.root for r in found}) == 1
    assert merkle.manifest(docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, code string, entry int"


def lloyd(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes, errors and codebooks by plain loops over integers."""
    vectors = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int).reshape(parts, -1) for i, v, *_ in sorted(rows)}
    books = [[v[p].tolist() for v in list(vectors.values())[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((int(a) - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for v in vectors.values():
                members.setdefault(near(v[p], books[p])[1], []).append(v[p])
            for n, group in members.items():
                books[p][n] = [sum(map(int, c)) // len(group) for c in zip(*group)]
    codes = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: (bytes(n for _, n in c), sum(d for d, _ in c)) for i, c in codes.items()}, books


def test_vector_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "GROUP_PARTS", 7)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * 0.3).tolist(), i % 3 or None, "own", 0) for i in range(5, 300)]
    rows += [(400 + i, rows[0][1], 1, None, None) for i in range(150)]  # a very common vector
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 4, [1.0] * 7]
    docs = spark.createDataFrame(rows + [(i, v, 1, None, None) for i, v in enumerate(odd, 600)], VECTORS).repartition(4)
    coded, books = vector_codes.compress_vectors(docs, entries=16)
    expected, plain = lloyd(rows, 4, 16, 4)
    assert books.tolist() == plain
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    few, books = vector_codes.compress_vectors(docs.where("vec_id < 8"))
    assert books.shape == (4, 3, 2) and [r.error for r in few.collect()] == [0, 0, 0]
    assert vector_codes.compress_vectors(docs.limit(0))[0].count() == 0
