"""Vector operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from cobuy.llm import near_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def odd_vectors() -> list[tuple]:
    """Clusters, equal vectors, ties, and vectors without direction or of another length."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.07 * rng.normal(size=8)).tolist(), i % 2, "own") for i in range(300)]
    rows += [(300 + i, rows[0][1], 0, None) for i in range(20)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(400 + i, v, 1, None) for i, v in enumerate(odd)] + [(500, rows[1][1], None, None)]


def usable(rows) -> list[tuple]:
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(odd_vectors(), SCHEMA).repartition(3)


@pytest.mark.parametrize("cell,block", [(20_000, 2048), (20, 16)])
def test_near_vectors_equal_comparing_all_pairs(spark, vectors, monkeypatch, cell, block):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rows = [(i, np.float32(v).astype(float), l) for i, v, l, _ in usable(odd_vectors()) if l is not None and any(v)]
    links, group = {r[0]: 0 for r in odd_vectors()}, {r[0]: r[0] for r in odd_vectors()}
    for i, a, k in rows:
        for j, b, l in rows:
            if i < j and k == l and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    found = near_vectors.near_vector_groups(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], group[i], group[i] == i) for i in links}
    assert sum(links.values()) > 1000
    assert near_vectors.near_vector_groups(vectors.limit(0)).count() == 0


def test_cells_hold_every_neighbour_and_few_pairs():
    """Clustered vectors: no pair within reach is missed, and most pairs are never compared."""
    rng = np.random.default_rng(3)
    unit = np.repeat(rng.normal(size=(40, 16)), 25, axis=0) + 0.1 * rng.normal(size=(1000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    row, cell, own = near_vectors.copies_to_cells(unit, unit[::25], 0.2)
    holds = np.zeros((1000, 40), bool)
    holds[row, cell] = True
    home = np.zeros(1000, int)
    home[row[own]] = cell[own]
    assert own.sum() == 1000
    compared = holds[:, home].T  # member, vector held by the member's cell
    near = unit @ unit.T >= 0.98
    assert near.sum() > 2000 and compared[near].all()
    assert compared.mean() < 0.2


@pytest.mark.parametrize("leaf,block", [(256, 16_384), (8, 20)])
def test_top_k_equals_scoring_everything(vectors, monkeypatch, leaf, block):
    monkeypatch.setattr(top_k, "LEAF_ROWS", leaf)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    rows = [(i, np.floor(1024 * np.float32(v).astype(float)).astype(int)) for i, v, _, _ in usable(odd_vectors())]
    expected = set()
    for i, a in rows:
        if i % 10 == 0 or i > 400:
            best = sorted((-int(a @ b), j) for j, b in rows if i != j and len(a) == len(b))[:7]
            expected |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(best)}
    found = top_k.top_inner_products(vectors, vectors.where("vec_id % 10 = 0 or vec_id > 400"), k=7)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
