"""The mining job's answer by listing every combination of products.

A set of k products is reached from each of its (k-1)-subsets that the level below
kept, once for every basket that holds the set.  Its weight is therefore its buyers
times the number of those subsets.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations


def mine_model(baskets: dict, popularity: dict, min_support: int = 1, max_len: int = 2,
               min_confidence: Fraction = Fraction(2, 5), top_n: int | None = None):
    """Returns (itemsets: {frozenset: (weight, buyers)}, kept: {(premise tuple, conclusion): Fraction})."""
    products = sorted(set().union(*baskets.values()))
    buyers = {frozenset(c): sum(set(c) <= basket for basket in baskets.values())
              for k in range(1, max_len + 1) for c in combinations(products, k)}
    best = sorted(popularity, key=lambda p: (-popularity[p], p))[:top_n]
    below = {frozenset([p]) for p in best if popularity[p] > min_support}
    itemsets = {}
    for k in range(2, max_len + 1):
        weight = {s: n * sum(s - {x} in below for x in s) for s, n in buyers.items() if len(s) == k}
        below = {s for s, w in weight.items() if w >= max(min_support, 1)}
        itemsets |= {s: (weight[s], buyers[s]) for s in below}
    confidence = {(tuple(sorted(s - {x})), x): Fraction(buyers[s], buyers[s - {x}]) for s in itemsets for x in s}
    return itemsets, {rule: c for rule, c in confidence.items() if c > min_confidence}
