"""Set expressions on canonical item arrays (sorted, without repeats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_set(items: Column) -> Column:
    """Distinct items in ascending (code-point) order: the canonical form of a set."""
    return F.array_sort(F.array_distinct(items))


def add_item(itemset: Column, item: Column) -> Column:
    """The canonical set ``itemset`` plus ``item``."""
    return F.array_sort(F.array_union(itemset, F.array(item)))


def without_item(itemset: Column, item: Column) -> Column:
    """The canonical set ``itemset`` minus ``item`` (order is kept)."""
    return F.array_except(itemset, F.array(item))


def is_subset(small: Column, big: Column) -> Column:
    """True when every element of ``small`` is in ``big``."""
    return F.size(F.array_except(small, big)) == 0


def premise_text(premise: Column) -> Column:
    """Premise codes as published: ascending, joined by ', '."""
    return F.array_join(F.array_sort(premise.cast("array<string>")), ", ")
