"""The rule-mining pipeline composed from the operators.

``mine`` runs the whole job lazily: sale lines -> purchases -> basket items
-> product statistics and seeds -> itemsets -> scored candidate rules ->
kept rules.  Each stage is exposed so reports can reuse it.  Pairs (the
default, ``max_len=2``) take a dedicated path that counts every pair of a
basket once; longer itemsets use the general level-by-level extension.
Kept pair rules need no count of all pairs (see ``cobuy.operators.confident``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.fractions import fraction_digits
from cobuy.functions.sets import premise_text
from cobuy.functions.text import utc_text
from cobuy.operators import baskets as B
from cobuy.operators import itemsets as I
from cobuy.operators import prepare as P
from cobuy.operators import rules as R
from cobuy.operators.confident import confident_rule_counts, large_baskets
from cobuy.operators.ranking import number_rows, top_n
from cobuy.params import RuleParams
from cobuy.session import materialise
from cobuy.sources.tables import Sources

PUBLISHED_COLUMNS = ("id", "if_bought", "then_also", "created_at", "updated_at")


@dataclass(frozen=True)
class Mined:
    """Lazy stages of one mining run; each is planned when it is first used."""

    purchases: DataFrame
    items: DataFrame
    stats: DataFrame
    params: RuleParams
    key: str = "CustomerID"
    item: str = "ProductID"
    keep_pairs: bool = False

    @cached_property
    def pairs(self) -> DataFrame | None:
        """The mined pairs; None when longer itemsets are mined."""
        if self.params.max_len > 2:
            return None
        pairs = I.pair_itemsets(self.items, self.stats, self.params.min_support, self.key, self.item, self.params.pairs_per_task)
        return materialise(pairs) if self.keep_pairs else pairs

    @cached_property
    def _counted(self) -> tuple[DataFrame, DataFrame]:
        params, where = self.params, (self.items, self.stats, self.key, self.item)
        if self.pairs is not None:
            return I.pairs_as_itemsets(self.pairs), R.rule_counts_from_pairs(self.pairs)
        if params.max_len == 3 and params.min_support <= 1:
            itemsets, pair_buyers, triples = I.dense_itemsets_to_3(*where, params.pairs_per_task)
            two = R.rule_counts(itemsets.where(F.col("k") == 2), *where)
            return itemsets, two.unionByName(R.dense_triple_rule_counts(triples, pair_buyers))
        itemsets = I.frequent_itemsets(self.items, self.stats, params.min_support, params.max_len, self.key, self.item,
                                       params.pairs_per_task)
        return itemsets, R.rule_counts(itemsets, *where)

    @property
    def itemsets(self) -> DataFrame:
        return self._counted[0]

    @cached_property
    def scored(self) -> DataFrame:
        """Every candidate rule with its counts and confidences."""
        return R.with_confidence(self._counted[1])

    @cached_property
    def kept(self) -> DataFrame:
        """The rules above the minimum confidence."""
        params, scored = self.params, None
        if params.max_len == 2 and not self.keep_pairs:
            large = large_baskets(self.items, params.large_basket, self.key)
            if not large.isEmpty():
                scored = R.with_confidence(confident_rule_counts(
                    self.items, self.stats, large, params.min_confidence, params.min_support, self.key, self.item, params.pairs_per_task))
        return R.kept_rules(self.scored if scored is None else scored, params.min_confidence)


def mine_purchases(purchases: DataFrame, params: RuleParams = RuleParams(), key: str = "CustomerID",
                   item: str = "ProductID", holdout: bool = True, keep_pairs: bool = False) -> Mined:
    """Mine rules from a purchases table keyed by basket ``key`` and product ``item``.

    ``keep_pairs`` writes the mined pairs once, for callers that use more than one stage.
    """
    items = materialise(B.basket_items(purchases, key, item, params.holdout_excluded if holdout else None))
    stats = I.product_codes(I.flag_seeds(B.product_stats(items, item), params.min_support, params.seed_top_n, item), item)
    return Mined(purchases, items, stats, params, key, item, keep_pairs)


def mine(src: Sources, params: RuleParams = RuleParams(), product_column: str = "item_id",
         keep_pairs: bool = False) -> Mined:
    """The weekly job's mining over the five source tables.

    Basket items are counted straight from the purchase lines (each line
    weighs 1, as it does in purchases), which saves the four-key purchases
    aggregate; ``Mined.purchases`` is still the purchases table.
    """
    lines = P.purchase_lines(src, params, product_column).select(
        "CustomerID", "ProductID", F.lit(1).cast("bigint").alias("Quantity"))
    mined = mine_purchases(lines, params, keep_pairs=keep_pairs)
    return replace(mined, purchases=P.purchases(src, params, product_column))


def _ordered_texts(kept: DataFrame) -> tuple[DataFrame, tuple[Column, ...]]:
    """Kept rules with their published text, and the columns that order them."""
    high, low = fraction_digits(F.col("correct"), F.col("correct") + F.col("incorrect"))
    texts = kept.select(
        premise_text(F.col("premise")).alias("if_bought"),
        F.col("conclusion").cast("string").alias("then_also"),
        "premise", "conclusion", "correct", "incorrect", "confidence", "holdout_confidence",
        high.alias("_high"), low.alias("_low"))
    return texts, (F.desc("_high"), F.desc("_low"), F.asc("if_bought"), F.asc("then_also"))


def ranked_rules(kept: DataFrame) -> DataFrame:
    """Kept rules with their published text and gap-free ``id`` in confidence order.

    Confidences are ordered as exact fractions, ties by the two texts.
    Columns: id, if_bought, then_also, premise, conclusion, confidence and
    holdout_confidence.
    """
    return number_rows(*_ordered_texts(kept)).drop("_high", "_low")


def best_rules(kept: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of ``ranked_rules``, without ranking the others."""
    texts, order = _ordered_texts(kept)
    return top_n(texts, n, order, "id").drop("_high", "_low")


def published_rules(kept: DataFrame, run_ts: datetime) -> DataFrame:
    """The five-column rules table of one run: id, if_bought, then_also, created_at, updated_at."""
    stamp = F.lit(utc_text(run_ts))
    return ranked_rules(kept).select("id", "if_bought", "then_also",
                                     stamp.alias("created_at"), stamp.alias("updated_at"))
