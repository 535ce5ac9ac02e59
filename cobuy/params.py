"""Parameters of the rule-mining job, with the defaults of the weekly refresh."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class RuleParams:
    """Every choice the weekly job makes, exposed as a parameter.

    * ``lookup_key``: code list that holds the product categories.
    * ``excluded_categories``: lines in these categories (exact match) are not purchases.
    * ``min_support``: seeds need popularity strictly above it; longer itemsets
      need an extension weight at or above it.
    * ``max_len``: largest itemset size mined (2 = pairs only).
    * ``min_confidence``: rules are kept when confidence is strictly above it,
      compared as exact fractions (decimal text is exact, e.g. ``"0.4"``).
    * ``holdout_excluded``: inclusive range of customer numbers left out of the
      holdout baskets (compared as integers).
    * ``seed_top_n``: when set, only the n most popular products can seed.
    * ``pairs_per_task``: target number of pairs one task emits for one
      basket; larger baskets are split over several tasks.  None adapts it
      to the run (total pairs over twice the cores, at least 100,000).
    * ``large_basket``: baskets of at least this many products are compared
      product by product, not pair by pair, where only kept rules are needed.
    """

    lookup_key: str = "category_code"
    excluded_categories: tuple[str, ...] = ("DELIVERY",)
    min_support: int = 1
    max_len: int = 2
    min_confidence: Decimal = field(default=Decimal("0.4"))
    holdout_excluded: tuple[int, int] = (0, 199)
    seed_top_n: int | None = None
    pairs_per_task: int | None = None
    large_basket: int = 1_000

    def __post_init__(self):
        object.__setattr__(self, "min_confidence", Decimal(str(self.min_confidence)))
        object.__setattr__(self, "excluded_categories", tuple(self.excluded_categories))
        if self.max_len < 2:
            raise ValueError("max_len must be at least 2")
        if self.pairs_per_task is not None and self.pairs_per_task < 1:
            raise ValueError("pairs_per_task must be positive")
