"""Shared steps for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column | str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def as_matrix(vectors) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])
