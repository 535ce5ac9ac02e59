"""Merged customer accounts: which contact a sale counts for today.

A merge closes one contact in favour of another, which may be merged later itself,
so merges form chains, and corrections can even close them to rings.
Chains of any length are followed by doubling: after k rounds every pointer has
taken 2**k steps, so the number of joins grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialise


def merges_in_force(merges: DataFrame, contacts: DataFrame, as_of: datetime) -> DataFrame:
    """The latest merge of each contact made by ``as_of`` between two known contacts: ``node``, ``next`` and ``merge``.

    ``merge`` orders merges by time and id and names the contact that survived.
    """
    known = contacts.select("id").distinct()
    made = (merges.where(F.col("merged_at") <= F.lit(as_of))
            .join(known.withColumnRenamed("id", "old_contact_id"), "old_contact_id", "left_semi")
            .join(known.withColumnRenamed("id", "surviving_contact_id"), "surviving_contact_id", "left_semi"))
    merge = F.struct("merged_at", "id", "surviving_contact_id")
    return (made.groupBy(F.col("old_contact_id").alias("node")).agg(F.max(merge).alias("merge"))
            .select("node", F.col("merge.surviving_contact_id").alias("next"), "merge"))


def surviving_contacts(merges: DataFrame, contacts: DataFrame, as_of: datetime) -> DataFrame:
    """(``contact``, ``survivor``) for every contact that was merged by ``as_of``.

    The survivor is the first contact on the way that is not merged itself.  A ring of merges, and
    every chain that leads into it, ends at the contact that survived the ring's latest merge.
    """
    steps = materialise(merges_in_force(merges, contacts, as_of))
    length, before, moving = 1, None, steps.count()
    # Chains lose pointers in every round, so a constant number is left only when all of them run round rings.
    # They go on until they have taken as many steps as the largest ring can have members.
    while moving and (moving != before or length < moving):
        ahead = steps.select(F.col("node").alias("next"), F.col("next").alias("_next"), F.col("merge").alias("_merge"))
        steps = materialise(steps.join(ahead, "next", "left").select(
            "node", F.coalesce("_next", "next").alias("next"), F.greatest("merge", "_merge").alias("merge"),
            F.col("_next").isNotNull().alias("moved")))
        length, before, moving = 2 * length, moving, steps.where("moved").count()
    # A pointer that still meets a merged contact stands on a ring, and that contact has seen all of the ring's merges.
    on_ring = steps.select(F.col("node").alias("next"), F.col("merge.surviving_contact_id").alias("_end"))
    return steps.join(on_ring, "next", "left").select(
        F.col("node").alias("contact"), F.coalesce("_end", "next").alias("survivor"))


def merge_contacts(contacts: DataFrame, survivors: DataFrame) -> DataFrame:
    """The contacts, each with the customer number of its survivor."""
    numbers = contacts.select(F.col("id").alias("_survivor"), F.col("customerID").alias("_number"))
    return (contacts.join(survivors, F.col("id") == F.col("contact"), "left")
            .withColumn("_survivor", F.coalesce("survivor", "id"))
            .join(numbers, "_survivor", "left").withColumn("customerID", F.col("_number"))
            .select(*contacts.columns))
