"""Merged accounts, returns, follow-up purchases and product groups, on rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cobuy.operators.accounts import merge_contacts, surviving_contacts
from cobuy.operators.components import linked_groups
from cobuy.operators.returns import without_returns
from cobuy.operators.sequences import later_purchases

DAY = datetime(2025, 3, 1, tzinfo=timezone.utc)
MERGES = "id long, old_contact_id long, surviving_contact_id long, merged_at timestamp"


def survivors(spark, merges: list[tuple], contacts: int = 40, day: int = 100) -> dict[int, int]:
    rows = [(n, old, new, DAY + timedelta(days=at)) for n, (old, new, at) in enumerate(merges)]
    known = spark.range(1, contacts + 1)
    found = surviving_contacts(spark.createDataFrame(rows, MERGES), known, DAY + timedelta(days=day))
    return {r.contact: r.survivor for r in found.collect()}


def test_chains_of_merges_end_at_the_last_contact(spark):
    assert survivors(spark, [(n, n + 1, 50 - n) for n in range(1, 30)]) == {n: 30 for n in range(1, 30)}


def test_only_the_latest_merge_in_time_between_known_contacts_counts(spark):
    merges = [(1, 2, 1), (1, 3, 5), (1, 4, 5),  # a correction; of two at one time, the later id
              (5, 6, 101), (7, 99, 1), (99, 7, 1)]  # after the date; missing contacts
    assert survivors(spark, merges) == {1: 4}


def test_rings_end_at_the_survivor_of_their_latest_merge(spark):
    ring = [(1, 2, 1), (2, 3, 9), (3, 1, 4)]
    tail = [(n, n + 1, 99) for n in range(10, 20)] + [(20, 2, 99)]
    turned_round, itself = [(31, 32, 1), (32, 31, 2)], [(35, 35, 1)]
    expected = {n: 3 for n in (1, 2, 3, *range(10, 21))} | {31: 31, 32: 31, 35: 35}
    assert survivors(spark, ring + tail + turned_round + itself) == expected


def test_no_merges_leave_contacts_as_they_are(spark):
    contacts = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id long, customerID long")
    assert survivors(spark, []) == {}
    moved = spark.createDataFrame([(1, 3), (3, 2)], "contact long, survivor long")
    assert {(r.id, r.customerID) for r in merge_contacts(contacts, moved).collect()} == {(1, 30), (2, None), (3, None)}


def test_returns_cancel_the_lines_they_reverse(spark):
    lines = spark.createDataFrame([(1, 2.0), (2, -1.0), (3, None), (4, 1.0), (5, 1.0), (6, -1.0), (7, 0.0), (1, 2.0)],
                                  "id long, quantity double")
    links = spark.createDataFrame([(1, 2, 1), (2, 2, 1), (3, 4, 5), (4, 99, 4), (5, 6, None), (6, 2, 98)],
                                  "id long, return_line_id long, sale_line_id long")
    assert sorted(r.id for r in without_returns(lines, links).collect()) == [3, 4, 5, 7]
    assert without_returns(lines, links.limit(0)).where("id = 1").count() == 2


def test_later_purchases_need_a_later_sale(spark):
    at = lambda day: DAY + timedelta(days=day)
    lines = spark.createDataFrame(
        [(1, "A", at(1)), (1, "B", at(2)), (2, "A", at(1)), (2, "B", at(1)),  # at the same instant, nothing follows
         (3, "B", at(1)), (3, "A", at(2)), (3, "B", at(3)),  # each follows the other
         (4, "C", at(1)), (4, "D", at(2)),  # both on one line only
         (5, "A", at(1)), (6, "A", at(1))], "CustomerID long, ProductID string, sale_date timestamp")
    found = {tuple(r) for r in later_purchases(lines).collect()}
    assert found == set()  # B follows A for 2 of 5 buyers, exactly 0.4; A follows B for 1 of 3
    found = {tuple(r) for r in later_purchases(lines.where("CustomerID < 6")).collect()}
    assert found == {("A", "B", 4, 2, 0.5)}


def test_groups_follow_chains_of_links(spark):
    chain = [(f"p{n:03}", f"p{n + 1:03}") for n in range(60)]
    links = spark.createDataFrame(chain[::-1] + [("x", "y"), ("y", "x"), ("z", "y"), ("Q", "q ")], "a string, b string")
    groups = {r.item: r.group_id for r in linked_groups(links).collect()}
    assert groups == {f"p{n:03}": "p000" for n in range(61)} | {"x": "x", "y": "x", "z": "x", "Q": "Q", "q ": "Q"}
    assert linked_groups(links.limit(0)).count() == 0
