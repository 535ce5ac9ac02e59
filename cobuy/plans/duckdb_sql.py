"""Brute-force SQL statements of the batch queries, for checking them on DuckDB.

Each constant is one standalone statement over the source tables registered
as views under their own names.  The statements follow the definitions
literally (for example, the extension weight is counted one seed and one
other product at a time), so they are an independent check of the
DataFrame plans, not a copy of them.  Fixed run times are those the query
functions use by default.
"""

def _lines(where: str = "") -> str:
    return """
lines AS (SELECT DISTINCT * FROM sale_details """ + where + """),
joined AS (
  SELECT s.sale_number AS OrderID, c.customerID AS CustomerID, d.quantity AS QtyOrdered,
         d.item_id AS ProductID, l.lookup_value AS CategoryID, i.description_1 AS ProductDesc,
         d.inventory_id AS StockID
  FROM lines d
  JOIN sales_master s ON s.id = d.sales_master_id
  JOIN contacts_master c ON c.id = s.customer_id
  JOIN inventory_master i ON i.id = d.inventory_id
  LEFT JOIN lookup_master l ON l.id = i.category_code_id AND l.lookup_key = 'category_code'),
kept_lines AS (SELECT * FROM joined WHERE CategoryID IS DISTINCT FROM 'DELIVERY')"""


def _purchases(where: str = "") -> str:
    return _lines(where) + """,
purchases AS (
  SELECT CustomerID, ProductID, CategoryID, OrderID, CAST(count(*) AS BIGINT) AS Quantity
  FROM kept_lines
  WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL AND CategoryID IS NOT NULL AND OrderID IS NOT NULL
  GROUP BY CustomerID, ProductID, CategoryID, OrderID)"""


_LINES = _lines()
_PURCHASES = _purchases()


def _mining(min_support: int = 1, top_n: int | None = None, where: str = "") -> str:
    top = f"ORDER BY Quantity DESC, ProductID LIMIT {top_n}" if top_n else ""
    return _purchases(where) + f""",
bought AS (SELECT DISTINCT CustomerID, ProductID,
                  CASE WHEN CustomerID BETWEEN 0 AND 199 THEN 0 ELSE 1 END AS held FROM purchases),
popularity AS (SELECT ProductID, CAST(sum(Quantity) AS BIGINT) AS Quantity FROM purchases GROUP BY ProductID),
seeds AS (SELECT * FROM (SELECT * FROM popularity {top}) WHERE Quantity > {min_support}),
extension AS (
  SELECT x.CustomerID, least(x.ProductID, y.ProductID) AS a, greatest(x.ProductID, y.ProductID) AS b, x.held
  FROM bought x JOIN seeds s ON s.ProductID = x.ProductID
  JOIN bought y ON y.CustomerID = x.CustomerID AND y.ProductID <> x.ProductID),
pairs AS (
  SELECT a, b, CAST(count(*) AS BIGINT) AS weight, CAST(count(DISTINCT CustomerID) AS BIGINT) AS buyers,
         CAST(count(DISTINCT CASE WHEN held = 1 THEN CustomerID END) AS BIGINT) AS h_both
  FROM extension GROUP BY a, b HAVING count(*) >= {min_support}),
buyers AS (SELECT ProductID, count(*) AS n, sum(held) AS h FROM bought GROUP BY ProductID),
candidates AS (
  SELECT a AS p, b AS c, buyers AS n_both, h_both FROM pairs
  UNION ALL SELECT b, a, buyers, h_both FROM pairs),
scored AS (
  SELECT [p] AS premise, p AS if_bought, c AS conclusion, c AS then_also,
         CAST(n_both AS BIGINT) AS correct, CAST(n - n_both AS BIGINT) AS incorrect,
         CAST(n_both AS DOUBLE) / n AS confidence,
         CAST(h_both AS BIGINT) AS holdout_correct, CAST(h - h_both AS BIGINT) AS holdout_incorrect,
         CASE WHEN h > 0 THEN CAST(h_both AS DOUBLE) / h END AS holdout_confidence
  FROM candidates JOIN buyers ON ProductID = p),
kept AS (SELECT * FROM scored WHERE correct * 5 > (correct + incorrect) * 2),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY confidence DESC, if_bought, then_also) AS BIGINT) AS id, *
  FROM kept)"""


_RUN = "'2026-01-05 00:00:00'"

SALES_LINES = "WITH" + _LINES + """
SELECT OrderID, CustomerID, QtyOrdered, ProductID, CategoryID, ProductDesc FROM joined"""

NON_DELIVERY_LINES = "WITH" + _LINES + """
SELECT OrderID, CustomerID, QtyOrdered, ProductID, CategoryID, ProductDesc FROM kept_lines"""

ITEM_CATEGORIES = """
SELECT i.id, i.item_code, i.description_1, l.lookup_value AS category
FROM inventory_master i
LEFT JOIN lookup_master l ON l.id = i.category_code_id AND l.lookup_key = 'category_code'"""

PURCHASES = "WITH" + _PURCHASES + "\nSELECT * FROM purchases"

HOLDOUT_PURCHASES = "WITH" + _PURCHASES + "\nSELECT * FROM purchases WHERE NOT CustomerID BETWEEN 0 AND 199"

CUSTOMER_BASKETS = "WITH" + _PURCHASES + """
SELECT CustomerID, list_sort(list(DISTINCT ProductID)) AS items,
       CAST(count(DISTINCT ProductID) AS INTEGER) AS n_items
FROM purchases GROUP BY CustomerID"""

PRODUCT_POPULARITY = "WITH" + _PURCHASES + """
SELECT ProductID, CAST(sum(Quantity) AS BIGINT) AS Quantity FROM purchases GROUP BY ProductID"""

PRODUCT_LABELS = "WITH" + _LINES + """
SELECT ProductID, min(ProductDesc) AS description,
       CASE WHEN min(ProductDesc) IS NULL THEN ProductID ELSE ProductID || ':' || min(ProductDesc) END AS label
FROM kept_lines WHERE ProductID IS NOT NULL GROUP BY ProductID"""

ITEM_DESCRIPTION_CONFLICTS = "WITH" + _LINES + """
SELECT ProductID, CAST(count(DISTINCT ProductDesc) AS BIGINT) AS n_descriptions,
       list_sort(list(DISTINCT ProductDesc)) AS descriptions
FROM joined WHERE ProductID IS NOT NULL AND ProductDesc IS NOT NULL
GROUP BY ProductID HAVING count(DISTINCT ProductDesc) >= 2"""

ORPHAN_SALE_LINES = """
WITH lines AS (SELECT DISTINCT id, sales_master_id, inventory_id, item_id FROM sale_details)
SELECT l.id, l.sales_master_id, l.inventory_id, l.item_id,
       CASE WHEN s.id IS NULL THEN 'no_sale'
            WHEN c.id IS NULL THEN 'no_customer'
            ELSE 'no_stock' END AS reason
FROM lines l
LEFT JOIN sales_master s ON s.id = l.sales_master_id
LEFT JOIN contacts_master c ON c.id = s.customer_id
LEFT JOIN (SELECT DISTINCT id FROM inventory_master) i ON i.id = l.inventory_id
WHERE s.id IS NULL OR c.id IS NULL OR i.id IS NULL"""

DATA_QUALITY_REPORT = "WITH" + _LINES + """,
orphans AS (""" + ORPHAN_SALE_LINES.replace("WITH lines AS", "SELECT * FROM (WITH lines AS") + """))
SELECT 'repeated_line_rows' AS "check", CAST((SELECT count(*) FROM sale_details) - (SELECT count(DISTINCT id) FROM sale_details) AS BIGINT) AS n
UNION ALL SELECT 'lines_no_sale', (SELECT count(*) FROM orphans WHERE reason = 'no_sale')
UNION ALL SELECT 'lines_no_customer', (SELECT count(*) FROM orphans WHERE reason = 'no_customer')
UNION ALL SELECT 'lines_no_stock', (SELECT count(*) FROM orphans WHERE reason = 'no_stock')
UNION ALL SELECT 'lines_null_product', (SELECT count(*) FROM joined WHERE ProductID IS NULL)
UNION ALL SELECT 'lines_delivery', (SELECT count(*) FROM joined WHERE CategoryID = 'DELIVERY')
UNION ALL SELECT 'lines_null_category', (SELECT count(*) FROM joined WHERE CategoryID IS NULL)
UNION ALL SELECT 'sales_null_customer', (SELECT count(*) FROM sales_master WHERE customer_id IS NULL)
UNION ALL SELECT 'contacts_null_number', (SELECT count(*) FROM contacts_master WHERE customerID IS NULL)
UNION ALL SELECT 'stock_wrong_key', (
  SELECT count(*) FROM inventory_master i
  WHERE EXISTS (SELECT 1 FROM lookup_master l WHERE l.id = i.category_code_id)
    AND NOT EXISTS (SELECT 1 FROM lookup_master l WHERE l.id = i.category_code_id AND l.lookup_key = 'category_code'))"""

DUPLICATE_CUSTOMER_ACCOUNTS = """
SELECT customerID, CAST(count(*) AS BIGINT) AS n_contacts, list_sort(list(id)) AS contact_ids
FROM contacts_master WHERE customerID IS NOT NULL GROUP BY customerID HAVING count(*) >= 2"""

BASKET_SIZE_PROFILE = "WITH" + _PURCHASES + """,
sizes AS (SELECT CustomerID, count(DISTINCT ProductID) AS n FROM purchases GROUP BY CustomerID)
SELECT CAST(n AS INTEGER) AS n_items, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(*) * n * (n - 1) / 2 AS BIGINT) AS pair_count
FROM sizes GROUP BY n"""

SEED_PRODUCTS = "WITH" + _mining() + "\nSELECT ProductID, Quantity FROM seeds"

PAIR_ITEMSETS = "WITH" + _mining() + "\nSELECT a, b, weight, buyers FROM pairs"

ITEMSETS_MIN_SUPPORT_5 = "WITH" + _mining(min_support=5) + "\nSELECT a, b, weight, buyers FROM pairs"

ITEMSET_HOLDERS = "WITH" + _mining() + "\nSELECT DISTINCT CustomerID, [a, b] AS itemset FROM extension"

CANDIDATE_RULES = "WITH" + _mining() + "\nSELECT premise, conclusion FROM scored"

RULE_COUNTS = "WITH" + _mining() + "\nSELECT premise, conclusion, correct, incorrect FROM scored"

RULE_CONFIDENCE = "WITH" + _mining() + "\nSELECT premise, conclusion, confidence FROM scored"

KEPT_RULES = "WITH" + _mining() + "\nSELECT premise, conclusion, confidence FROM kept"

HOLDOUT_CONFIDENCE = "WITH" + _mining() + """
SELECT premise, conclusion, holdout_correct, holdout_incorrect, holdout_confidence FROM scored"""

HOLDOUT_KEPT_SCORES = "WITH" + _mining() + "\nSELECT premise, conclusion, confidence, holdout_confidence FROM kept"

NUMBERED_RULES = "WITH" + _mining() + "\nSELECT id, if_bought, then_also, confidence FROM ranked"

RULES_WITH_HOLDOUT_SCORES = "WITH" + _mining() + """
SELECT id, if_bought, then_also, confidence, holdout_confidence FROM ranked"""

FORMATTED_RULES = "WITH" + _mining() + f"""
SELECT if_bought, then_also, {_RUN} AS created_at, {_RUN} AS updated_at FROM kept"""

WEEKLY_RULES_REFRESH = "WITH" + _mining() + f"""
SELECT id, if_bought, then_also, {_RUN} AS created_at, {_RUN} AS updated_at FROM ranked"""

WEEKLY_RULES_APPEND = "WITH" + _mining() + "\nSELECT if_bought, then_also FROM kept"

TOP5_SEEDED_RULES_REFRESH = "WITH" + _mining(top_n=5) + f"""
SELECT id, if_bought, then_also, {_RUN} AS created_at, {_RUN} AS updated_at FROM ranked"""

TOP_SEEDED_RULES = "WITH" + _mining(top_n=5) + "\nSELECT premise, conclusion, confidence FROM kept"

TOP_PRODUCTS = "WITH" + _mining() + """
SELECT CAST(row_number() OVER (ORDER BY Quantity DESC, ProductID) AS INTEGER) AS rank, ProductID, Quantity
FROM popularity ORDER BY Quantity DESC, ProductID LIMIT 5"""

LABELED_RULES = "WITH" + _mining() + """,
labels AS (SELECT ProductID, min(ProductDesc) AS d FROM kept_lines WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT r.id,
       CASE WHEN lp.d IS NULL THEN r.if_bought ELSE r.if_bought || ':' || lp.d END AS if_bought_label,
       CASE WHEN lc.d IS NULL THEN r.then_also ELSE r.then_also || ':' || lc.d END AS then_also_label,
       r.confidence
FROM ranked r LEFT JOIN labels lp ON lp.ProductID = r.if_bought LEFT JOIN labels lc ON lc.ProductID = r.then_also"""

RULE_LIFT_SUPPORT = "WITH" + _mining() + """,
n_baskets AS (SELECT count(DISTINCT CustomerID) AS nb FROM bought)
SELECT premise, conclusion, confidence, CAST(correct AS DOUBLE) / nb AS support,
       confidence / (CAST(b.n AS DOUBLE) / nb) AS lift
FROM kept JOIN buyers b ON b.ProductID = kept.conclusion, n_baskets"""

CUSTOMER_SUGGESTIONS = "WITH" + _mining() + """,
scores AS (
  SELECT x.CustomerID, k.conclusion AS ProductID, max(k.confidence) AS score
  FROM bought x JOIN kept k ON k.if_bought = x.ProductID
  WHERE NOT EXISTS (SELECT 1 FROM bought y WHERE y.CustomerID = x.CustomerID AND y.ProductID = k.conclusion)
  GROUP BY x.CustomerID, k.conclusion),
ranked_scores AS (
  SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, ProductID) AS INTEGER) AS rank,
         ProductID, score FROM scores)
SELECT * FROM ranked_scores WHERE rank <= 5"""

SUGGESTION_COVERAGE = "WITH" + _mining() + """,
covered AS (
  SELECT DISTINCT x.CustomerID FROM bought x JOIN kept k ON k.if_bought = x.ProductID
  WHERE NOT EXISTS (SELECT 1 FROM bought y WHERE y.CustomerID = x.CustomerID AND y.ProductID = k.conclusion)),
counts AS (SELECT (SELECT count(DISTINCT CustomerID) FROM bought) AS n_customers,
                  (SELECT count(*) FROM covered) AS n_covered)
SELECT CAST(n_customers AS BIGINT) AS n_customers, CAST(n_covered AS BIGINT) AS n_covered,
       CASE WHEN n_customers > 0 THEN CAST(n_covered AS DOUBLE) / n_customers END AS share
FROM counts"""

ALSO_BOUGHT_BY_PRODUCT = "WITH" + _mining() + """,
r AS (SELECT if_bought AS ProductID,
             CAST(row_number() OVER (PARTITION BY if_bought ORDER BY confidence DESC, then_also) AS INTEGER) AS rank,
             then_also AS also_bought, confidence FROM kept)
SELECT * FROM r WHERE rank <= 5"""

RUN_SUMMARY = "WITH" + _mining() + """
SELECT CAST((SELECT count(DISTINCT CustomerID) FROM bought) AS BIGINT) AS n_customers,
       CAST((SELECT count(*) FROM purchases) AS BIGINT) AS n_purchases,
       CAST((SELECT count(*) FROM seeds) AS BIGINT) AS n_seeds,
       CAST((SELECT count(*) FROM pairs) AS BIGINT) AS n_itemsets,
       CAST((SELECT count(*) FROM scored) AS BIGINT) AS n_candidates,
       CAST((SELECT count(*) FROM kept) AS BIGINT) AS n_rules"""

CONFIDENCE_THRESHOLD_SWEEP = "WITH" + _mining() + """,
t AS (SELECT CAST(x AS DOUBLE) / 10 AS threshold, x FROM range(1, 10) r(x))
SELECT t.threshold, CAST(count(s.if_bought) AS BIGINT) AS n_rules,
       CAST(count(DISTINCT s.if_bought) AS BIGINT) AS n_premises
FROM t LEFT JOIN scored s ON s.correct * 10 > (s.correct + s.incorrect) * t.x
GROUP BY t.threshold"""

UNSEEDED_PAIR_RULES = "WITH" + _mining() + """,
all_pairs AS (
  SELECT x.ProductID AS a, y.ProductID AS b, count(*) AS n_both
  FROM bought x JOIN bought y ON y.CustomerID = x.CustomerID AND x.ProductID < y.ProductID
  GROUP BY 1, 2 HAVING count(*) >= 2),
both_ways AS (SELECT a AS p, b AS c, n_both FROM all_pairs UNION ALL SELECT b, a, n_both FROM all_pairs)
SELECT p AS if_bought, c AS then_also, CAST(n_both AS BIGINT) AS support_count,
       CAST(n_both AS DOUBLE) / n AS confidence
FROM both_ways JOIN buyers ON ProductID = p WHERE n_both * 5 > n * 2"""

SUPPORT_THRESHOLD_SWEEP = "WITH" + _mining() + """,
levels AS (SELECT * FROM (VALUES (1), (2), (5), (10), (20), (50)) v(s)),
basket_pairs AS (
  SELECT x.CustomerID, x.ProductID AS a, y.ProductID AS b
  FROM bought x JOIN bought y ON y.CustomerID = x.CustomerID AND x.ProductID < y.ProductID),
level_pairs AS (
  SELECT l.s, bp.a, bp.b, count(*) AS n_both,
         count(*) * (CAST(pa.Quantity > l.s AS INTEGER) + CAST(pb.Quantity > l.s AS INTEGER)) AS weight
  FROM levels l CROSS JOIN basket_pairs bp
  JOIN popularity pa ON pa.ProductID = bp.a JOIN popularity pb ON pb.ProductID = bp.b
  WHERE pa.Quantity > l.s OR pb.Quantity > l.s
  GROUP BY l.s, bp.a, bp.b, pa.Quantity, pb.Quantity HAVING weight >= l.s),
level_rules AS (
  SELECT lp.s, count(*) AS n FROM level_pairs lp
  JOIN buyers ba ON ba.ProductID = lp.a JOIN buyers bb ON bb.ProductID = lp.b,
  (VALUES (0), (1)) d(dir)
  WHERE (dir = 0 AND lp.n_both * 5 > ba.n * 2) OR (dir = 1 AND lp.n_both * 5 > bb.n * 2)
  GROUP BY lp.s)
SELECT CAST(l.s AS INTEGER) AS min_support,
       CAST((SELECT count(*) FROM popularity WHERE Quantity > l.s) AS BIGINT) AS n_seeds,
       CAST((SELECT count(*) FROM level_pairs p WHERE p.s = l.s) AS BIGINT) AS n_pairs,
       CAST(coalesce((SELECT n FROM level_rules r WHERE r.s = l.s), 0) AS BIGINT) AS n_rules
FROM levels l"""


def _keyed_rules(basket: str, item: str, product: str = "ProductID") -> str:
    """Kept pair rules when baskets are keyed by ``basket`` and products by ``item``.

    ``product`` is the product key of the purchases (the item code, or the
    stock id for the stock-row form).
    """
    return "WITH" + _LINES + f""",
p AS (
  SELECT {basket} AS k, {item} AS i, count(*) AS q FROM kept_lines
  WHERE CustomerID IS NOT NULL AND {product} IS NOT NULL AND CategoryID IS NOT NULL AND OrderID IS NOT NULL
  GROUP BY CustomerID, {product}, CategoryID, OrderID),
b AS (SELECT DISTINCT k, i FROM p),
pop AS (SELECT i, sum(q) AS q FROM p GROUP BY i),
seeds AS (SELECT i FROM pop WHERE q > 1),
ext AS (SELECT x.k, least(x.i, y.i) AS a, greatest(x.i, y.i) AS bb
        FROM b x JOIN seeds USING (i) JOIN b y ON y.k = x.k AND y.i <> x.i),
pairs AS (SELECT a, bb, count(DISTINCT k) AS n_both FROM ext GROUP BY a, bb),
nb AS (SELECT i, count(*) AS n FROM b GROUP BY i),
both_ways AS (SELECT a AS x, bb AS y, n_both FROM pairs UNION ALL SELECT bb, a, n_both FROM pairs)
SELECT x, y, CAST(n_both AS DOUBLE) / n AS confidence
FROM both_ways JOIN nb ON nb.i = x WHERE n_both * 5 > n * 2"""


CATEGORY_RULES = ("SELECT x AS if_category, y AS then_category, confidence FROM ("
                  + _keyed_rules("CustomerID", "CategoryID") + ")")

ORDER_BASKET_RULES = ("SELECT x AS if_bought, y AS then_also, confidence FROM ("
                      + _keyed_rules("OrderID", "ProductID") + ")")

INVENTORY_KEY_RULES = ("SELECT x AS if_bought, y AS then_also, confidence FROM ("
                       + _keyed_rules("CustomerID", "StockID", "StockID") + ")")

_ITEMSETS_TO_3 = _mining() + """,
holders2 AS (SELECT DISTINCT CustomerID, a, b FROM extension),
extension3 AS (
  SELECT h.CustomerID, list_sort([h.a, h.b, y.ProductID]) AS itemset
  FROM holders2 h JOIN bought y ON y.CustomerID = h.CustomerID AND y.ProductID <> h.a AND y.ProductID <> h.b),
level3 AS (
  SELECT itemset, CAST(count(*) AS BIGINT) AS weight, CAST(count(DISTINCT CustomerID) AS BIGINT) AS buyers
  FROM extension3 GROUP BY itemset)"""

FREQUENT_ITEMSETS_TO_3 = "WITH" + _ITEMSETS_TO_3 + """
SELECT 2 AS k, [a, b] AS itemset, weight, buyers FROM pairs
UNION ALL SELECT 3, itemset, weight, buyers FROM level3"""

TRIPLE_RULES = "WITH" + _ITEMSETS_TO_3 + """,
itemsets AS (SELECT [a, b] AS itemset, buyers FROM pairs UNION ALL SELECT itemset, buyers FROM level3),
members AS (SELECT itemset, buyers, unnest(itemset) AS conclusion FROM itemsets),
rules AS (SELECT list_filter(itemset, lambda e: e <> conclusion) AS premise, conclusion, buyers FROM members),
pair_buyers AS (
  SELECT [x.ProductID, y.ProductID] AS premise, count(*) AS n
  FROM bought x JOIN bought y ON y.CustomerID = x.CustomerID AND x.ProductID < y.ProductID GROUP BY 1),
premise_buyers AS (SELECT [ProductID] AS premise, n FROM buyers UNION ALL SELECT premise, n FROM pair_buyers)
SELECT array_to_string(r.premise, ', ') AS if_bought, r.conclusion AS then_also,
       CAST(len(r.premise) AS INTEGER) AS premise_size, CAST(r.buyers AS DOUBLE) / pb.n AS confidence
FROM rules r JOIN premise_buyers pb ON pb.premise = r.premise
WHERE r.buyers * 5 > pb.n * 2"""

TOP_RULES_REPORT = "WITH" + _mining() + """
SELECT CAST(id AS INTEGER) AS rank,
       'If a person buys ' || if_bought || ', they will also buy ' || then_also AS sentence,
       printf('%.2f%%', confidence * 100) AS confidence_text
FROM ranked WHERE id <= 5"""

RULES_AS_OF_CUTOFF = "WITH" + _mining(where="WHERE created_at <= TIMESTAMPTZ '2025-12-29 00:00:00+00'") + """
SELECT id, if_bought, then_also, '2025-12-29 00:00:00' AS created_at, '2025-12-29 00:00:00' AS updated_at FROM ranked"""

PUBLISHED_RULES_READBACK = """
SELECT id, string_split(if_bought, ', ') AS premise, then_also,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM published_rules"""

PUBLISH_RULES_APPEND = "WITH" + _mining() + """
SELECT if_bought, then_also FROM published_rules
UNION ALL SELECT if_bought, then_also FROM kept"""

PUBLISHED_RULES_UPSERT = "WITH" + _mining() + f""",
first_seen AS (
  SELECT if_bought, then_also, arg_min(created_at, try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS first_at
  FROM published_rules WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY if_bought, then_also)
SELECT r.id, r.if_bought, r.then_also, coalesce(f.first_at, {_RUN}) AS created_at, {_RUN} AS updated_at
FROM ranked r LEFT JOIN first_seen f ON f.if_bought = r.if_bought AND f.then_also = r.then_also"""

RULES_WEEK_OVER_WEEK_DIFF = "WITH" + _mining() + """,
old AS (SELECT if_bought, then_also, min(id) AS old_id FROM published_rules GROUP BY 1, 2)
SELECT coalesce(r.if_bought, o.if_bought) AS if_bought, coalesce(r.then_also, o.then_also) AS then_also,
       CASE WHEN o.old_id IS NULL THEN 'added' WHEN r.id IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       r.id AS new_id, o.old_id
FROM ranked r FULL OUTER JOIN old o ON o.if_bought = r.if_bought AND o.then_also = r.then_also"""

_SCORED_WITH_STATUS = """
SELECT s.if_bought, s.then_also, s.confidence, k.if_bought IS NOT NULL AS is_kept
FROM scored s LEFT JOIN kept k ON k.if_bought = s.if_bought AND k.then_also = s.then_also"""

RULE_DRIFT = "WITH now_rules AS (WITH" + _mining() + _SCORED_WITH_STATUS + "),\nbefore_rules AS (WITH" + _mining(
    where="WHERE created_at <= TIMESTAMPTZ '2025-12-29 00:00:00+00'") + _SCORED_WITH_STATUS + """)
SELECT if_bought, then_also, n.confidence, b.confidence AS previous_confidence, n.confidence - b.confidence AS change,
       CASE WHEN b.is_kept AND n.is_kept THEN 'both' WHEN n.is_kept THEN 'new' ELSE 'gone' END AS status
FROM now_rules n FULL OUTER JOIN before_rules b USING (if_bought, then_also)
WHERE n.is_kept OR b.is_kept"""

# Walks every chain step by step.  A contact that is reached and not merged itself is the survivor; where there is
# none, the contacts reached from each other form a ring.
MERGED_ACCOUNT_BASKETS = """WITH RECURSIVE latest AS (
  SELECT old_contact_id AS old, arg_max(surviving_contact_id, (merged_at, id)) AS survivor, max((merged_at, id)) AS made
  FROM contact_merges
  WHERE merged_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'
    AND old_contact_id IN (SELECT id FROM contacts_master) AND surviving_contact_id IN (SELECT id FROM contacts_master)
  GROUP BY old_contact_id),
reached AS (
  SELECT old AS start, survivor AS contact FROM latest
  UNION SELECT r.start, l.survivor FROM reached r JOIN latest l ON l.old = r.contact),
ends AS (
  SELECT start, max(contact) FILTER (contact NOT IN (SELECT old FROM latest)) AS chain_end FROM reached GROUP BY start),
ring_ends AS (
  SELECT r.start, arg_max(l.survivor, l.made) AS ring_end
  FROM reached r JOIN reached again ON again.start = r.contact AND again.contact = r.contact
  JOIN latest l ON l.old = r.contact GROUP BY r.start),""" + _lines().replace(
    "JOIN contacts_master c ON c.id = s.customer_id", """JOIN contacts_master own ON own.id = s.customer_id
  LEFT JOIN ends e ON e.start = own.id LEFT JOIN ring_ends r ON r.start = own.id
  JOIN contacts_master c ON c.id = coalesce(e.chain_end, r.ring_end, own.id)""") + _purchases()[len(_lines()):] + """
SELECT CustomerID, list_sort(list(DISTINCT ProductID)) AS items,
       CAST(count(DISTINCT ProductID) AS INTEGER) AS n_items
FROM purchases GROUP BY CustomerID"""

RETURNED_LINES_EXCLUDED_RULES = "WITH" + _mining(where="""
  WHERE NOT coalesce(quantity < 0, false) AND id NOT IN (
    SELECT r.sale_line_id FROM return_links r JOIN sale_details d ON d.id = r.return_line_id
    WHERE d.quantity < 0 AND r.sale_line_id IS NOT NULL)""") + """
SELECT premise, conclusion, confidence FROM kept"""

LATER_PURCHASE_RULES = "WITH" + _lines() + """,
dated AS (
  SELECT k.CustomerID, k.ProductID, s.sale_date
  FROM (SELECT d.id, s.id AS sale, c.customerID AS CustomerID, d.item_id AS ProductID
        FROM lines d JOIN sales_master s ON s.id = d.sales_master_id JOIN contacts_master c ON c.id = s.customer_id
        JOIN inventory_master i ON i.id = d.inventory_id
        JOIN lookup_master l ON l.id = i.category_code_id AND l.lookup_key = 'category_code'
        WHERE l.lookup_value <> 'DELIVERY' AND s.sale_number IS NOT NULL) k
  JOIN sales_master s ON s.id = k.sale
  WHERE k.CustomerID IS NOT NULL AND k.ProductID IS NOT NULL AND s.sale_date IS NOT NULL),
frequent AS (SELECT ProductID FROM dated GROUP BY ProductID HAVING count(*) > 1),
firsts AS (SELECT CustomerID, ProductID, min(sale_date) AS first_date FROM dated GROUP BY ALL),
buyers AS (SELECT ProductID, count(*) AS n FROM firsts GROUP BY ProductID),
followed AS (
  SELECT x.ProductID AS first_bought, y.ProductID AS later_bought, count(DISTINCT x.CustomerID) AS followers
  FROM firsts x JOIN dated y ON y.CustomerID = x.CustomerID AND y.ProductID <> x.ProductID AND y.sale_date > x.first_date
  GROUP BY ALL)
SELECT first_bought, later_bought, CAST(n AS BIGINT) AS buyers, CAST(followers AS BIGINT) AS followers,
       CAST(followers AS DOUBLE) / n AS confidence
FROM followed JOIN buyers ON ProductID = first_bought
WHERE followers * 5 > n * 2 AND (first_bought IN (FROM frequent) OR later_bought IN (FROM frequent))"""

_SALES_BEFORE = "WHERE sales_master_id IN (SELECT id FROM sales_master WHERE sale_date < TIMESTAMPTZ '2025-07-01 00:00:00+00')"

SUGGESTION_HIT_RATE = "WITH later AS (WITH" + _purchases(_SALES_BEFORE.replace("<", ">=")) + """
  SELECT DISTINCT CustomerID, ProductID FROM purchases),
suggested AS (""" + CUSTOMER_SUGGESTIONS.replace(_mining(), _mining(where=_SALES_BEFORE)) + """),
customers AS (
  SELECT CustomerID, CustomerID IN (SELECT CustomerID FROM later) AS active,
         max(CAST((CustomerID, ProductID) IN (SELECT (CustomerID, ProductID) FROM later) AS INTEGER)) AS hit
  FROM suggested GROUP BY CustomerID)
SELECT CAST(count(*) AS BIGINT) AS n_suggested, CAST(count(*) FILTER (active) AS BIGINT) AS n_evaluated,
       CAST(count(*) FILTER (hit = 1) AS BIGINT) AS n_hits,
       CASE WHEN count(*) FILTER (active) > 0
            THEN CAST(count(*) FILTER (hit = 1) AS DOUBLE) / count(*) FILTER (active) END AS hit_rate
FROM customers"""

# Mines every fold on its own.
CROSSFOLD_CONFIDENCE = "WITH" + _purchases() + """,
folds AS (SELECT unnest(range(5)) AS fold),
bought AS (SELECT CustomerID, ((CustomerID % 5) + 5) % 5 AS own, ProductID, sum(Quantity) AS n FROM purchases GROUP BY ALL),
training AS (SELECT fold, b.* FROM folds JOIN bought b ON own <> fold),
popularity AS (SELECT fold, ProductID, sum(n) AS n, count(*) AS buyers FROM training GROUP BY ALL),
kept_rules AS (
  SELECT x.fold, x.ProductID AS p, y.ProductID AS c
  FROM training x JOIN training y ON y.fold = x.fold AND y.CustomerID = x.CustomerID AND y.ProductID <> x.ProductID
  JOIN popularity px ON px.fold = x.fold AND px.ProductID = x.ProductID
  JOIN popularity py ON py.fold = y.fold AND py.ProductID = y.ProductID
  WHERE px.n > 1 OR py.n > 1
  GROUP BY x.fold, x.ProductID, y.ProductID, px.buyers HAVING count(*) * 5 > px.buyers * 2),
tested AS (
  SELECT k.fold, k.p, k.c, count(x.CustomerID) AS buyers, count(y.CustomerID) AS correct
  FROM kept_rules k LEFT JOIN bought x ON x.own = k.fold AND x.ProductID = k.p
  LEFT JOIN bought y ON y.CustomerID = x.CustomerID AND y.ProductID = k.c
  GROUP BY ALL),
full_counts AS (
  SELECT p, c, count(x.CustomerID) AS n, count(y.CustomerID) AS n_both
  FROM (SELECT DISTINCT p, c FROM kept_rules) JOIN bought x ON x.ProductID = p
  LEFT JOIN bought y ON y.CustomerID = x.CustomerID AND y.ProductID = c GROUP BY ALL)
SELECT t.p AS if_bought, t.c AS then_also, CAST(count(*) AS INTEGER) AS n_kept, CAST(sum(buyers) AS BIGINT) AS buyers,
       CAST(sum(correct) AS BIGINT) AS correct,
       CASE WHEN sum(buyers) > 0 THEN CAST(sum(correct) AS DOUBLE) / sum(buyers) END AS test_confidence,
       CAST(any_value(n_both) AS DOUBLE) / any_value(n) AS full_confidence
FROM tested t JOIN full_counts f ON f.p = t.p AND f.c = t.c GROUP BY t.p, t.c"""

PRODUCT_GROUPS = "WITH RECURSIVE" + _mining() + """,
links AS (
  SELECT x.if_bought AS a, x.then_also AS b
  FROM kept x JOIN kept y ON y.if_bought = x.then_also AND y.then_also = x.if_bought),
joined_products AS (
  SELECT a AS ProductID, a AS other FROM links
  UNION SELECT j.ProductID, l.b FROM joined_products j JOIN links l ON l.a = j.other)
SELECT ProductID, min(other) AS group_id, CAST(count(*) AS BIGINT) AS n_products
FROM joined_products GROUP BY ProductID"""

SALE_DETAILS_INGEST = """
SELECT DISTINCT d.* FROM sale_details d
WHERE d.sales_master_id IS NOT NULL AND d.inventory_id IS NOT NULL AND d.item_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM sales_master s WHERE s.id = d.sales_master_id)
  AND EXISTS (SELECT 1 FROM inventory_master i WHERE i.id = d.inventory_id)"""

DISTINCT_SALE_LINES = "SELECT DISTINCT * FROM sale_details"

#: Query name -> statement.  Publishing queries return the published table
#: as read back, which must equal the table their job computes.
PUBLISHED_RULES_OUTCOME = "WITH" + _LINES + """,
dated AS (
  SELECT j.CustomerID, j.ProductID, s.sale_date AS sold
  FROM (SELECT DISTINCT * FROM sale_details) d JOIN sales_master s ON s.id = d.sales_master_id
  JOIN contacts_master c ON c.id = s.customer_id JOIN inventory_master i ON i.id = d.inventory_id
  JOIN lookup_master l ON l.id = i.category_code_id AND l.lookup_key = 'category_code',
  LATERAL (SELECT c.customerID AS CustomerID, d.item_id AS ProductID) j
  WHERE l.lookup_value <> 'DELIVERY' AND j.CustomerID IS NOT NULL AND j.ProductID IS NOT NULL
    AND s.sale_number IS NOT NULL AND s.sale_date IS NOT NULL),
rules AS (
  SELECT if_bought, then_also, min(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AT TIME ZONE 'UTC' AS t
  FROM published_rules GROUP BY ALL HAVING t IS NOT NULL),
seen AS (
  SELECT r.if_bought, r.then_also, CustomerID,
         list_has_all(list(ProductID) FILTER (sold < t), string_split(r.if_bought, ', ')) AS premise,
         coalesce(bool_or(ProductID = r.then_also AND sold < t), false) AS had,
         coalesce(bool_or(ProductID = r.then_also AND sold >= t), false) AS bought
  FROM rules r, dated GROUP BY r.if_bought, r.then_also, t, CustomerID HAVING bool_or(sold < t)),
counts AS (
  SELECT if_bought, then_also, count(CustomerID) FILTER (premise AND NOT had) AS reached,
         count(CustomerID) FILTER (premise AND NOT had AND bought) AS followed,
         count(CustomerID) FILTER (NOT premise AND NOT had) AS others,
         count(CustomerID) FILTER (NOT premise AND NOT had AND bought) AS others_followed
  FROM rules LEFT JOIN seen USING (if_bought, then_also) GROUP BY ALL)
SELECT *, CASE WHEN reached > 0 THEN followed / reached END AS follow_rate,
       CASE WHEN others > 0 THEN others_followed / others END AS other_rate
FROM counts"""

# Every run mines all lines recorded by its time.
RULE_HISTORY = "WITH" + _LINES.replace("d.inventory_id AS StockID", "d.created_at") + """,
runs AS (SELECT n, TIMESTAMPTZ '2025-12-29 00:00:00+00' - to_days(CAST(7 * n AS INTEGER)) AS t FROM range(52) r(n)),
bought AS (
  SELECT n, CustomerID, ProductID, count(*) AS lines FROM runs JOIN kept_lines ON created_at <= t
  WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL AND CategoryID IS NOT NULL AND OrderID IS NOT NULL GROUP BY ALL),
products AS (SELECT n, ProductID, sum(lines) AS lines, count(*) AS buyers FROM bought GROUP BY ALL),
together AS (
  SELECT x.n, x.ProductID AS p, y.ProductID AS c, count(*) AS shared
  FROM bought x JOIN bought y ON y.n = x.n AND y.CustomerID = x.CustomerID AND y.ProductID <> x.ProductID GROUP BY ALL),
kept AS (
  SELECT n, p, c, shared / x.buyers AS confidence,
         n + row_number() OVER (PARTITION BY p, c ORDER BY n DESC) AS series
  FROM together JOIN products x USING (n) JOIN products y USING (n)
  WHERE x.ProductID = p AND y.ProductID = c AND (x.lines > 1 OR y.lines > 1) AND shared * 5 > x.buyers * 2)
SELECT p AS if_bought, c AS then_also, min(t) AS kept_from, max(t) AS kept_until, min_by(confidence, n) AS last_confidence
FROM kept JOIN runs USING (n) GROUP BY p, c, series"""

SIGNIFICANT_RULES = "WITH" + _mining() + """,
size AS (SELECT count(DISTINCT CustomerID) AS n, count(DISTINCT ProductID) AS m FROM bought),
met AS (
  SELECT x.ProductID AS p, y.ProductID AS q, count(*) AS shared
  FROM bought x JOIN bought y ON y.CustomerID = x.CustomerID AND x.ProductID < y.ProductID GROUP BY ALL),
terms AS (
  SELECT p, q, shared, list_transform(range(shared, least(x.n, y.n) + 1), lambda k: CASE WHEN size.n - x.n - y.n + k >= 0 THEN
           lgamma(x.n + 1) - lgamma(k + 1) - lgamma(x.n - k + 1) + lgamma(size.n - x.n + 1) - lgamma(y.n - k + 1)
           - lgamma(size.n - x.n - y.n + k + 1) - lgamma(size.n + 1) + lgamma(y.n + 1) + lgamma(size.n - y.n + 1) END) AS logs
  FROM met JOIN buyers x ON x.ProductID = p JOIN buyers y ON y.ProductID = q, size),
chances AS (
  SELECT p, q, shared, (list_max(logs) + ln(list_sum(list_transform(logs, lambda v: exp(v - list_max(logs)))))) / ln(10) AS log10_p
  FROM terms),
adjusted AS (
  SELECT *, min(m * (m - 1) / 2 * pow(10, log10_p) / below) OVER (ORDER BY log10_p DESC) AS share
  FROM (SELECT *, count(*) OVER (ORDER BY log10_p) AS below FROM chances), size)
SELECT if_bought, then_also, confidence, CAST(shared AS BIGINT) AS buyers, log10_p
FROM kept JOIN adjusted ON p = least(if_bought, then_also) AND q = greatest(if_bought, then_also)
WHERE share <= 0.05"""

BY_QUERY = {
    "sales_lines": SALES_LINES,
    "item_categories": ITEM_CATEGORIES,
    "non_delivery_lines": NON_DELIVERY_LINES,
    "purchases": PURCHASES,
    "holdout_purchases": HOLDOUT_PURCHASES,
    "customer_baskets": CUSTOMER_BASKETS,
    "product_popularity": PRODUCT_POPULARITY,
    "product_labels": PRODUCT_LABELS,
    "item_description_conflicts": ITEM_DESCRIPTION_CONFLICTS,
    "orphan_sale_lines": ORPHAN_SALE_LINES,
    "data_quality_report": DATA_QUALITY_REPORT,
    "duplicate_customer_accounts": DUPLICATE_CUSTOMER_ACCOUNTS,
    "basket_size_profile": BASKET_SIZE_PROFILE,
    "seed_products": SEED_PRODUCTS,
    "pair_itemsets": PAIR_ITEMSETS,
    "itemsets_min_support_5": ITEMSETS_MIN_SUPPORT_5,
    "frequent_itemsets_to_3": FREQUENT_ITEMSETS_TO_3,
    "itemset_holders": ITEMSET_HOLDERS,
    "candidate_rules": CANDIDATE_RULES,
    "rule_counts": RULE_COUNTS,
    "rule_confidence": RULE_CONFIDENCE,
    "kept_rules": KEPT_RULES,
    "holdout_confidence": HOLDOUT_CONFIDENCE,
    "holdout_kept_scores": HOLDOUT_KEPT_SCORES,
    "numbered_rules": NUMBERED_RULES,
    "rules_with_holdout_scores": RULES_WITH_HOLDOUT_SCORES,
    "formatted_rules": FORMATTED_RULES,
    "labeled_rules": LABELED_RULES,
    "top_products": TOP_PRODUCTS,
    "top_seeded_rules": TOP_SEEDED_RULES,
    "top_rules_report": TOP_RULES_REPORT,
    "triple_rules": TRIPLE_RULES,
    "rule_lift_support": RULE_LIFT_SUPPORT,
    "customer_suggestions": CUSTOMER_SUGGESTIONS,
    "suggestion_coverage": SUGGESTION_COVERAGE,
    "also_bought_by_product": ALSO_BOUGHT_BY_PRODUCT,
    "category_rules": CATEGORY_RULES,
    "order_basket_rules": ORDER_BASKET_RULES,
    "inventory_key_rules": INVENTORY_KEY_RULES,
    "unseeded_pair_rules": UNSEEDED_PAIR_RULES,
    "run_summary": RUN_SUMMARY,
    "confidence_threshold_sweep": CONFIDENCE_THRESHOLD_SWEEP,
    "support_threshold_sweep": SUPPORT_THRESHOLD_SWEEP,
    "weekly_rules_refresh": WEEKLY_RULES_REFRESH,
    "top5_seeded_rules_refresh": TOP5_SEEDED_RULES_REFRESH,
    "rules_refresh_parameterised": WEEKLY_RULES_REFRESH,
    "rules_as_of_cutoff": RULES_AS_OF_CUTOFF,
    "publish_rules_replace": WEEKLY_RULES_REFRESH,
    "published_rules_readback": PUBLISHED_RULES_READBACK,
    "rules_week_over_week_diff": RULES_WEEK_OVER_WEEK_DIFF,
    "rules_csv_export": WEEKLY_RULES_REFRESH,
    "purchases_csv_snapshot": PURCHASES,
    "sale_details_ingest": SALE_DETAILS_INGEST,
    "rule_drift": RULE_DRIFT,
    "merged_account_baskets": MERGED_ACCOUNT_BASKETS,
    "returned_lines_excluded_rules": RETURNED_LINES_EXCLUDED_RULES,
    "later_purchase_rules": LATER_PURCHASE_RULES,
    "product_groups": PRODUCT_GROUPS,
    "suggestion_hit_rate": SUGGESTION_HIT_RATE,
    "crossfold_confidence": CROSSFOLD_CONFIDENCE,
    "published_rules_outcome": PUBLISHED_RULES_OUTCOME,
    "rule_history": RULE_HISTORY,
    "significant_rules": SIGNIFICANT_RULES,
}
