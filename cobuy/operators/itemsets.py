"""Seeded itemset mining over basket items.

Mining follows the job's extension step.  Level 1 holds the *seeds*:
products whose popularity is strictly above ``min_support``.  Level k+1 is
grown from level k: for every basket B and every level-k set S inside B,
each product x of B outside S adds 1 to the weight of S + {x}.  Sets with
weight at least ``min_support`` are kept.  The weight is therefore not
support: it is (baskets holding the set) x (the set's subsets found in the
previous level).  ``buyers`` reports the true number of baskets.

Everything is expressed as equi-joins on the basket key, never as a
nested-loop containment test.  Pairs are quadratic in basket size, so one
large account can hold most of them.  Where only counts of pairs are needed,
``dealt_pairs`` moves baskets, not pairs: each pair belongs to one of its
products, each task makes and counts all pairs of some products, and a basket
goes to the tasks of the products it holds.  Where the pairs of each basket
are needed, baskets whose expected output exceeds ``pairs_per_task`` are
*salted*: their seed side is split into buckets by a hash of the product and
the other side is replicated once per bucket.  No basket is truncated and no
pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.sets import add_item
from cobuy.session import materialise


def flag_seeds(stats: DataFrame, min_support: int = 1, top_n: int | None = None,
               item: str = "ProductID") -> DataFrame:
    """Product statistics with ``is_seed`` (1 or 0).

    Seeds have popularity strictly above ``min_support``; with ``top_n``,
    only the ``top_n`` most popular products (ties by smaller product) are
    considered before that test.
    """
    if top_n is None:
        return stats.withColumn("is_seed", (F.col("Quantity") > F.lit(min_support)).cast("int"))
    chosen = seed_products(stats, min_support, top_n, item).select(item, F.lit(1).alias("is_seed"))
    return (stats.join(chosen, item, "left")
            .withColumn("is_seed", F.coalesce(F.col("is_seed"), F.lit(0))))


def seed_products(stats: DataFrame, min_support: int = 1, top_n: int | None = None,
                  item: str = "ProductID") -> DataFrame:
    """One-item seed sets: ``(item, Quantity)`` for products above ``min_support``."""
    popularity = stats.select(item, "Quantity")
    if top_n is not None:
        popularity = popularity.orderBy(F.desc("Quantity"), F.asc(item)).limit(top_n)
    return popularity.where(F.col("Quantity") > F.lit(min_support))


def _salt_buckets(work: Column, pairs_per_task: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(work / F.lit(float(pairs_per_task)))).cast("int")


MIN_PAIRS_PER_TASK = 100_000
MAX_PAIRS_PER_TASK = 20_000_000


def pair_work(items: DataFrame, key: str = "CustomerID", pairs_per_task: int | None = None) -> tuple[int, int]:
    """``(pairs per task, number of partitions)`` for generating the pairs of ``items``.

    The total number of basket pairs comes from one small aggregate over
    basket sizes.  Without an explicit budget, each task gets the total
    spread over twice the cluster's cores, kept between 100 thousand and
    20 million pairs.  The partition count is fixed from the pair total,
    not from input bytes: the input of pair generation is small while its
    output is quadratic, so size-based coalescing would put all of it in a
    few tasks.
    """
    n = F.col("_n").cast("double")
    total = (items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.sum(n * (n - 1) / 2).alias("_p")).first()["_p"]) or 0
    return _task_sizes(items, total, pairs_per_task)


def _task_sizes(rows: DataFrame, total: float, pairs_per_task: int | None) -> tuple[int, int]:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    budget = pairs_per_task
    if budget is None:
        budget = int(min(MAX_PAIRS_PER_TASK, max(MIN_PAIRS_PER_TASK, total / (2 * cores))))
    return budget, int(max(cores, min(200_000, -(-total // budget))))


def pair_rows(items: DataFrame, seeds: DataFrame, key: str = "CustomerID", item: str = "ProductID",
              pairs_per_task: int | None = None) -> DataFrame:
    """Every (basket, a, b) with a < b held together where a or b is a seed.

    ``items``: distinct (key, item, held) rows.  ``seeds``: (item, is_seed)
    for every product.  Output: key, a, b, held and ``n_seeds`` (1 or 2).
    Each pair of a basket appears exactly once.
    """
    flagged = items.select(key, item, "held").join(seeds.select(item, "is_seed"), item, "inner")
    return flagged_pairs(flagged, key, item, ("held",), pairs_per_task=pairs_per_task)


def flagged_pairs(rows: DataFrame, key: str = "CustomerID", item: str = "ProductID", basket_columns: tuple[str, ...] = (),
                  item_columns: tuple[str, ...] = (), pairs_per_task: int | None = None) -> DataFrame:
    """Every pair of items of a basket, once, where at least one row has ``is_seed`` = 1.

    ``rows``: distinct (key, item) rows with ``is_seed``.  Output: key, a < b,
    ``basket_columns``, ``n_seeds`` and each of ``item_columns`` as ``a_<name>`` and ``b_<name>``.  Work is sized
    by the pairs that come out: a basket with few seeds is not split, however large it is.
    """
    n, s = F.col("_n").cast("double"), F.col("_s").cast("double")
    sizes = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("is_seed").alias("_s"))
             .select(key, "_s", (s * (n - s) + s * (s - 1) / 2).alias("_pairs")))
    budget, partitions = _task_sizes(rows, sizes.agg(F.sum("_pairs")).first()[0] or 0, pairs_per_task)
    # Few baskets exceed a task's budget, so AQE can broadcast them.
    large = sizes.where(F.col("_pairs") > F.lit(float(budget))).select(
        key, F.least(F.col("_s").cast("int"), _salt_buckets(F.col("_pairs"), budget)).alias("_buckets"))
    salted = rows.join(large, key, "left").withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
    left = (salted.where(F.col("is_seed") == 1)
            .select(key, F.col(item).alias("_x"), *basket_columns, *(F.col(c).alias(f"_x_{c}") for c in item_columns),
                    F.pmod(F.xxhash64(item), F.col("_buckets")).cast("int").alias("_salt"))
            .repartition(partitions, key, "_salt"))
    right = (salted.select(key, F.col(item).alias("_y"), F.col("is_seed").alias("_y_seed"),
                           *(F.col(c).alias(f"_y_{c}") for c in item_columns),
                           F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"))
             .repartition(partitions, key, "_salt"))
    joined = left.join(right, [key, "_salt"], "inner").where(
        (F.col("_x") != F.col("_y")) & ((F.col("_y_seed") == 0) | (F.col("_x") < F.col("_y"))))
    first = F.col("_x") < F.col("_y")
    return joined.select(
        key,
        F.least("_x", "_y").alias("a"),
        F.greatest("_x", "_y").alias("b"),
        *basket_columns,
        (F.lit(1) + F.col("_y_seed")).alias("n_seeds"),
        *(F.when(first, F.col(f"_x_{c}")).otherwise(F.col(f"_y_{c}")).alias(f"a_{c}") for c in item_columns),
        *(F.when(first, F.col(f"_y_{c}")).otherwise(F.col(f"_x_{c}")).alias(f"b_{c}") for c in item_columns))


#: Pairs that one task counts, so that its counts stay in memory.
PAIRS_PER_PART = 2_000_000
#: Products whose statistics may be broadcast: 4 million rows of about 100 bytes.
BROADCAST_PRODUCTS = 4_000_000


def product_codes(stats: DataFrame, item: str = "ProductID") -> DataFrame:
    """``stats`` with a unique ``_code``: seeds have smaller ones than other products, and rare products than common ones.

    ``dealt_pairs`` gives each pair to its smaller code.  Rare products thus own the pairs with
    common ones, and no task gets every basket that holds a carrier bag.
    """
    return materialise(stats.orderBy(F.desc("is_seed"), F.asc("buyers"), F.asc(item))
                       .withColumn("_code", F.monotonically_increasing_id()))


def dealt_pairs(items: DataFrame, codes: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                basket_columns: tuple[str, ...] = (), item_columns: tuple[str, ...] = (),
                pairs_per_task: int | None = None, owner: str = "is_seed", both_ways: bool = False) -> DataFrame:
    """Every pair of codes a < b of a basket, once, where at least one product is a seed.

    ``items``: distinct (key, item) rows; ``codes``: the table of ``product_codes``.  Output: ``part``, a, b,
    ``basket_columns`` and each of ``item_columns`` as ``a_<name>`` and ``b_<name>``.  All rows of a pair are in one
    partition, with the others of their ``part``: grouping by part, a and b moves nothing.

    ``owner`` names another column of 1 and 0, of ``items`` or ``codes``, that says which rows may be the a of a pair.  With ``both_ways``
    they are paired with all other products of the basket, not only with larger codes.
    """
    coded = items.join(product_table(codes, item, "_code", *({owner} & set(codes.columns))), item).select(
        key, "_code", F.col(owner).alias("_owner"), *basket_columns, *item_columns)
    n, s = F.col("_n").cast("double"), F.col("_s").cast("double")
    total = (coded.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("_owner").alias("_s"))
             .agg(F.sum(s * (n - 1) if both_ways else s * (n - s) + s * (s - 1) / 2)).first()[0]) or 0
    cores = items.sparkSession.sparkContext.defaultParallelism
    parts = int(max(cores, min(200_000, -(-total // (pairs_per_task or PAIRS_PER_PART)))))
    value = F.struct("_code", *item_columns) if item_columns else F.col("_code")
    keyed = coded.withColumn("_value", value).repartition(key)
    baskets = keyed.groupBy(key).agg(F.sort_array(F.collect_list("_value")).alias("_all"))
    owners = (keyed.where("_owner = 1").groupBy(key, F.pmod("_code", F.lit(parts)).cast("int").alias("part"), *basket_columns)
              .agg(F.sort_array(F.collect_list("_value")).alias("_own")))
    after = F.slice("_all", F.array_position("_all", F.col("_own")[0]).cast("int") + 1, F.size("_all"))
    dealt = (owners.join(baskets, key).select("part", *basket_columns, "_own", (F.col("_all") if both_ways else after).alias("_rest"))
             .where(F.size("_rest") > 0).repartitionById(parts, F.col("part")))
    pairs = (dealt.select("part", *basket_columns, F.explode("_own").alias("_a"), "_rest")
             .select("part", *basket_columns, "_a", F.explode("_rest").alias("_b")))
    code = (lambda side: F.col(f"_{side}._code")) if item_columns else (lambda side: F.col(f"_{side}"))
    return pairs.where(code("a") != code("b") if both_ways else code("a") < code("b")).select(
        "part", code("a").alias("a"), code("b").alias("b"), *basket_columns,
        *(F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in item_columns for side in ("a", "b")))


def product_table(codes: DataFrame, *columns: Column | str) -> DataFrame:
    """Columns of a written product table, marked for a broadcast join unless the catalogue is very large."""
    table = codes.select(*columns)
    return F.broadcast(table) if codes.count() <= BROADCAST_PRODUCTS else table


def pair_itemsets(items: DataFrame, stats: DataFrame, min_support: int = 1, key: str = "CustomerID",
                  item: str = "ProductID", pairs_per_task: int | None = None) -> DataFrame:
    """Mined pairs: a < b, ``weight`` (extension weight), ``buyers``, ``holdout_buyers``.

    The extension step adds, per basket, one unit for each seed of the pair,
    so ``weight = buyers * seeds in the pair`` and one pass gives both numbers.
    ``a_buyers``, ``b_buyers``, ``a_holdout_buyers`` and ``b_holdout_buyers`` repeat the numbers of each product.
    """
    codes = stats if "_code" in stats.columns else product_codes(stats, item)
    pairs = (dealt_pairs(items, codes, key, item, ("held",), pairs_per_task=pairs_per_task)
             .groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("buyers"), F.sum("held").alias("holdout_buyers")))
    side = lambda name: product_table(codes, F.col("_code").alias(name), *(
        F.col(c).alias(f"_{name}_{c}") for c in (item, "buyers", "holdout_buyers", "is_seed")))
    named = (pairs.join(side("a"), "a").join(side("b"), "b")
             .withColumn("weight", F.col("buyers") * (F.col("_a_is_seed") + F.col("_b_is_seed")))
             .where(F.col("weight") >= F.lit(min_support)))
    x, y = F.col(f"_a_{item}"), F.col(f"_b_{item}")
    counts = ("buyers", "holdout_buyers")
    return named.select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), "weight", *counts,
        *(F.when(x < y, F.col(f"_a_{c}")).otherwise(F.col(f"_b_{c}")).alias(f"a_{c}") for c in counts),
        *(F.when(x < y, F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(f"b_{c}") for c in counts))


def seed_holders(items: DataFrame, seeds: DataFrame, key: str = "CustomerID", item: str = "ProductID") -> DataFrame:
    """Level-1 holders: (key, itemset=[seed], held) for each seed in each basket."""
    return (items.select(key, item, "held").join(seeds.where(F.col("is_seed") == 1).select(item), item, "inner")
            .select(key, F.array(F.col(item)).alias("itemset"), "held"))


def _large_holders(holders: DataFrame, items: DataFrame, key: str, pairs_per_task: int) -> DataFrame:
    """Baskets whose extension work (held sets x items) exceeds one task's budget."""
    h = holders.groupBy(key).agg(F.count(F.lit(1)).alias("_h"))
    n = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    work = F.col("_h").cast("double") * F.col("_n").cast("double")
    return (h.join(n, key).where(work > F.lit(float(pairs_per_task)))
            .select(key, F.least(F.col("_h").cast("int"), _salt_buckets(work, pairs_per_task)).alias("_buckets")))


def extend_itemsets(holders: DataFrame, items: DataFrame, min_support: int = 1, key: str = "CustomerID",
                    item: str = "ProductID", pairs_per_task: int | None = None) -> tuple[DataFrame, DataFrame]:
    """One extension step.

    ``holders``: (key, itemset, held), the level-k sets inside each basket.
    Returns ``(itemsets, next_holders)``: the kept level-(k+1) sets with k,
    weight, buyers and holdout_buyers, and their (key, itemset, held) rows.
    """
    budget, partitions = pair_work(items, key, pairs_per_task)
    large = _large_holders(holders, items, key, budget)
    h = (holders.join(large, key, "left").withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
         .withColumn("_salt", F.pmod(F.xxhash64("itemset"), F.col("_buckets")).cast("int"))
         .repartition(partitions, key, "_salt"))
    x = (items.select(key, item).join(large, key, "left")
         .withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
         .select(key, F.col(item).alias("_x"), F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"))
         .repartition(partitions, key, "_salt"))
    grown = (h.join(x, [key, "_salt"], "inner")
             .where(~F.array_contains(F.col("itemset"), F.col("_x")))
             .select(key, add_item(F.col("itemset"), F.col("_x")).alias("itemset"), "held"))
    per_basket = grown.groupBy(key, "itemset").agg(F.count(F.lit(1)).alias("_m"), F.max("held").alias("held"))
    itemsets = (per_basket.groupBy("itemset")
                .agg(F.sum("_m").cast("bigint").alias("weight"),
                     F.count(F.lit(1)).alias("buyers"),
                     F.sum("held").cast("bigint").alias("holdout_buyers"))
                .where(F.col("weight") >= F.lit(min_support))
                .withColumn("k", F.size("itemset")))
    next_holders = per_basket.select(key, "itemset", "held")
    if min_support > 1:
        next_holders = next_holders.join(itemsets.select("itemset"), "itemset", "left_semi")
    return itemsets.select("k", "itemset", "weight", "buyers", "holdout_buyers"), next_holders


def frequent_itemsets(items: DataFrame, seeds: DataFrame, min_support: int = 1, max_len: int = 2,
                      key: str = "CustomerID", item: str = "ProductID", pairs_per_task: int | None = None,
                      checkpoint: bool = True) -> DataFrame:
    """Itemsets of 2 to ``max_len`` items grown level by level from the seeds.

    Stops at the first empty level.  Levels beyond the first extension are
    materialised with ``checkpoint()`` (the session's shared folder), which
    cuts lineage and lets the emptiness test and the next level reuse them.
    Output: k, itemset, weight, buyers, holdout_buyers.
    """
    holders = seed_holders(items, seeds, key, item)
    levels = []
    for k in range(2, max_len + 1):
        itemsets, holders = extend_itemsets(holders, items, min_support, key, item, pairs_per_task)
        if k < max_len:
            if checkpoint:
                itemsets = materialise(itemsets)
                holders = materialise(holders)
            levels.append(itemsets)
            if itemsets.isEmpty():
                break
        else:
            levels.append(itemsets)
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def pairs_as_itemsets(pairs: DataFrame) -> DataFrame:
    """The pair table in the general itemset layout (k, itemset, weight, buyers, holdout_buyers)."""
    return pairs.select(F.lit(2).alias("k"), F.array("a", "b").alias("itemset"), "weight", "buyers",
                        "holdout_buyers")


def dense_itemsets_to_3(items: DataFrame, stats: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                        pairs_per_task: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs and triples at ``min_support <= 1``, each basket set generated once.

    At that support every set a basket holds that contains a seed is kept,
    and a set of j items reaches weight ``buyers * (j - [exactly one
    seed])``: the extension step reaches it once from each (j-1)-subset
    that contains a seed.  So pairs and triples are enumerated once per
    basket in ascending code order (a < b < c) on integer codes, counted,
    and weighted by that rule, which gives the extension step's weights
    without its repeated emissions.

    ``stats`` carries ``_code`` and ``is_seed`` per product.  Returns
    ``(itemsets, pair_buyers, triple_codes)``: the kept itemsets (k,
    itemset, weight, buyers, holdout_buyers), buyers of every held pair
    by codes (a, b, buyers, holdout_buyers) and the kept triples by codes.
    """
    codes = stats.select(F.col("_code").alias("_c"), F.col(item).alias("_name"), F.col("is_seed").alias("_s"))
    coded = items.join(stats.select(item, "_code"), item, "inner").select(key, F.col("_code").alias(item), "held")
    every = stats.select(F.col("_code").alias(item), F.lit(1).alias("is_seed"))
    rows = pair_rows(coded, every, key, item, pairs_per_task).select(key, "a", "b", "held")
    pair_buyers = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("buyers"),
                                             F.sum("held").cast("bigint").alias("holdout_buyers"))

    n = F.col("_n").cast("double")
    sizes = coded.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.sum(n * (n - 1) * (n - 2) / 6).alias("_t")).first()["_t"] or 0
    cores = items.sparkSession.sparkContext.defaultParallelism
    budget = pairs_per_task or int(min(MAX_PAIRS_PER_TASK, max(MIN_PAIRS_PER_TASK, total / (2 * cores))))
    partitions = int(max(cores, min(200_000, -(-total // budget))))
    large = (sizes.where(n * (n - 1) * (n - 2) / 6 > F.lit(float(budget)))
             .select(key, F.least(F.col("_n").cast("int") * F.col("_n").cast("int"),
                                  _salt_buckets(n * (n - 1) * (n - 2) / 6, budget)).alias("_buckets")))
    left = (rows.join(large, key, "left").withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
            .withColumn("_salt", F.pmod(F.xxhash64("a", "b"), F.col("_buckets")).cast("int"))
            .repartition(partitions, key, "_salt"))
    right = (coded.join(large, key, "left").withColumn("_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
             .select(key, F.col(item).alias("c"), F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"))
             .repartition(partitions, key, "_salt"))
    triples = (left.join(right, [key, "_salt"], "inner").where(F.col("c") > F.col("b"))
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("buyers"),
                                           F.sum("held").cast("bigint").alias("holdout_buyers")))

    def named(df, cols):
        for c in cols:
            df = df.join(codes.withColumnRenamed("_c", c).withColumnRenamed("_name", f"_{c}_name")
                         .withColumnRenamed("_s", f"_{c}_seed"), c, "inner")
        return df

    pairs = named(pair_buyers, ["a", "b"]).withColumn("_seeds", F.col("_a_seed") + F.col("_b_seed"))
    pairs = pairs.where(F.col("_seeds") >= 1).select(
        F.lit(2).alias("k"), F.array_sort(F.array("_a_name", "_b_name")).alias("itemset"),
        (F.col("buyers") * F.col("_seeds")).alias("weight"), "buyers", "holdout_buyers")
    kept3 = named(triples, ["a", "b", "c"]).withColumn(
        "_seeds", F.col("_a_seed") + F.col("_b_seed") + F.col("_c_seed")).where(F.col("_seeds") >= 1)
    weight3 = F.col("buyers") * (F.lit(3) - (F.col("_seeds") == 1).cast("int"))
    itemsets = pairs.unionByName(kept3.select(
        F.lit(3).alias("k"), F.array_sort(F.array("_a_name", "_b_name", "_c_name")).alias("itemset"),
        weight3.alias("weight"), "buyers", "holdout_buyers"))
    triple_codes = kept3.select("a", "b", "c", "_a_name", "_b_name", "_c_name", "buyers", "holdout_buyers")
    return itemsets, pair_buyers, triple_codes
