"""What customers bought after a rule was published, whether it applied to them or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio
from cobuy.session import materialise

RULE = ["if_bought", "then_also"]


def _customers_before(firsts: DataFrame, times: DataFrame) -> DataFrame:
    """``_since`` and the number of customers whose ``_came`` lies before it, for times in whole seconds.

    Arrivals are counted by second and summed up within days; the totals of the days are few.
    """
    arrivals = firsts.groupBy(F.unix_seconds("_came").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    asked = times.select(F.unix_seconds("_since").alias("_at"), F.lit(0).cast("bigint").alias("_n"), "_since")
    rows = materialise(arrivals.withColumn("_since", F.lit(None).cast("timestamp")).unionByName(asked)
                       .withColumn("_day", F.floor(F.col("_at") / 86400)))
    days = rows.groupBy("_day").agg(F.sum("_n").alias("_n")).select(
        "_day", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_earlier"))
    same_day = F.sum("_n").over(Window.partitionBy("_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_same_day", F.coalesce(same_day, F.lit(0))).where(F.col("_since").isNotNull())
            .join(days, "_day").select("_since", (F.col("_earlier") + F.col("_same_day")).alias("_customers")))


def rule_outcomes(rules: DataFrame, lines: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                  time: str = "sale_date") -> DataFrame:
    """reached, followed, others and others_followed of each rule, and the two rates.

    ``rules``: if_bought, then_also, premise (an array of products) and ``since``, the time of publication.
    ``lines``: purchases with their time.  A rule reached the customers who until then held its premise but not its conclusion;
    the others held neither.  Only holders of a premise are paired with rules: the others follow
    from counts of all customers and of the buyers of each conclusion.
    """
    rules = materialise(rules.select(*RULE, F.array_distinct("premise").alias("_premise"), F.col("since").alias("_since")))
    firsts = materialise(lines.where(F.col(time).isNotNull()).groupBy(key, item).agg(F.min(time).alias("_first")))
    came = materialise(firsts.groupBy(key).agg(F.min("_first").alias("_came")))

    members = rules.select(*RULE, "_since", F.size("_premise").alias("_size"), F.explode("_premise").alias(item))
    holders = members.join(firsts, item).where(F.col("_first") < F.col("_since")).select(*RULE, "_since", "_size", key)
    longer = (holders.where("_size > 1").groupBy(*RULE, "_since", "_size", key).agg(F.count(F.lit(1)).alias("_held"))
              .where("_held = _size").drop("_held"))
    holders = holders.where("_size = 1").unionByName(longer)
    then = firsts.select(key, F.col(item).alias("then_also"), F.col("_first").alias("_then"))
    of_holders = holders.join(then, [key, "then_also"], "left").groupBy(*RULE).agg(
        F.count(F.lit(1)).alias("_holders"), F.count_if(F.col("_then") < F.col("_since")).alias("_both"),
        F.count_if(F.col("_then") >= F.col("_since")).alias("followed"))

    conclusions = rules.select("then_also", "_since").distinct()
    of_buyers = (then.join(conclusions, "then_also").join(came, key).groupBy("then_also", "_since").agg(
        F.count_if(F.col("_then") < F.col("_since")).alias("_owners"),
        F.count_if((F.col("_then") >= F.col("_since")) & (F.col("_came") < F.col("_since"))).alias("_later")))
    counts = (rules.join(_customers_before(came, rules.select("_since").distinct()), "_since")
              .join(of_buyers, ["then_also", "_since"], "left").join(of_holders, RULE, "left")
              .na.fill(0, ["_owners", "_later", "_holders", "_both", "followed"]))
    return counts.select(
        *RULE, (F.col("_holders") - F.col("_both")).alias("reached"), "followed",
        (F.col("_customers") - F.col("_owners") - F.col("_holders") + F.col("_both")).alias("others"),
        (F.col("_later") - F.col("followed")).alias("others_followed")).select(
        "*", ratio(F.col("followed"), F.col("reached")).alias("follow_rate"),
        ratio(F.col("others_followed"), F.col("others")).alias("other_rate"))
