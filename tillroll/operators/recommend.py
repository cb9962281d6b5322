"""Products that association rules suggest to each customer.

A rule speaks to a customer who has bought every item of its antecedent, on
one invoice or several.  Whether that is so is a containment join: customers
meet an antecedent only through its least bought item, and its other items
are then looked up among their purchases, so no customer is paired with every
rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import with_items
from tillroll.session import materialize


def purchases(lines: DataFrame) -> DataFrame:
    """(customer_id, item): every product each customer has ever bought, once."""
    return with_items(lines).select("customer_id", "item").distinct()


def holding(owned: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(customer_id, items) for every customer who owns all items of an itemset (one array per row of ``itemsets``)."""
    each = itemsets.select("items", F.explode("items").alias("item"))
    buyers = owned.join(each.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    rarest = each.join(buyers, "item").groupBy("items").agg(F.min(F.struct("buyers", "item")).alias("rarest"), F.count(F.lit(1)).alias("known"))
    # An itemset with an item that nobody bought holds for nobody.
    rarest = rarest.filter(F.col("known") == F.size("items")).select("items", F.col("rarest.item").alias("item"))
    met = owned.join(rarest, "item").select("customer_id", "items", F.array_except("items", F.array("item")).alias("others"))
    single = met.filter(F.size("others") == 0).select("customer_id", "items")
    open_items = met.select("customer_id", "items", F.size("others").alias("wanted"), F.explode("others").alias("item"))
    several = open_items.join(owned, ["customer_id", "item"]).groupBy("customer_id", "items", "wanted").agg(F.count(F.lit(1)).alias("found"))
    return single.unionByName(several.filter("found = wanted").select("customer_id", "items"))


def suggest_products(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """(customer_id, item, rules, lift, confidence): items not yet bought in the consequent of a rule that applies.

    ``rules`` counts these rules; lift and confidence are the highest among them.
    Purchases are read once and only those of items in some rule are kept.
    """
    offers = materialize(
        rules.select("antecedent", F.explode("consequent").alias("item"), "lift", "confidence")
        .groupBy(F.col("antecedent").alias("items"), "item")
        .agg(F.count(F.lit(1)).alias("rules"), F.max("lift").alias("lift"), F.max("confidence").alias("confidence"))
    )
    # Rules consist of frequent items, at most the mean basket size over the minimum support.
    in_rules = offers.select(F.explode(F.concat("items", F.array("item"))).alias("item")).distinct()
    owned = materialize(owned.join(F.broadcast(in_rules), "item", "left_semi"))
    reached = holding(owned, offers.select("items").distinct()).join(offers, "items")
    suggested = reached.groupBy("customer_id", "item").agg(
        F.sum("rules").alias("rules"), F.max("lift").alias("lift"), F.max("confidence").alias("confidence")
    )
    return suggested.join(owned, ["customer_id", "item"], "left_anti")
