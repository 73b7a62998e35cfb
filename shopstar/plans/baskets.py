"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.store import Warehouse

#: The account that all guest checkouts share; it is no single buyer.
GUEST = "GUEST"
#: A buyer's products are dealt to groups of about this many, and each pair of groups is combined on its own.
GROUP = 200


def products_bought_together(wh: Warehouse, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all buyers have both bought: customers and lift.

    Lift is above 1 when the pair is bought together more often than chance. Products that fewer buyers
    have are in no such pair and go first, so pairs are only made of the rest. A buyer of very many products is spread over
    several tasks.
    """
    bought = wh.fact_sales.where(F.col("customer_id") != GUEST).select("customer_id", "product_id").distinct()
    buyers = bought.select("customer_id").distinct().agg(F.count("*").alias("buyers"))  # one row
    often = (bought.groupBy("product_id").agg(F.count("*").alias("own")).join(F.broadcast(buyers))
             .where(F.col("own") >= F.lit(min_share) * F.col("buyers")))
    kept = bought.join(often.select("product_id"), "product_id")
    groups = kept.groupBy("customer_id").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("groups"))
    dealt = kept.join(groups, "customer_id").withColumn("group", F.pmod(F.hash("product_id"), "groups"))
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("customer_id", F.col("product_id").alias("product_a"), F.col("group").alias("a"), every.alias("b"))
    right = dealt.select("customer_id", F.col("product_id").alias("product_b"), every.alias("a"), F.col("group").alias("b"))
    pairs = left.join(right, ["customer_id", "a", "b"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("customers"))
    own = lambda side: often.select(F.col("product_id").alias(f"product_{side}"), F.col("own").alias(f"own_{side}"))
    found = pairs.join(F.broadcast(buyers)).where(F.col("customers") >= F.lit(min_share) * F.col("buyers"))
    lift = F.col("customers") * F.col("buyers") / (F.col("own_a").cast("double") * F.col("own_b"))
    return found.join(own("a"), "product_a").join(own("b"), "product_b").select("product_a", "product_b", "customers", lift.alias("lift"))
