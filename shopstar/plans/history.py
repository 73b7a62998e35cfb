"""Every past state of each customer, which the customer dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.conform import conform_churn, conform_sales
from shopstar.plans.load import first_sales, sales_by_customer_delivery
from shopstar.plans.profiling import accepted_deliveries, accepted_rows
from shopstar.sources.feeds import Feeds
from shopstar.sources.store import Warehouse

STATE = ["region", "income_band", "membership_status", "is_churned"]


def customer_history(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """One row per customer and version: the state, and from when to when it held.

    A version starts with the loaded delivery that adds the customer or changes its region, income band, membership or churn
    flag; a return to earlier values is a new version. ``valid_to`` is the start of the next version, NULL for the last one,
    whose values are those of dim_customer.
    """
    rows = accepted_rows(feeds, wh)
    stamp = accepted_deliveries(wh).select("seq", F.col("loaded_at").alias("valid_from"))
    churn = conform_churn(rows.churn).join(accepted_deliveries(wh).select("batch_id", "seq"), "batch_id")
    updates = churn.select("customer_id", "seq", "region", "income_band", "membership_status", F.col("churn_flag").alias("is_churned"))
    # Sales only add customers that no delivery has brought before; one row for each customer, however many sales it has.
    sales = conform_sales(rows.sales).join(accepted_deliveries(wh).select("batch_id", "seq"), "batch_id")
    added = (first_sales(sales_by_customer_delivery(sales))
             .select("customer_id", F.col("fs.seq").alias("seq"), F.col("fs.first_region").alias("region"), F.lit("Unknown").alias("income_band"),
                     F.lit("Standard").alias("membership_status"), F.lit(False).alias("is_churned")))
    known = updates.groupBy("customer_id").agg(F.min("seq").alias("known"))
    added = added.join(known, "customer_id", "left").where("known is null or seq < known").drop("known")

    turn = Window.partitionBy("customer_id").orderBy("seq")
    state = F.struct(*STATE)
    changed = updates.unionByName(added).withColumn("before", F.lag(state).over(turn)).where(~F.col("before").eqNullSafe(state))
    return (changed.join(stamp, "seq").withColumn("version", F.row_number().over(turn)).withColumn("valid_to", F.lead("valid_from").over(turn))
            .select("customer_id", "version", *STATE, "valid_from", "valid_to"))
