"""Corrections of what was delivered: rejected deliveries repaired, deliveries sent twice withdrawn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.operators.conform import conform_churn, conform_sales
from shopstar.operators.validate import RULES, feeds_with_rules, rule_column
from shopstar.plans.load import build_dim_customer, build_fact_churn, customer_changes, load_deliveries, sales_by_customer_delivery
from shopstar.plans.profiling import accepted_deliveries
from shopstar.plans.reports import MONEY_SUM
from shopstar.schemas import FEEDS, staging_columns, staging_schema
from shopstar.sources.feeds import Feeds, raw_line
from shopstar.sources.store import Warehouse, WarehouseStore


# ---------------------------------------------------------------------------
# Rejected deliveries
# ---------------------------------------------------------------------------
def repaired_feeds(feeds: Feeds, folder: str) -> tuple[Feeds, DataFrame]:
    """The feeds without the rows that break a rule, and those rows.

    Rows can break a rule only once others are gone: a churn row without a last order date needs a sale of its
    customer. So what is left is checked again until all of it passes. Removed rows are written to ``<folder>/removed``:
    feed, batch_id, pass, the rules that the row broke and its CSV line.
    """
    spark = feeds.sales.sparkSession
    turn = 0
    while True:
        turn += 1
        checked, at = feeds_with_rules(feeds), f"{folder}/pass={turn}"
        for feed, df in checked.items():
            broken = F.filter(F.array(*(F.when(F.col(rule_column(r)), F.lit(r)) for r in RULES)), lambda r: r.isNotNull())
            df.select(*staging_columns(feed), "batch_id", "loaded_at", broken.alias("rules")).write.parquet(f"{at}/{feed}")
        rows = Feeds(**{feed: spark.read.parquet(f"{at}/{feed}") for feed in FEEDS})
        removed = reduce(DataFrame.unionAll, [df.where(F.size("rules") > 0).select(F.lit(feed).alias("feed"), "batch_id", F.lit(turn).alias("pass"), "rules", raw_line(feed).alias("raw_line"))
                                              for feed, df in rows.items()])
        removed.write.mode("append").parquet(f"{folder}/removed")
        feeds = rows.map(lambda feed, df: df.where(F.size("rules") == 0).select(*(f.name for f in staging_schema(feed).fields)))
        if removed.isEmpty():
            return feeds, spark.read.parquet(f"{folder}/removed")


def repair_rejected_deliveries(feeds: Feeds, wh: Warehouse, folder: str) -> DataFrame:
    """Load all deliveries, the rejected ones without their bad rows, into a new warehouse under ``folder``.

    Repaired deliveries keep their place in the load order. Returns for each of them the rows removed and what it then adds to
    the facts; a delivery of bad rows alone adds nothing.
    """
    rejected = wh.load_log.where("status = 'rejected'").select("batch_id").distinct()
    good, removed = repaired_feeds(feeds.only_batches(rejected), f"{folder}/repair")
    rest = feeds.only_batches(rejected, how="left_anti")
    whole = rest.map(lambda feed, df: df.unionByName(good.get(feed)))
    loaded = load_deliveries(feeds.sales.sparkSession, whole, f"{folder}/warehouse")
    log = loaded.load_log.select("batch_id", "sales_added", "ab_added")
    revenue = loaded.stored("fact_sales").join(rejected, "batch_id", "left_semi").groupBy("batch_id").agg(F.sum("revenue").alias("revenue_added"))
    counts = removed.groupBy("batch_id").agg(F.count("*").alias("removed_rows"))
    return (rejected.join(counts, "batch_id", "left").join(log, "batch_id", "left").join(revenue, "batch_id", "left")
            .select("batch_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("removed_rows", "sales_added", "ab_added")),
                    F.coalesce("revenue_added", F.lit(0)).cast(MONEY_SUM).alias("revenue_added")))


# ---------------------------------------------------------------------------
# Deliveries sent twice
# ---------------------------------------------------------------------------
def _texts(feed: str) -> list:
    """A row's fields, NULL and '' alike."""
    return [F.coalesce(c, F.lit("")).alias(c) for c in staging_columns(feed)]


def resent_deliveries(feeds: Feeds, deliveries: DataFrame) -> DataFrame:
    """(batch_id, original_batch_id) of deliveries that have the rows of an earlier one in all three feeds.

    ``deliveries`` (batch_id, loaded_at) gives the order. Each delivery gets a fingerprint that does not depend on the order of its
    rows: their number and the sums of two hashes. Deliveries with equal ones are then compared row by row, repeats counted.
    """
    prints = deliveries.select("batch_id", "loaded_at")
    for feed, df in feeds.items():
        row = F.struct(*_texts(feed))
        hashes = df.select("batch_id", F.xxhash64(row).cast("decimal(38,0)").alias("h"), F.xxhash64(F.lit(1), row).cast("decimal(38,0)").alias("g"))
        own = hashes.groupBy("batch_id").agg(F.struct(F.count("*"), F.sum("h"), F.sum("g")).alias(feed))
        prints = prints.join(own, "batch_id", "left")
    # One row a delivery.
    same = Window.partitionBy(*FEEDS).orderBy("loaded_at", "batch_id")
    pairs = prints.withColumn("original_batch_id", F.first("batch_id").over(same)).where("batch_id != original_batch_id").select("batch_id", "original_batch_id")
    sides = pairs.select("batch_id", "original_batch_id", F.explode(F.create_map(F.col("batch_id"), F.lit(1), F.col("original_batch_id"), F.lit(-1))).alias("from", "sign"))
    differ = []
    for feed, df in feeds.items():
        # Few deliveries are compared, so their list goes to the rows: no other delivery's rows are moved.
        rows = df.withColumnRenamed("batch_id", "from").join(F.broadcast(sides), "from").select("batch_id", "sign", *_texts(feed))
        differ.append(rows.groupBy("batch_id", *staging_columns(feed)).agg(F.sum("sign").alias("surplus")).where("surplus != 0").select("batch_id"))
    return pairs.join(reduce(DataFrame.unionAll, differ).distinct(), "batch_id", "left_anti")


def withdraw_deliveries(spark: SparkSession, feeds: Feeds, store: WarehouseStore, withdrawn: DataFrame) -> Warehouse:
    """Take loaded deliveries whose rows an earlier delivery has too (batch_id) back out of the warehouse, in one commit.

    Their fact rows go. Customers whose last update may have come from them get the state that the remaining deliveries give them.
    Nothing else depends on them, since all they added first came with the earlier delivery. Of fact_sales only the months
    that held such rows are written anew.
    """
    version, live = store.latest()
    wh, token = store.warehouse(version, live), store.new_token(version + 1)
    seq = accepted_deliveries(wh).join(withdrawn, "batch_id", "left_anti").select("batch_id", "seq")

    touched = feeds.churn.join(withdrawn, "batch_id", "left_semi").select("customer_id").distinct()
    churn = conform_churn(feeds.churn.join(touched, "customer_id", "left_semi")).join(seq, "batch_id")
    sales = conform_sales(feeds.sales.join(touched, "customer_id", "left_semi")).join(seq, "batch_id")
    changes = customer_changes(churn, sales_by_customer_delivery(sales))
    new = {}
    for table, build in (("dim_customer", lambda none: build_dim_customer(none, changes)), ("fact_churn", lambda none: build_fact_churn(none, churn))):
        now = wh.stored(table)
        new[table] = [store.write(now.join(touched, "customer_id", "left_anti").unionByName(build(now.limit(0))), table, token)]

    new["fact_ab_test"] = [store.write(wh.stored("fact_ab_test").join(withdrawn, "batch_id", "left_anti"), "fact_ab_test", token)]
    months = {r.sale_month for r in wh.stored("fact_sales").join(withdrawn, "batch_id", "left_semi").select("sale_month").distinct().collect()}
    kept = [p for path in live.get("fact_sales", []) for month, p in store.months(path) if month not in months]
    left = wh.stored("fact_sales").where(F.col("sale_month").isin(*months)).join(withdrawn, "batch_id", "left_anti")
    new["fact_sales"] = [*kept, store.write(left, "fact_sales", token, partition_by=["sale_month"])]
    store.commit(version + 1, {**live, **new})
    return store.warehouse(version + 1, {**live, **new})


def withdraw_resent_deliveries(feeds: Feeds, wh: Warehouse, folder: str) -> DataFrame:
    """Withdraw every delivery that was sent twice from a copy of the warehouse under ``folder``.

    Returns per such delivery and month the sales and revenue taken out, and the revenue that the month has left.
    """
    spark = feeds.sales.sparkSession
    resent_deliveries(feeds, wh.load_log.select("batch_id", "loaded_at")).write.parquet(f"{folder}/resent")
    resent = spark.read.parquet(f"{folder}/resent")
    store = WarehouseStore(spark, f"{folder}/warehouse")
    store.commit(1, wh.paths)
    after = withdraw_deliveries(spark, feeds, store, resent.select("batch_id"))
    out = wh.stored("fact_sales").join(resent, "batch_id").groupBy("batch_id", "original_batch_id", "sale_month").agg(F.count("*").alias("sales_removed"), F.sum("revenue").alias("revenue_removed"))
    left = after.stored("fact_sales").groupBy("sale_month").agg(F.sum("revenue").alias("revenue_left"))
    month = F.concat_ws("-", F.floor(F.col("sale_month") / 100), F.lpad(F.pmod("sale_month", F.lit(100)).cast("string"), 2, "0"))
    return (out.join(left, "sale_month", "left")
            .select("batch_id", month.alias("year_month"), "original_batch_id", "sales_removed", F.col("revenue_removed").cast(MONEY_SUM).alias("revenue_removed"),
                    F.coalesce("revenue_left", F.lit(0)).cast(MONEY_SUM).alias("revenue_left")))
