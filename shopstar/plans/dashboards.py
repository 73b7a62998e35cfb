"""Datasets behind the churn and A/B dashboards, and further churn and revenue analytics.

Measure conventions follow the dashboards: a count of no rows is blank, so a
rate whose numerator count is 0 is NULL (not 0), and nothing is rounded.
Distinct-customer counts on fact_churn are plain counts, because the load keeps
one fact_churn row per customer.

``filters`` are those of ``slice_measures``, as set by a dashboard's slicers: {"region": ["East"],
"full_date": ("2025-01-01", None)}. Shares of all customers or users keep their whole under a date filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions import parse as P
from shopstar.plans.measures import filtered, filtered_days, split_dates
from shopstar.plans.reports import MONEY_SUM, churn_with_customer, sales_per_customer, sales_per_customer_month
from shopstar.sources.store import Warehouse

# Reference date of tenure-based views.
DEFAULT_AS_OF = "2026-01-01"
Z95 = 1.96


def churn_rate(churned: Column, customers: Column) -> Column:
    return P.blank_count_ratio(churned, customers)


def conversion_rate(conversions: Column, users: Column) -> Column:
    return P.blank_count_ratio(conversions, users)


def _customers() -> Column:
    return F.count(F.lit(1)).alias("customers")


def _churned() -> Column:
    return F.count_if("churn_flag").alias("churned")


def _churn_counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(_customers(), _churned())


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates side by side without a cross join: union, then one max per column."""
    cols: list[str] = []
    for p in parts:
        cols.extend(p.columns)
    padded = [p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]) for p in parts]
    u = padded[0]
    for p in padded[1:]:
        u = u.unionByName(p)
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    return u.agg(*[F.max(c).cast(types[c]).alias(c) for c in cols])


def churned_customer_ids(wh: Warehouse) -> DataFrame:
    return wh.fact_churn.where("churn_flag").select("customer_id")


def churned_sales_revenue(wh: Warehouse, churned: DataFrame) -> DataFrame:
    """Revenue per customer of the churned customers, given by their ids.

    Sales are aggregated per customer first, so a hot customer reaches the join as
    one row. An inner join on the (unique) churned ids keeps that order; a semi
    join would be pushed below the aggregation.
    """
    return sales_per_customer(wh).join(churned, "customer_id", "inner")


# ---------------------------------------------------------------------------
# Churn dashboard
# ---------------------------------------------------------------------------
def churn_kpi_cards(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Churn rate, total customers, churned customers and revenue of churned customers, in one row."""
    cut = filtered(wh, filters)
    counts = cut.fact_churn.agg(F.count(F.lit(1)).alias("total_customers"), _churned())
    revenue = churned_sales_revenue(cut, churned_customer_ids(wh)).agg(F.sum("revenue").cast(MONEY_SUM).alias("churned_revenue"))
    row = _one_row([counts, revenue])
    return row.select(churn_rate(F.col("churned"), F.col("total_customers")).alias("churn_rate"),
                      F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
                      F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
                      "churned_revenue")


#: Slicer choices with which the overview page opens.
OVERVIEW_SLICERS = {"region": ["North", "South"], "membership_status": ["Standard"], "full_date": ("2024-07-01", "2025-06-30")}


def churn_overview_page(wh: Warehouse, filters: dict | None = OVERVIEW_SLICERS) -> DataFrame:
    """All data of the churn overview: the cards, and the charts by membership, region and month, one row for each bar.

    Customers count in the month of their churn date, revenue of churned customers in that of the sale. Measures
    of no rows are NULL; labels for which all are NULL are left out, the cards never. Both facts are reduced to one row per region,
    membership and month before they are laid out for the visuals.
    """
    cut = filtered(wh, filters)
    who = wh.dim_customer.select("customer_id", "region", "membership_status")
    month = (F.floor(F.col("date_key") / 100)).cast("int").alias("month")
    keys = ["region", "membership_status", "month"]
    counts = cut.fact_churn.select("customer_id", "churn_flag", month).join(who, "customer_id").groupBy(*keys).agg(_customers(), _churned())
    sales = cut.fact_sales.groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))
    revenue = sales.join(churned_customer_ids(wh), "customer_id").join(who, "customer_id").groupBy(*keys).agg(F.sum("revenue").alias("revenue"))
    cells = counts.unionByName(revenue, allowMissingColumns=True)
    text = F.concat_ws("-", F.floor(F.col("month") / 100), F.lpad((F.col("month") % 100).cast("string"), 2, "0"))
    places = [("cards", F.lit("all")), ("membership", F.col("membership_status")), ("region", F.col("region")), ("month", F.when(F.col("month").isNotNull(), text))]
    laid_out = cells.select(F.explode(F.array(*(F.struct(F.lit(v).alias("visual"), label.alias("label")) for v, label in places))).alias("at"), "customers", "churned", "revenue").select("at.*", "customers", "churned", "revenue")
    cards = wh.fact_churn.sparkSession.createDataFrame([("cards", "all")], "visual string, label string")
    total = laid_out.unionByName(cards, allowMissingColumns=True).where("label is not null").groupBy("visual", "label").agg(
        F.nullif(F.sum("customers"), F.lit(0)).alias("customers"), F.nullif(F.sum("churned"), F.lit(0)).alias("churned"), F.sum("revenue").cast(MONEY_SUM).alias("churned_revenue"))
    return (total.where("visual = 'cards' or customers is not null or churned_revenue is not null")
            .select("visual", "label", "customers", "churned", P.ratio(F.col("churned"), F.col("customers")).alias("churn_rate"), "churned_revenue").orderBy("visual", "label"))


def churn_rate_by_month(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Churn counts and rate per year-month of the churn date, with churners' share of all customers."""
    dates, others = split_dates(filters)
    wh = filtered(wh, others)
    c = wh.fact_churn.join(F.broadcast(filtered_days(wh, dates)), "date_key", "left")
    g = _churn_counts(c.withColumn("year_month", P.year_month("full_date")), "year_month")
    # fact_churn holds one row per customer, so the months' counts and that of customers without a day asked for add up.
    everyone = F.sum("customers").over(Window.partitionBy())
    return g.withColumn("_all", everyone).where(F.col("year_month").isNotNull()).select(
        "year_month", "customers", "churned",
        churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate"),
        churn_rate(F.col("churned"), F.col("_all")).alias("share_of_all"),
    ).orderBy("year_month")


def churn_rate_by_segment(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Churn rate per membership status; segments without churn are absent, as on the bar chart."""
    wh = filtered(wh, filters)
    g = _churn_counts(wh.fact_churn.join(wh.dim_customer.select("customer_id", "membership_status"),
                                         "customer_id"), "membership_status")
    return g.select("membership_status", churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate")) \
        .where(F.col("churn_rate").isNotNull()).orderBy(F.desc("churn_rate"), "membership_status")


def slicer_values(wh: Warehouse) -> DataFrame:
    """Distinct non-NULL values of the dashboards' slicers, as stored."""
    cust = wh.dim_customer.select(F.expr(
        "stack(3, 'region', region, 'membership_status', membership_status, 'income_band', income_band)"
        " AS (slicer, value)"))
    exp = wh.dim_experiment.select(F.lit("experiment_name").alias("slicer"), F.col("experiment_name").alias("value"))
    dates = wh.dim_date.select(F.lit("date").alias("slicer"),
                               F.date_format("full_date", "yyyy-MM-dd").alias("value"))
    return cust.unionByName(exp).unionByName(dates).where(F.col("value").isNotNull()).distinct()


def segment_profile(wh: Warehouse, by: str = "region", filters: dict | None = None) -> DataFrame:
    """Churn rate and mean orders, spend, satisfaction and engagement per customer segment."""
    wh = filtered(wh, filters)
    g = churn_with_customer(wh).groupBy(by).agg(
        _customers(), _churned(),
        F.avg("num_orders").alias("avg_orders"),
        F.sum("total_spend").alias("spend"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
        F.avg(F.col("engagement_score").cast("double")).alias("avg_engagement"))
    out = g.select(
        by,
        churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate"),
        F.col("avg_orders").cast("double").alias("avg_orders"),
        P.ratio(F.col("spend"), F.col("rows")).alias("avg_spend"),
        "avg_satisfaction", "avg_engagement")
    measures = ["churn_rate", "avg_orders", "avg_spend", "avg_satisfaction", "avg_engagement"]
    return out.where(F.greatest(*[F.col(m).isNotNull() for m in measures]))


def churn_driver_scatter(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Per region, membership and income band: total spend, mean satisfaction, customers, churn rate."""
    wh = filtered(wh, filters)
    g = churn_with_customer(wh).groupBy("region", "membership_status", "income_band").agg(
        F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
        _customers(), _churned())
    return g.select("region", "membership_status", "income_band", "total_spend", "avg_satisfaction",
                    "customers", churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate"))


def churn_decomposition(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Churn rate at each level of region -> membership -> income band, with subtotals and grand total."""
    wh = filtered(wh, filters)
    g = churn_with_customer(wh).rollup("region", "membership_status", "income_band").agg(
        F.grouping_id().alias("_gid"),
        _customers(), _churned())
    level = (F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2)
             .otherwise(3).cast("int"))
    return g.select(level.alias("level"), "region", "membership_status", "income_band", "customers", "churned",
                    churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate")) \
        .where(F.col("customers") > 0)


def churn_key_influencers(wh: Warehouse, spend_bin: int = 100, engagement_bin: int = 10, filters: dict | None = None) -> DataFrame:
    """Rank attribute values and value bins by churn rate inside the value over the rate outside it.

    Numeric factors are cut into fixed-width bins (spend by 100, engagement by 10,
    a missing score as its own value). The ranking runs on the small aggregate of
    (factor, value) rows, never on customers.
    """
    wh = filtered(wh, filters)
    c = churn_with_customer(wh).select(
        "customer_id", "churn_flag", "membership_status", "region", "income_band",
        (F.floor(F.col("total_spend") / spend_bin) * spend_bin).cast("bigint").cast("string").alias("spend_bin"),
        F.coalesce((F.floor(F.col("engagement_score") / engagement_bin) * engagement_bin)
                   .cast("bigint").cast("string"), F.lit("missing")).alias("engagement_bin"))
    long = c.select("churn_flag", F.expr(
        "stack(5, 'membership_status', membership_status, 'region', region, 'income_band', income_band,"
        " 'spend_bin', spend_bin, 'engagement_bin', engagement_bin) AS (factor, value)"))
    g = long.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("customers"),
                                            F.count_if("churn_flag").alias("churned"))
    per_factor = Window.partitionBy("factor")
    g = g.withColumn("_n", F.sum("customers").over(per_factor)).withColumn("_c", F.sum("churned").over(per_factor))
    g = g.select(
        "factor", "value", "customers",
        P.ratio(F.col("churned"), F.col("customers")).alias("rate_in"),
        P.ratio(F.col("_c") - F.col("churned"), F.col("_n") - F.col("customers")).alias("rate_out"))
    g = g.withColumn("influence", F.when(F.col("rate_out") != 0, F.col("rate_in") / F.col("rate_out")))
    order = Window.orderBy(F.desc_nulls_last("influence"), "factor", "value")
    return g.withColumn("rank", F.row_number().over(order).cast("int"))


def churn_by_churn_date(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Churn counts per calendar day, reached through churn_date = full_date instead of the stored key."""
    wh = filtered(wh, filters, use_churn_date=True)
    d = F.broadcast(wh.dim_date.select("full_date"))
    c = wh.fact_churn.join(d, wh.fact_churn["churn_date"] == d["full_date"], "inner")
    g = _churn_counts(c, "full_date")
    return g.select("full_date", "customers", "churned",
                    churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate")).orderBy("full_date")


def customer_tenure_months(wh: Warehouse, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month boundaries crossed from first_seen_date to as_of, per customer."""
    return wh.dim_customer.select("customer_id", "first_seen_date",
                                  P.month_boundaries("first_seen_date", F.lit(as_of).cast("date"))
                                  .alias("tenure_months"))


def churn_rate_by_tenure(wh: Warehouse, as_of: str = DEFAULT_AS_OF, band_months: int = 6) -> DataFrame:
    """Churn rate per band of customer tenure (6 months wide by default)."""
    t = customer_tenure_months(wh, as_of).where(F.col("tenure_months").isNotNull()).select(
        "customer_id", (F.floor(F.col("tenure_months") / band_months) * band_months).cast("int").alias("tenure_band"))
    g = _churn_counts(wh.fact_churn.join(t, "customer_id"), "tenure_band")
    return g.select("tenure_band", "customers", "churned",
                    churn_rate(F.col("churned"), F.col("customers")).alias("churn_rate")).orderBy("tenure_band")


def churned_revenue_by_month(wh: Warehouse) -> DataFrame:
    """Revenue of customers now flagged as churned per month of sale, against all revenue of the month."""
    cm = sales_per_customer_month(wh)
    flagged = churned_customer_ids(wh).withColumn("_churned", F.lit(True))
    j = cm.join(flagged, "customer_id", "left")
    g = j.groupBy("year_month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum(F.when(F.col("_churned"), F.col("revenue"))).cast(MONEY_SUM).alias("churned_revenue"))
    return g.select("year_month", "total_revenue", "churned_revenue",
                    P.ratio(F.col("churned_revenue"), F.col("total_revenue")).alias("churned_share")) \
        .orderBy("year_month")


def default_summaries(wh: Warehouse) -> DataFrame:
    """The model's default totals and means over the three facts, in one row."""
    sales = wh.fact_sales.agg(
        F.sum("quantity").cast("bigint").alias("sales_quantity"),
        F.sum("revenue").cast(MONEY_SUM).alias("sales_revenue"),
        F.sum("cogs").cast(MONEY_SUM).alias("sales_cogs"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("sales_gross_profit"))
    churn = wh.fact_churn.agg(
        F.sum("total_spend").cast(MONEY_SUM).alias("churn_total_spend"),
        F.sum("num_orders").cast("bigint").alias("churn_num_orders"),
        F.avg(F.col("engagement_score").cast("double")).alias("avg_engagement"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"))
    ab = wh.fact_ab_test.agg(F.sum("revenue").cast(MONEY_SUM).alias("ab_revenue"))
    row = _one_row([sales, churn, ab])
    return row.select("sales_quantity", "sales_revenue", "sales_cogs", "sales_gross_profit", "churn_total_spend",
                      "churn_num_orders", "ab_revenue", "avg_engagement", "avg_satisfaction")


# ---------------------------------------------------------------------------
# A/B dashboard
# ---------------------------------------------------------------------------
def _ab(wh: Warehouse) -> DataFrame:
    return wh.fact_ab_test.join(wh.dim_experiment.select("experiment_id", "experiment_name"), "experiment_id")


def _user_rates(df: DataFrame, *keys) -> DataFrame:
    g = df.groupBy(*keys).agg(F.count_distinct("user_id").alias("users"),
                              F.count_if("converted").alias("conversions"),
                              F.count(F.lit(1)).alias("rows"))
    return g.withColumn("conversion_rate", conversion_rate(F.col("conversions"), F.col("users")))


def ab_user_conversion_rate(wh: Warehouse) -> DataFrame:
    """Distinct users, converted rows and per-user conversion rate per experiment."""
    g = _user_rates(_ab(wh), "experiment_name")
    return g.select("experiment_name", F.col("users").alias("test_users"), "conversions", "conversion_rate") \
        .orderBy("experiment_name")


def ab_matrix(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Per-user conversion rate with experiments as rows and control / treatment as columns."""
    wh = filtered(wh, filters)
    g = _user_rates(_ab(wh), "experiment_name", "group_name")
    return g.groupBy("experiment_name").pivot("group_name", ["control", "treatment"]) \
        .agg(F.first("conversion_rate")).orderBy("experiment_name")


def _lift(control: Column, treatment: Column) -> Column:
    """treatment - control with a blank side as 0; NULL when both are blank."""
    return F.when(control.isNull() & treatment.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(treatment, F.lit(0.0)) - F.coalesce(control, F.lit(0.0)))


def ab_lift_by_experiment(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Control and treatment conversion rates, absolute and relative lift per experiment."""
    # Each side fixes its own group, whatever group is asked for.
    wh = filtered(wh, filters, ignored=("group_name",))
    g = _user_rates(_ab(wh), "experiment_name", "group_name")
    w = g.groupBy("experiment_name").agg(
        F.max(F.when(F.col("group_name") == "control", F.col("conversion_rate"))).alias("control_rate"),
        F.max(F.when(F.col("group_name") == "treatment", F.col("conversion_rate"))).alias("treatment_rate"))
    w = w.withColumn("lift", _lift(F.col("control_rate"), F.col("treatment_rate")))
    w = w.withColumn("lift_pct", F.when(F.col("control_rate") != 0, F.col("lift") / F.col("control_rate")))
    vals = ["control_rate", "treatment_rate", "lift", "lift_pct"]
    return w.where(F.greatest(*[F.col(v).isNotNull() for v in vals])).orderBy("experiment_name")


def ab_conversion_trend(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Daily conversions and per-user rate per experiment and group, with the day's share of the group's users."""
    dates, others = split_dates(filters)
    wh = filtered(wh, others)
    ab = _ab(wh)
    totals = ab.groupBy("experiment_name", "group_name").agg(F.count_distinct("user_id").alias("_group_users"))
    daily = _user_rates(ab.join(F.broadcast(filtered_days(wh, dates)), "date_key"),
                        "experiment_name", "full_date", "group_name")
    j = daily.join(totals, ["experiment_name", "group_name"])
    return j.select("experiment_name", "full_date", "group_name", "conversions", "conversion_rate",
                    conversion_rate(F.col("conversions"), F.col("_group_users")).alias("share_of_group")) \
        .orderBy("experiment_name", "full_date", "group_name")


def _margin(p: Column, n: Column) -> Column:
    ok = p.isNotNull() & (p >= 0) & (p <= 1) & (n > 0)
    return F.when(ok, F.lit(Z95) * F.sqrt(p * (F.lit(1.0) - p) / n.cast("double")))


def ab_confidence_intervals(wh: Warehouse, filters: dict | None = None) -> DataFrame:
    """Per-user conversion rate with a 95% normal-approximation interval per experiment and group."""
    wh = filtered(wh, filters)
    ab = _ab(wh)
    g = ab.groupBy("experiment_name", "group_name").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if("converted").alias("conversions"),
        F.count_distinct("ab_test_id").alias("n"))
    g = g.withColumn("conversion_rate", conversion_rate(F.col("conversions"), F.col("users")))
    g = g.withColumn("ci_margin", _margin(F.col("conversion_rate"), F.col("n")))
    return g.select("experiment_name", "group_name", "conversion_rate", "n", "ci_margin",
                    (F.col("conversion_rate") - F.col("ci_margin")).alias("ci_lower"),
                    (F.col("conversion_rate") + F.col("ci_margin")).alias("ci_upper")) \
        .orderBy("experiment_name", "group_name")


def ab_lift_with_intervals(wh: Warehouse) -> DataFrame:
    """Row-based conversion per group, lift, its 95% margin and whether the lift clears it."""
    g = _ab(wh).groupBy("experiment_name").agg(
        F.count_if(F.col("group_name") == "control").alias("n_control"),
        F.count_if(F.col("group_name") == "treatment").alias("n_treatment"),
        F.count_if((F.col("group_name") == "control") & F.col("converted")).alias("c_control"),
        F.count_if((F.col("group_name") == "treatment") & F.col("converted")).alias("c_treatment"))
    g = g.where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    pc = F.col("c_control") / F.col("n_control")
    pt = F.col("c_treatment") / F.col("n_treatment")
    g = g.select("experiment_name", "n_control", "n_treatment", pc.alias("p_control"), pt.alias("p_treatment"))
    var = (F.col("p_control") * (1 - F.col("p_control")) / F.col("n_control")
           + F.col("p_treatment") * (1 - F.col("p_treatment")) / F.col("n_treatment"))
    g = g.withColumn("lift", F.col("p_treatment") - F.col("p_control")) \
         .withColumn("lift_margin", F.lit(Z95) * F.sqrt(var))
    return g.withColumn("significant", F.abs("lift") > F.col("lift_margin")).orderBy("experiment_name")



def experiment_revenue_per_user(wh: Warehouse) -> DataFrame:
    """A/B revenue per distinct user in each group, the difference and its 95% margin.

    Revenue is first summed per (experiment, group, user), then averaged over
    users with its sample variance; the margin is 1.96 * sqrt(var_t/n_t + var_c/n_c).
    Experiments missing a group are absent.
    """
    per_user = _ab(wh).groupBy("experiment_name", "group_name", "user_id").agg(
        F.sum(F.col("revenue").cast("double")).alias("rev"))
    g = per_user.groupBy("experiment_name").agg(
        F.count_if(F.col("group_name") == "control").alias("control_users"),
        F.count_if(F.col("group_name") == "treatment").alias("treatment_users"),
        F.avg(F.when(F.col("group_name") == "control", F.col("rev"))).alias("control_rpu"),
        F.avg(F.when(F.col("group_name") == "treatment", F.col("rev"))).alias("treatment_rpu"),
        F.var_samp(F.when(F.col("group_name") == "control", F.col("rev"))).alias("_vc"),
        F.var_samp(F.when(F.col("group_name") == "treatment", F.col("rev"))).alias("_vt"))
    g = g.where((F.col("control_users") > 0) & (F.col("treatment_users") > 0))
    margin = F.lit(Z95) * F.sqrt(F.col("_vc") / F.col("control_users") + F.col("_vt") / F.col("treatment_users"))
    return g.select("experiment_name", "control_users", "treatment_users", "control_rpu", "treatment_rpu",
                    (F.col("treatment_rpu") - F.col("control_rpu")).alias("rpu_lift"),
                    margin.alias("lift_margin")).orderBy("experiment_name")
