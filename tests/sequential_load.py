"""A literal, one-delivery-at-a-time load in plain Python, used to check the Spark load.

It follows the load rules row by row with dictionaries and lists, so it shares
no code and no formulation with the grouped Spark version.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SALES = ["order_id", "customer_id", "product_id", "channel", "order_date", "category", "product_name",
         "region", "quantity", "unit_price", "revenue", "cost", "gross_profit"]
CHURN = ["customer_id", "region", "income_band", "membership_status", "total_spend", "num_orders",
         "last_order_date", "days_since_last_order", "engagement_score", "churn_flag", "churn_date"]
AB = ["user_id", "experiment_name", "group", "converted", "conversion_date", "revenue", "page_views",
      "time_on_site_secs"]
WIDTH = {"channel": 50, "category": 50, "region": 50, "product_name": 100, "experiment_name": 100,
         "churn_flag": 10, "converted": 10}
LO, HI = dt.date(2020, 1, 1), dt.date(2030, 12, 31)


def blank(v) -> bool:
    return v is None or v == ""


def as_date(v):
    if blank(v) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[0:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def as_int(v):
    if blank(v) or not re.fullmatch(r"-?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def dec_ok(v) -> bool:
    return not blank(v) and re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]+)?", v) is not None


def as_money(v):
    if not dec_ok(v):
        return None
    try:
        return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def rules_of(feed: str, row: dict, has_sale: bool, dup: bool) -> set[str]:
    cols = {"sales": SALES, "churn": CHURN, "ab_test": AB}[feed]
    broken = set()
    if any(not blank(row[c]) and len(row[c]) > WIDTH.get(c, 20) for c in cols if row[c] is not None):
        broken.add("too_long")
    required = {"sales": ["customer_id", "product_id", "order_date", "category", "product_name", "region",
                          "quantity", "revenue", "gross_profit"],
                "churn": ["customer_id", "region", "income_band", "membership_status", "total_spend",
                          "num_orders"],
                "ab_test": ["user_id", "experiment_name", "group"]}[feed]
    if any(blank(row[c]) for c in required):
        broken.add("missing")
    dates = {"sales": ["order_date"], "churn": ["last_order_date", "churn_date"],
             "ab_test": ["conversion_date"]}[feed]
    ints = {"sales": ["quantity"], "churn": ["num_orders"], "ab_test": []}[feed]
    decs = {"sales": ["revenue", "cost", "gross_profit"], "churn": ["total_spend", "engagement_score"],
            "ab_test": ["revenue"]}[feed]
    if (any(not blank(row[c]) and as_date(row[c]) is None for c in dates)
            or any(not blank(row[c]) and as_int(row[c]) is None for c in ints)
            or any(not blank(row[c]) and not dec_ok(row[c]) for c in decs)):
        broken.add("bad_type")
    out = False
    for c in {"sales": ["order_date"], "churn": ["churn_date"], "ab_test": ["conversion_date"]}[feed]:
        d = as_date(row[c])
        if d is not None and not (LO <= d <= HI):
            out = True
    if feed == "sales":
        q, r = as_int(row["quantity"]), as_money(row["revenue"])
        out = out or (q is not None and q <= 0) or (r is not None and r < 0)
    if feed == "churn":
        s = as_money(row["total_spend"])
        e = Decimal(row["engagement_score"]) if dec_ok(row["engagement_score"]) else None
        out = out or (s is not None and s < 0) or (e is not None and e >= 1000)
    if out:
        broken.add("out_of_range")
    if feed == "churn":
        if ((not blank(row["income_band"]) and row["income_band"] not in ("Low", "Medium", "High", "Unknown"))
                or (not blank(row["membership_status"])
                    and row["membership_status"] not in ("Standard", "Premium"))):
            broken.add("bad_value")
        if dup:
            broken.add("duplicate_key")
        if blank(row["last_order_date"]) and not has_sale:
            broken.add("no_first_seen")
    if feed == "ab_test" and not blank(row["group"]) and row["group"] not in ("control", "treatment"):
        broken.add("bad_value")
    return broken


def load(sales_rows: list[dict], churn_rows: list[dict], ab_rows: list[dict]) -> dict:
    """Apply the deliveries in (loaded_at, batch_id) order; return tables, log and rule counts."""
    batches = {}
    for feed_rows in (sales_rows, churn_rows, ab_rows):
        for r in feed_rows:
            batches.setdefault(r["batch_id"], r["loaded_at"])
            batches[r["batch_id"]] = min(batches[r["batch_id"]], r["loaded_at"])
    order = sorted(batches, key=lambda b: (batches[b], b))
    by_batch = {b: {"sales": [], "churn": [], "ab_test": []} for b in order}
    for r in sales_rows:
        by_batch[r["batch_id"]]["sales"].append(r)
    for r in churn_rows:
        by_batch[r["batch_id"]]["churn"].append(r)
    for r in ab_rows:
        by_batch[r["batch_id"]]["ab_test"].append(r)

    channels = {"online": 1, "store": 2, "mobile": 3}
    experiments: dict[str, int] = {}
    products: dict[str, tuple] = {}
    customers: dict[str, dict] = {}
    fact_churn: dict[str, dict] = {}
    fact_sales: list[tuple] = []
    fact_ab: list[tuple] = []
    log = []
    violations: dict[tuple, int] = {}

    for b in order:
        d = by_batch[b]
        loaded_at = batches[b]
        sale_customers = {r["customer_id"] for r in d["sales"] if not blank(r["customer_id"])}
        counts: dict[str, int] = {}
        for r in d["churn"]:
            if not blank(r["customer_id"]):
                counts[r["customer_id"]] = counts.get(r["customer_id"], 0) + 1
        bad = 0
        for feed in ("sales", "churn", "ab_test"):
            for r in d[feed]:
                dup = feed == "churn" and not blank(r["customer_id"]) and counts[r["customer_id"]] > 1
                has_sale = feed == "churn" and r["customer_id"] in sale_customers
                broken = rules_of(feed, r, has_sale, dup)
                for rule in broken:
                    violations[(b, feed, rule)] = violations.get((b, feed, rule), 0) + 1
                bad += 1 if broken else 0
        entry = {"batch_id": b, "loaded_at": loaded_at, "sales_rows": len(d["sales"]),
                 "churn_rows": len(d["churn"]), "ab_rows": len(d["ab_test"]), "violating_rows": bad}
        if bad:
            log.append({**entry, "status": "rejected", "sales_added": 0, "ab_added": 0})
            continue
        sales = d["sales"]
        # Channels and experiments: new names in ascending order.
        for name in sorted({r["channel"] for r in sales if not blank(r["channel"])} - set(channels)):
            channels[name] = max(channels.values()) + 1
        for name in sorted({r["experiment_name"] for r in d["ab_test"]} - set(experiments)):
            experiments[name] = max(experiments.values(), default=0) + 1
        # Products: earliest sale, then smallest category and name.
        for r in sorted(sales, key=lambda r: (as_date(r["order_date"]), r["category"], r["product_name"])):
            if r["product_id"] not in products:
                products[r["product_id"]] = (r["category"], r["product_name"], loaded_at)
        # Sales per customer in this delivery.
        first: dict[str, tuple] = {}
        last: dict[str, dt.date] = {}
        for r in sales:
            key = (as_date(r["order_date"]), r["region"])
            c = r["customer_id"]
            first[c] = min(first.get(c, key), key)
            last[c] = max(last.get(c, key[0]), key[0])
        # Churn upsert.
        for r in d["churn"]:
            c = r["customer_id"]
            attrs = {"region": r["region"], "income_band": r["income_band"],
                     "membership_status": r["membership_status"], "is_churned": r["churn_flag"] == "1",
                     "last_purchase_date": last.get(c), "updated_at": loaded_at}
            if c in customers:
                customers[c].update(attrs)
            else:
                fs = first[c][0] if c in first else as_date(r["last_order_date"])
                customers[c] = {"customer_name": None, "first_seen_date": fs, "created_at": loaded_at, **attrs}
            cd = as_date(r["churn_date"])
            old = fact_churn.get(c, {})
            fact_churn[c] = {
                "churn_flag": r["churn_flag"] == "1", "churn_date": cd,
                "date_key": cd.year * 10000 + cd.month * 100 + cd.day if cd else None,
                "total_spend": as_money(r["total_spend"]), "num_orders": as_int(r["num_orders"]),
                "engagement_score": as_money(r["engagement_score"]),
                "satisfaction_score": old.get("satisfaction_score"),
                "annual_income_usd": old.get("annual_income_usd"),
                "last_order_date": as_date(r["last_order_date"])}
        # Sales-only customers.
        for c, (fd, region) in first.items():
            if c not in customers:
                customers[c] = {"customer_name": None, "region": region, "income_band": "Unknown",
                                "membership_status": "Standard", "first_seen_date": fd,
                                "last_purchase_date": last[c], "is_churned": False,
                                "created_at": loaded_at, "updated_at": loaded_at}
        added_sales = 0
        for r in sales:
            if blank(r["channel"]):
                continue
            od = as_date(r["order_date"])
            fact_sales.append((r["customer_id"], r["product_id"], od.year * 10000 + od.month * 100 + od.day,
                               channels[r["channel"]], as_int(r["quantity"]), as_money(r["revenue"]),
                               as_money(r["cost"]), as_money(r["gross_profit"])))
            added_sales += 1
        added_ab = 0
        for r in d["ab_test"]:
            if r["user_id"] not in customers:
                continue
            cd = as_date(r["conversion_date"])
            rev = as_money(r["revenue"])
            fact_ab.append((r["user_id"], experiments[r["experiment_name"]], r["group"], r["converted"] == "1",
                            cd.year * 10000 + cd.month * 100 + cd.day if cd else None,
                            rev if rev is not None else Decimal("0.00")))
            added_ab += 1
        log.append({**entry, "status": "loaded", "sales_added": added_sales, "ab_added": added_ab})

    return {"channels": channels, "experiments": experiments, "products": products, "customers": customers,
            "fact_churn": fact_churn, "fact_sales": fact_sales, "fact_ab_test": fact_ab, "log": log,
            "violations": violations}
