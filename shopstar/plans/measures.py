"""Measures and slicing: named aggregates evaluated by any attributes under filters.

A measure belongs to one fact and is built from partial aggregates plus a final
expression; derived measures combine other measures. ``slice_measures`` evaluates
measures the way a dashboard does:

* a filter on a dimension attribute reaches only the facts related to that
  dimension (a semi join on the fact's key); a filter on a fact column applies to
  that fact only; filters on different attributes are ANDed;
* grouping by a dimension attribute joins that dimension's key and attribute to the
  fact (dimensions are small next to facts); each fact is aggregated once and the
  per-fact aggregates are combined by a null-safe full join on the group keys, so
  raw facts are never joined to each other;
* a measure that overrides attributes (churned_customers overrides churn_flag, conversions
  overrides converted, control_conversion_rate also group_name) ignores filters and grouping
  on them and is joined back on the other keys;
* a count of no rows is blank (NULL), and rows whose measures are all NULL are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions import parse as P
from shopstar.sources.store import Warehouse

# fact -> dimension -> (fact column, dimension column)
RELATIONSHIPS: dict[str, dict[str, tuple[str, str]]] = {
    "fact_sales": {"dim_customer": ("customer_id", "customer_id"), "dim_product": ("product_id", "product_id"),
                   "dim_date": ("date_key", "date_key"), "dim_channel": ("channel_id", "channel_id")},
    "fact_churn": {"dim_customer": ("customer_id", "customer_id"), "dim_date": ("date_key", "date_key")},
    "fact_ab_test": {"dim_customer": ("user_id", "customer_id"), "dim_date": ("date_key", "date_key"),
                     "dim_experiment": ("experiment_id", "experiment_id")},
}
# The inactive alternative: churn date to calendar day (used with use_churn_date=True).
CHURN_DATE_RELATIONSHIP = ("churn_date", "full_date")

DIMENSION_ATTRIBUTES = {
    "dim_customer": ["region", "income_band", "membership_status", "first_seen_date", "is_churned"],
    "dim_product": ["category", "product_name"],
    "dim_date": ["full_date", "year", "quarter", "month", "month_name", "week", "day", "day_name", "is_weekend",
                 "year_month"],
    "dim_channel": ["channel_name"],
    "dim_experiment": ["experiment_name"],
}
FACT_ATTRIBUTES = {
    "fact_sales": ["quantity"],
    "fact_churn": ["churn_flag", "churn_date", "num_orders"],
    "fact_ab_test": ["group_name", "converted"],
}


def resolve(attr: str) -> tuple[str, str]:
    """'table.column' or a bare attribute name -> (table, column)."""
    if "." in attr:
        t, c = attr.split(".", 1)
        return t, c
    for t, cols in {**DIMENSION_ATTRIBUTES, **FACT_ATTRIBUTES}.items():
        if attr in cols:
            return t, attr
    raise ValueError(f"unknown attribute {attr!r}; qualify it as table.column")


@dataclass(frozen=True)
class Measure:
    name: str
    fact: str
    parts: dict[str, Callable[[], Column]]
    final: Callable[[Callable[[str], Column]], Column]
    override: tuple[tuple[str, object], ...] = ()
    # Reduces the filtered fact to rows of the given group keys and whatever columns the parts aggregate.
    prepare: Callable[[Warehouse, DataFrame, list[Column]], DataFrame] | None = None


@dataclass(frozen=True)
class Derived:
    name: str
    deps: tuple[str, ...]
    final: Callable[[Callable[[str], Column]], Column]


def _blank(c: Column) -> Column:
    return F.nullif(c, F.lit(0))


def _revenue_of_churned(wh: Warehouse, sales: DataFrame, keys: list[Column]) -> DataFrame:
    """Revenue per group and churned customer; a hot customer's sales are summed before they meet the join."""
    per_customer = sales.groupBy(*keys, F.col("customer_id").alias("_customer")).agg(F.sum("revenue").alias("_revenue"))
    return per_customer.join(wh.fact_churn.where("churn_flag").select(F.col("customer_id").alias("_customer")), "_customer")


def _ci_margin(m: Callable[[str], Column]) -> Column:
    p, n = m("conversion_rate"), m("ab_rows")
    ok = p.isNotNull() & (p >= 0) & (p <= 1) & (n > 0)
    return F.when(ok, F.lit(1.96) * F.sqrt(p * (F.lit(1.0) - p) / n.cast("double")))


def _quotient(name: str, part: str, whole: str) -> Derived:
    return Derived(name, (part, whole), lambda m: P.ratio(m(part), m(whole)))


def _test_group(group: str) -> list[Measure | Derived]:
    """Users, conversions and conversion rate of one test group, whatever group is filtered or grouped by."""
    own = ("fact_ab_test.group_name", group)
    return [Measure(f"{group}_users", "fact_ab_test", {"u": lambda: F.count_distinct("user_id")}, lambda p: _blank(p("u")), override=(own,)),
            Measure(f"{group}_conversions", "fact_ab_test", {"c": lambda: F.count(F.lit(1))}, lambda p: _blank(p("c")),
                    override=(own, ("fact_ab_test.converted", True))),
            _quotient(f"{group}_conversion_rate", f"{group}_conversions", f"{group}_users")]


def _measures() -> dict[str, Measure | Derived]:
    ms: list[Measure | Derived] = [
        Measure("total_customers", "fact_churn", {"n": lambda: F.count_distinct("customer_id")},
                lambda p: _blank(p("n"))),
        Measure("churned_customers", "fact_churn", {"c": lambda: F.count_distinct("customer_id")},
                lambda p: _blank(p("c")), override=(("fact_churn.churn_flag", True),)),
        Measure("active_customers", "fact_churn", {"a": lambda: F.count_distinct("customer_id")},
                lambda p: _blank(p("a")), override=(("fact_churn.churn_flag", False),)),
        _quotient("churn_rate", "churned_customers", "total_customers"),
        Measure("churned_revenue", "fact_sales", {"r": lambda: F.sum("_revenue")},
                lambda p: p("r"), prepare=_revenue_of_churned),
        Measure("avg_orders", "fact_churn", {"v": lambda: F.avg("num_orders")}, lambda p: p("v")),
        Measure("avg_spend", "fact_churn", {"s": lambda: F.sum("total_spend"), "n": lambda: F.count(F.lit(1))},
                lambda p: P.ratio(p("s"), p("n"))),
        Measure("avg_satisfaction", "fact_churn", {"v": lambda: F.avg(F.col("satisfaction_score").cast("double"))},
                lambda p: p("v")),
        Measure("avg_engagement", "fact_churn", {"v": lambda: F.avg(F.col("engagement_score").cast("double"))},
                lambda p: p("v")),
        Measure("test_users", "fact_ab_test", {"u": lambda: F.count_distinct("user_id")}, lambda p: _blank(p("u"))),
        Measure("conversions", "fact_ab_test", {"c": lambda: F.count(F.lit(1))}, lambda p: _blank(p("c")),
                override=(("fact_ab_test.converted", True),)),
        Measure("ab_rows", "fact_ab_test", {"n": lambda: F.count_distinct("ab_test_id")}, lambda p: _blank(p("n"))),
        _quotient("conversion_rate", "conversions", "test_users"),
        *_test_group("control"),
        *_test_group("treatment"),
        Derived("lift", ("control_conversion_rate", "treatment_conversion_rate"),
                lambda m: F.when(m("control_conversion_rate").isNull() & m("treatment_conversion_rate").isNull(),
                                 F.lit(None).cast("double"))
                .otherwise(F.coalesce(m("treatment_conversion_rate"), F.lit(0.0))
                           - F.coalesce(m("control_conversion_rate"), F.lit(0.0)))),
        Derived("lift_pct", ("lift", "control_conversion_rate"),
                lambda m: F.when(m("control_conversion_rate") != 0, m("lift") / m("control_conversion_rate"))),
        Derived("ci_margin", ("conversion_rate", "ab_rows"), _ci_margin),
        Derived("ci_upper", ("conversion_rate", "ci_margin"), lambda m: m("conversion_rate") + m("ci_margin")),
        Derived("ci_lower", ("conversion_rate", "ci_margin"), lambda m: m("conversion_rate") - m("ci_margin")),
    ]
    # The model's implicit column summaries (sums and means).
    for fact, col, fn in [("fact_sales", "quantity", "sum"), ("fact_sales", "revenue", "sum"),
                          ("fact_sales", "cogs", "sum"), ("fact_sales", "gross_profit", "sum"),
                          ("fact_churn", "total_spend", "sum"), ("fact_churn", "num_orders", "sum"),
                          ("fact_ab_test", "revenue", "sum")]:
        prefix = {"fact_sales": "sales", "fact_churn": "churn", "fact_ab_test": "ab"}[fact]
        ms.append(Measure(f"{prefix}_{col}", fact, {"s": (lambda c=col: F.sum(c))}, lambda p: p("s")))
    return {m.name: m for m in ms}


MEASURES = _measures()


@dataclass
class _Group:
    fact: str
    override: tuple[tuple[str, object], ...]
    prepare: Callable | None
    measures: list[Measure] = field(default_factory=list)


def _condition(col: Column, spec) -> Column:
    if isinstance(spec, tuple):
        lo, hi = spec
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        if hi is not None:
            cond = cond & (col <= F.lit(hi))
        return cond
    return col.isin(*list(spec))


def _dim(wh: Warehouse, table: str) -> DataFrame:
    d = wh.table(table)
    if table == "dim_date":
        d = d.withColumn("year_month", P.year_month("full_date")).withColumn("month_name", F.trim("month_name"))
    return d


def _month_bounds(spec) -> tuple[int | None, int | None]:
    """yyyymm bounds of a (low, high) date range, for pruning month partitions of fact_sales."""
    def month(v):
        if v is None:
            return None
        text = str(v)
        return int(text[0:4]) * 100 + int(text[5:7])
    return month(spec[0]), month(spec[1])


def _relationships(fact: str, use_churn_date: bool) -> dict[str, tuple[str, str]]:
    swapped = {"dim_date": CHURN_DATE_RELATIONSHIP} if use_churn_date and fact == "fact_churn" else {}
    return RELATIONSHIPS[fact] | swapped


def _filtered_fact(wh: Warehouse, name: str, filters: dict, use_churn_date: bool, ignored: set[tuple[str, str]]) -> DataFrame:
    """The stored rows of a fact that pass the filters which reach it, but for those on ignored (table, column) pairs."""
    fact, rels = wh.stored(name), _relationships(name, use_churn_date)
    if name == "fact_sales":
        # A date range on the calendar also bounds the stored sale_month partitions, which
        # lets the scan skip whole months instead of reading every file.
        for attr, spec in filters.items():
            if isinstance(spec, tuple) and resolve(attr) == ("dim_date", "full_date"):
                lo, hi = _month_bounds(spec)
                if lo is not None:
                    fact = fact.where(F.col("sale_month") >= lo)
                if hi is not None:
                    fact = fact.where(F.col("sale_month") <= hi)
    for attr, spec in filters.items():
        t, c = resolve(attr)
        if (t, c) in ignored:
            continue
        if t == name:
            fact = fact.where(_condition(F.col(c), spec))
        elif t in rels:
            fk, dk = rels[t]
            keys = _dim(wh, t).where(_condition(F.col(c), spec)).select(F.col(dk).alias("_fk"))
            fact = fact.join(keys, fact[fk] == keys["_fk"], "left_semi")
    return fact


def filtered(wh: Warehouse, filters: dict | None, use_churn_date: bool = False, ignored: tuple[str, ...] = ()) -> Warehouse:
    """The warehouse with its facts cut to the rows that the filters of ``slice_measures`` let through; dimensions stay whole.

    Counts of churned customers and of conversions would replace a filter on churn_flag or converted, which a cut fact cannot
    express: such filters raise a ValueError, and ``slice_measures`` takes them.
    """
    if not filters:
        return wh
    fixed = {("fact_churn", "churn_flag"), ("fact_ab_test", "converted")}
    if clash := [a for a in filters if resolve(a) in fixed]:
        raise ValueError(f"datasets cannot be filtered by {', '.join(clash)}; use slice_measures")
    skip = {resolve(a) for a in ignored}
    return replace(wh, tables=wh.tables | {f: _filtered_fact(wh, f, filters, use_churn_date, skip) for f in RELATIONSHIPS})


def filtered_days(wh: Warehouse, filters: dict) -> DataFrame:
    """date_key and full_date of the days that pass filters on the calendar."""
    days = _dim(wh, "dim_date")
    for attr, spec in filters.items():
        days = days.where(_condition(F.col(resolve(attr)[1]), spec))
    return days.select("date_key", "full_date")


def split_dates(filters: dict | None) -> tuple[dict, dict]:
    """The filters on the calendar, and all others."""
    dates = {a: s for a, s in (filters or {}).items() if resolve(a)[0] == "dim_date"}
    return dates, {a: s for a, s in (filters or {}).items() if a not in dates}


def _aggregate_group(wh: Warehouse, g: _Group, by: list[str], filters: dict, use_churn_date: bool) -> DataFrame:
    overridden, rels = _overridden(g), _relationships(g.fact, use_churn_date)
    fact = _filtered_fact(wh, g.fact, filters, use_churn_date, overridden)
    for attr, value in g.override:
        fact = fact.where(F.col(resolve(attr)[1]) == F.lit(value))
    keys_out = []
    joined: set[str] = set()
    for attr in by:
        t, c = resolve(attr)
        if (t, c) in overridden:
            continue
        if t == g.fact:
            keys_out.append(F.col(c).alias(c))
        elif t in rels:
            if t not in joined:
                fk, dk = rels[t]
                cols = [resolve(a)[1] for a in by if resolve(a)[0] == t]
                d = _dim(wh, t).select(F.col(dk).alias(f"_{t}_key"), *[F.col(x).alias(f"_{t}_{x}") for x in cols])
                fact = fact.join(d, fact[fk] == d[f"_{t}_key"], "left")
                joined.add(t)
            keys_out.append(F.col(f"_{t}_{c}").alias(c))
        else:
            raise ValueError(f"{g.fact} is not related to {t}; it cannot be sliced by {attr}")
    if g.prepare is not None:
        names = [resolve(a)[1] for a in by if resolve(a) not in overridden]
        fact, keys_out = g.prepare(wh, fact, keys_out), [F.col(c) for c in names]
    aggs = [fn().alias(f"{m.name}__{part}") for m in g.measures for part, fn in m.parts.items()]
    if not aggs:
        return fact.select(*keys_out).distinct()
    if keys_out:
        return fact.groupBy(*keys_out).agg(*aggs)
    return fact.agg(*aggs)


def _overridden(g: _Group) -> set[tuple[str, str]]:
    return {resolve(attr) for attr, _ in g.override}


def slice_measures(wh: Warehouse, measures: list[str | Measure | Derived], by: list[str] | None = None,
                   filters: dict | None = None, use_churn_date: bool = False) -> DataFrame:
    """Evaluate measures by attributes under filters; see the module docstring.

    ``filters`` maps an attribute to a list of allowed values or a (low, high)
    range (either end may be None), e.g. {"region": ["East"], "full_date": ("2025-01-01", None)}.
    Attributes may be qualified as table.column; result columns carry the column's name. ``measures`` are
    names of built-in measures or measures of the caller's own, which may build on built-in ones.
    """
    known = {**MEASURES, **{m.name: m for m in measures if not isinstance(m, str)}}
    measures = [m if isinstance(m, str) else m.name for m in measures]
    by = list(by or [])
    filters = dict(filters or {})
    needed: list[str] = []

    def need(name: str):
        if name in needed:
            return
        m = known[name]
        if isinstance(m, Derived):
            for d in m.deps:
                need(d)
        needed.append(name)

    for name in measures:
        need(name)
    groups: dict[tuple, _Group] = {}
    for name in needed:
        m = known[name]
        if isinstance(m, Measure):
            key = (m.fact, m.override, m.prepare)
            groups.setdefault(key, _Group(m.fact, m.override, m.prepare)).measures.append(m)
    attributes = [resolve(a) for a in by]
    partial = [g for g in groups.values() if _overridden(g) & set(attributes)]
    full = [g for g in groups.values() if g not in partial]
    if partial and not full:
        # Nothing else gives the rows of an attribute that all measures ignore.
        full = [_Group(partial[0].fact, (), None)]
    combined: DataFrame | None = None
    for g in full + partial:
        agg = _aggregate_group(wh, g, by, filters, use_churn_date)
        keys = [c for t, c in attributes if (t, c) not in _overridden(g)]
        if combined is None:
            combined = agg
            continue
        if not keys and by:
            combined = combined.join(F.broadcast(agg))  # one row
            continue
        if not keys:
            # Both sides are single rows of aggregates: line them up by position.
            combined = _side_by_side(combined, agg)
            continue
        r = agg.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                       *[c for c in agg.columns if c not in keys])
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            cond = c if cond is None else cond & c
        how = "left" if g in partial else "full_outer"
        j = combined.join(r, cond, how)
        if how == "full_outer":
            j = j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *[c for c in j.columns if c not in keys and not c.startswith("_r_")])
        else:
            j = j.drop(*[f"_r_{k}" for k in keys])
        combined = j

    values: dict[str, Column] = {}

    def value(name: str) -> Column:
        if name in values:
            return values[name]
        m = known[name]
        if isinstance(m, Derived):
            v = m.final(value)
        else:
            v = m.final(lambda part, _m=m: F.col(f"{_m.name}__{part}"))
        values[name] = v
        return v

    by = [c for _, c in attributes]
    out = combined.select(*[F.col(a) for a in by], *[value(n).alias(n) for n in measures])
    if measures:
        keep = F.lit(False)
        for n in measures:
            keep = keep | F.col(n).isNotNull()
        out = out.where(keep)
    return out.orderBy(*by) if by else out


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    cols = a.columns + [c for c in b.columns if c not in a.columns]
    pa = a.select(*[F.col(c) if c in a.columns else F.lit(None).alias(c) for c in cols])
    pb = b.select(*[F.col(c) if c in b.columns else F.lit(None).alias(c) for c in cols])
    types = {f.name: f.dataType for f in a.schema.fields + b.schema.fields}
    return pa.unionByName(pb, allowMissingColumns=True).agg(*[F.max(c).cast(types[c]).alias(c) for c in cols])


def measure_names() -> list[str]:
    return sorted(MEASURES)

