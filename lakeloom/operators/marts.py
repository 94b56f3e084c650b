"""Sales mart: consolidated orders with global keys, dimensions, fact and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import date_key, utc_date, utc_month


def consolidate(live: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live orders with customer_unified_id and product_unified_id added by left joins on
    (source, id): no order is dropped or repeated because both sides are unique per key.
    Join strategy is left to the optimizer: a small side is broadcast by its measured
    size, a large one is shuffled with skew splitting for hot customers."""
    lk = links.select(F.col("source"), F.col("source_id").alias("source_customer_id"), "customer_unified_id")
    cat = catalog.select("source", F.col("code").alias("product_code"), "product_unified_id")
    return live.join(lk, ["source", "source_customer_id"], "left").join(cat, ["source", "product_code"], "left").select(
        *live.columns, "customer_unified_id", "product_unified_id"
    )


def with_products(live: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live orders with product_unified_id, for reports that need no customers."""
    cat = catalog.select("source", F.col("code").alias("product_code"), "product_unified_id")
    return live.join(cat, ["source", "product_code"], "left")


def customer_dimension(links: DataFrame, contacts: DataFrame, crm_latest: DataFrame) -> DataFrame:
    """One row per unified customer: membership, smallest contact keys and the CRM profile
    of its most recently updated CRM record."""
    crm = crm_latest.select(F.lit("crm").alias("source"), F.col("crm_id").alias("source_id"),
                            "segment", "city", "age", "updated_at")
    rows = links.join(contacts, ["source", "source_id"]).join(crm, ["source", "source_id"], "left")
    is_crm = F.col("source") == "crm"
    pick = F.when(is_crm, F.struct(F.col("updated_at"), -F.col("source_id")))
    return rows.groupBy("customer_unified_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max(is_crm).alias("in_crm"),
        F.max(F.col("source") == "shop_a").alias("in_shop_a"),
        F.max(F.col("source") == "shop_b").alias("in_shop_b"),
        F.min("email_norm").alias("email_norm"),
        F.min("phone_norm").alias("phone_norm"),
        F.max_by(F.struct("segment", "city", "age"), pick).alias("_crm"),
    ).select("customer_unified_id", "n_records", "in_crm", "in_shop_a", "in_shop_b", "email_norm", "phone_norm",
             F.col("_crm.segment").alias("crm_segment"), F.col("_crm.city").alias("crm_city"),
             F.col("_crm.age").alias("crm_age"))


def date_dimension(live: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last UTC order date. The day list is
    generated from the two bounds, so its size follows the date span, not the data."""
    days = live.where(F.col("ordered_at").isNotNull()).agg(
        F.min(utc_date("ordered_at")).alias("lo"), F.max(utc_date("ordered_at")).alias("hi")
    ).where(F.col("lo").isNotNull())
    d = days.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return d.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("iso_week"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def sales_fact(consolidated: DataFrame, *more: str | Column) -> DataFrame:
    """The fact columns of each order, and ``more``."""
    return consolidated.select(
        "source", "order_id",
        F.when(F.col("ordered_at").isNotNull(), date_key(utc_date("ordered_at"))).alias("date_key"),
        "customer_unified_id", "product_unified_id", "quantity", "net_amount", *more,
    )


def load_effects(versions: DataFrame) -> DataFrame:
    """What the load of each day does to the fact: orders added to, removed from and changed on every order date.

    ``versions`` are the changes of orders with their fact columns, ``op``, ``change_seq`` and ``load_date``. An order stands as
    its greatest change so far says, so a late change that was overtaken has no effect. An order that moves to
    another date leaves one and joins the other."""
    fields = ["date_key", "customer_unified_id", "product_unified_id", "quantity", "net_amount"]
    daily = versions.groupBy("source", "order_id", "load_date").agg(F.max(F.struct("change_seq", "op", *fields)).alias("last"))
    loads = Window.partitionBy("source", "order_id").orderBy("load_date")
    stands = F.max("last").over(loads.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = daily.select("source", "order_id", "load_date", stands.alias("s"))
    states = states.select("source", "order_id", "load_date", F.when(F.col("s.op") == "upsert", F.struct(*[F.col(f"s.{f}") for f in fields])).alias("now"))
    states = states.withColumn("was", F.lag("now").over(loads)).where("load_date is not null and not (now <=> was)")
    stays = F.col("now").isNotNull() & F.col("was").isNotNull() & F.col("now.date_key").eqNullSafe(F.col("was.date_key"))
    effects = F.when(stays, F.array(F.struct(F.col("now.date_key").alias("date_key"), F.lit("changed").alias("effect")))).otherwise(F.array_compact(F.array(
        F.when(F.col("now").isNotNull(), F.struct(F.col("now.date_key").alias("date_key"), F.lit("added").alias("effect"))),
        F.when(F.col("was").isNotNull(), F.struct(F.col("was.date_key").alias("date_key"), F.lit("removed").alias("effect"))))))
    return states.select("load_date", F.inline(effects)).groupBy("load_date", "date_key").agg(
        *[F.count_if(F.col("effect") == e).alias(f"n_{e}") for e in ("added", "changed", "removed")])


def spend_summary(consolidated: DataFrame) -> DataFrame:
    c = consolidated.where(F.col("customer_unified_id").isNotNull())
    return c.groupBy("customer_unified_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("total_net_amount"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.countDistinct("source").cast("int").alias("n_sources"),
    )


def customer_360(dimension: DataFrame, spend: DataFrame) -> DataFrame:
    return dimension.join(spend, "customer_unified_id", "left").select(
        "customer_unified_id", "in_crm", "in_shop_a", "in_shop_b", "email_norm", "crm_segment", "crm_city", "crm_age",
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce("total_net_amount", F.lit(0.0)).alias("total_net_amount"),
        "last_order_at",
    )


def rolling_spend(consolidated: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day spend per customer on each day they ordered. Orders are
    reduced to one row per (customer, day) before the window, so a busy customer's
    window holds at most one row per calendar day."""
    c = consolidated.where(F.col("customer_unified_id").isNotNull() & F.col("ordered_at").isNotNull())
    daily = c.groupBy("customer_unified_id", utc_date("ordered_at").alias("day")).agg(
        F.sum(F.coalesce("net_amount", F.lit(0.0))).alias("day_amount"),
        F.count(F.lit(1)).alias("day_orders"),
    )
    w = Window.partitionBy("customer_unified_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_30d_amount", F.sum("day_amount").over(w))


def top_products(consolidated: DataFrame, k: int = 10) -> DataFrame:
    c = consolidated.where(F.col("product_unified_id").isNotNull() & F.col("ordered_at").isNotNull()
                           & F.col("net_amount").isNotNull())
    per = c.groupBy(utc_month("ordered_at").alias("month"), "product_unified_id").agg(
        F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("n_orders")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_unified_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "product_unified_id", "revenue", "n_orders"
    )


def monthly_channel_revenue(live: DataFrame) -> DataFrame:
    g = live.where(F.col("ordered_at").isNotNull()).withColumn("month", utc_month("ordered_at"))
    agg = g.rollup("month", "source", "channel").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("revenue"),
        F.grouping_id().alias("_gid"),
    ).where(F.col("_gid") != 7)
    level = F.when(F.col("_gid") == 0, "channel").when(F.col("_gid") == 1, "source").otherwise("month")
    return agg.select(level.alias("level"), "month", "source", "channel", "n_orders", "revenue")


def segment_revenue(consolidated: DataFrame, links: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the CRM segment that each customer had when ordering.

    The versions of all contacts of a customer form one timeline without overlaps, the smaller
    crm_id first where two begin at once. So each order meets at most one version."""
    contacts = links.where(F.col("source") == "crm").select(F.col("source_id").alias("crm_id"), F.col("customer_unified_id").alias("customer"))
    versions = history.join(contacts, "crm_id").groupBy("customer", "valid_from").agg(F.min_by(F.struct("segment"), "crm_id").alias("version"))
    until = F.lead("valid_from").over(Window.partitionBy("customer").orderBy("valid_from"))
    versions = versions.select("customer", "valid_from", until.alias("valid_until"), "version.segment")
    orders = consolidated.where(F.col("ordered_at").isNotNull()).select("ordered_at", "net_amount", "customer_unified_id")
    held = (
        (F.col("customer_unified_id") == F.col("customer")) & (F.col("valid_from") <= F.col("ordered_at"))
        & (F.col("valid_until").isNull() | (F.col("ordered_at") < F.col("valid_until")))
    )
    return orders.join(versions, held, "left").groupBy(utc_month("ordered_at").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("revenue"))


def cohorts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, revenue and retention by month of first order, CRM segment and months since.

    Everything up to the month of a customer is grouped by customer, so tables stored by customer are read in place."""
    month = F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1
    orders = fact.where("customer_unified_id is not null and date_key is not null").select("customer_unified_id", "net_amount", month.alias("month"))
    monthly = orders.groupBy("customer_unified_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_unified_id"))
    placed = monthly.withColumn("first", first).join(customers.select("customer_unified_id", "crm_segment").hint("merge"), "customer_unified_id")
    found = placed.groupBy("first", "crm_segment", (F.col("month") - F.col("first")).cast("int").alias("month_no")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n").alias("n_orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    whole = F.max(F.when(F.col("month_no") == 0, F.col("n_customers"))).over(Window.partitionBy("first", "crm_segment"))
    return found.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"), "crm_segment", "month_no",
        "n_customers", "n_orders", "revenue", (F.col("n_customers") / whole).alias("retention"))


def daily_active_customers(consolidated: DataFrame) -> DataFrame:
    """Orders and distinct customers per UTC day. Orders are reduced to (day, customer) pairs
    first, so a busy customer or day is combined before it is counted."""
    c = consolidated.where(F.col("customer_unified_id").isNotNull() & F.col("ordered_at").isNotNull())
    pairs = c.groupBy(utc_date("ordered_at").alias("day"), "customer_unified_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("day").agg(F.sum("n").alias("n_orders"), F.count(F.lit(1)).alias("approx_customers"))


def cross_source_overlap(links: DataFrame) -> DataFrame:
    per = links.groupBy("customer_unified_id").agg(
        F.concat_ws("+", F.array_sort(F.collect_set("source"))).alias("sources"),
        F.count(F.lit(1)).alias("n"),
    )
    return per.groupBy("sources").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n").alias("n_records")
    ).select("sources", (F.size(F.split("sources", r"\+"))).cast("int").alias("n_sources"), "n_customers", "n_records")


def orphan_references(live: DataFrame, products_a: DataFrame, customers_a: DataFrame,
                      products_b: DataFrame, customers_b: DataFrame) -> DataFrame:
    prods = products_a.select(F.lit("shop_a").alias("source"), F.col("product_code").alias("_p")).unionByName(
        products_b.select(F.lit("shop_b").alias("source"), F.col("sku").alias("_p"))).distinct()
    custs = customers_a.select(F.lit("shop_a").alias("source"), F.col("cust_no").alias("_c")).unionByName(
        customers_b.select(F.lit("shop_b").alias("source"), F.col("id").alias("_c"))).distinct()
    j = (live.join(prods.withColumn("_hp", F.lit(True)), (live["source"] == prods["source"]) & (live["product_code"] == prods["_p"]), "left")
         .drop(prods["source"])
         .join(custs.withColumn("_hc", F.lit(True)), (live["source"] == custs["source"]) & (live["source_customer_id"] == custs["_c"]), "left")
         .drop(custs["source"]))
    mp = F.col("_hp").isNull()
    mc = F.col("_hc").isNull()
    return j.where(mp | mc).select("source", "order_id", "product_code", "source_customer_id",
                                   mp.alias("missing_product"), mc.alias("missing_customer"))
