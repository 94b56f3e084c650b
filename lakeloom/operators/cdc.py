"""Change-data-capture logs of the two shops: replay removal, a common change schema and
folding into current state.

Folding uses a max-by aggregate per key instead of a ranking window: it is combined
map-side, so a key with many changes never needs all of them in one task, and replayed
changes (equal commit order) collapse by themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import parse_utc_instant

UPSERT, DELETE = "upsert", "delete"
SHOP_A_OPS = {"r": UPSERT, "c": UPSERT, "u": UPSERT, "d": DELETE}
SHOP_B_OPS = {"INSERT": UPSERT, "UPDATE": UPSERT, "DELETE": DELETE}

ROW_FIELDS = ("source_customer_id", "product_code", "ordered_at", "net_amount", "quantity", "channel", "status")
CHANGE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source_customer_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("net_amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
])
LIVE_COLUMNS = ["source", "order_id", "source_customer_id", "product_code", "ordered_at", "net_amount",
                "quantity", "channel", "status", "changed_at"]


def _map_op(c: Column, mapping: dict[str, str]) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, v) if out is None else out.when(c == k, v)
    return out


def shop_a_ordered_at(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fffffff]`` truncated to microseconds, as a UTC instant."""
    m = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$"
    base = F.regexp_extract(c, m, 1)
    frac = F.rpad(F.substring(F.regexp_extract(c, m, 3), 1, 6), 6, "0")
    return F.when(c.rlike(m), parse_utc_instant(F.concat(base, F.lit("."), frac), "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def clean_channel(c: Column) -> Column:
    return F.lower(F.trim(c))


def standardize_shop_a(changes: DataFrame) -> DataFrame:
    """Shop A change rows in the common change schema; row fields null for deletes."""
    op = _map_op(F.col("op"), SHOP_A_OPS)
    up = op == UPSERT
    return changes.select(
        F.lit("shop_a").alias("source"),
        F.col("lsn").alias("change_seq"),
        op.alias("op"),
        F.col("order_id"),
        F.timestamp_millis("ts_ms").alias("committed_at"),
        F.col("ingested_at").alias("arrived_at"),
        F.when(up, F.col("after.cust_no")).alias("source_customer_id"),
        F.when(up, F.col("after.product_code")).alias("product_code"),
        F.when(up, shop_a_ordered_at(F.col("after.ordered_at"))).alias("ordered_at"),
        F.when(up, F.col("after.amount")).alias("net_amount"),
        F.when(up, F.col("after.quantity")).alias("quantity"),
        F.when(up, clean_channel(F.col("after.channel"))).alias("channel"),
        F.when(up, F.col("after.status")).alias("status"),
    )


def standardize_shop_b(changes: DataFrame) -> DataFrame:
    """Shop B change rows in the common change schema; row fields null for deletes."""
    op = _map_op(F.col("action"), SHOP_B_OPS)
    up = op == UPSERT
    return changes.select(
        F.lit("shop_b").alias("source"),
        F.col("change_id").alias("change_seq"),
        op.alias("op"),
        F.col("id").alias("order_id"),
        F.col("committed_at"),
        F.col("received_at").alias("arrived_at"),
        F.when(up, F.col("customer_id")).alias("source_customer_id"),
        F.when(up, F.col("sku")).alias("product_code"),
        F.when(up, parse_utc_instant(F.col("created"), "dd/MM/yyyy HH:mm")).alias("ordered_at"),
        F.when(up, F.col("total_cents") / F.lit(100.0)).alias("net_amount"),
        F.when(up, F.col("qty")).alias("quantity"),
        F.when(up, clean_channel(F.col("sales_channel"))).alias("channel"),
        F.when(up, F.col("state")).alias("status"),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per (source, change_seq): replays are identical rows."""
    return changes.dropDuplicates(["source", "change_seq"])


def fold_latest(changes: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The change with the greatest ``order`` per key, all columns kept (tombstones too)."""
    others = [c for c in changes.columns if c not in keys]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
        .select(*keys, "_last.*")
    )


def current_state(changes: DataFrame) -> DataFrame:
    """Folded standardized changes: one row per (source, order_id) with its last op."""
    return fold_latest(changes, ["source", "order_id"], "change_seq")


def merge_changes(changes: DataFrame) -> DataFrame:
    """The last change of every order, deletes included, and in ``n_changes`` how many were merged into it."""
    key = ["source", "order_id"]
    others = [c for c in changes.columns if c not in (*key, "n_changes")]
    last = changes.groupBy(*key).agg(F.max_by(F.struct(*others), F.col("change_seq")).alias("_last"), F.sum("n_changes").alias("n_changes"))
    return last.select(*key, "_last.*", "n_changes").select(*changes.columns)


def status_history(changes: DataFrame) -> DataFrame:
    """One interval per status that an order held, numbered from 1.

    Changes count in commit order, whatever their times, and replays count once. An upsert that
    repeats the status just before it goes on with its interval; a delete ends the open one.
    ``ended_by`` is ``status`` or ``delete``, and null while the interval is open."""
    in_order = Window.partitionBy("source", "order_id").orderBy("change_seq")
    upsert = F.col("op") == UPSERT
    goes_on = upsert & F.lag(upsert, 1, False).over(in_order) & F.col("status").eqNullSafe(F.lag("status").over(in_order))
    bounds = distinct_changes(changes).withColumn("goes_on", goes_on).where(~F.col("goes_on"))
    next_op = F.lead("op").over(in_order)
    rows = bounds.select(
        "source", "order_id", "op", F.count_if(upsert).over(in_order).cast("int").alias("interval_no"), "status",
        F.col("committed_at").alias("valid_from"), F.lead("committed_at").over(in_order).alias("valid_to"),
        F.when(next_op == UPSERT, "status").when(next_op == DELETE, "delete").alias("ended_by"),
    )
    return rows.where(upsert).drop("op")


def live_orders(state: DataFrame) -> DataFrame:
    """Live rows of a folded state, in the common order schema."""
    return state.where(F.col("op") == UPSERT).select(
        *[F.col(c) for c in LIVE_COLUMNS if c != "changed_at"], F.col("committed_at").alias("changed_at")
    ).select(*LIVE_COLUMNS)


def shop_a_current(changes: DataFrame) -> DataFrame:
    """Current shop A orders with the after-image fields as stored."""
    last = fold_latest(changes.select("order_id", "lsn", "op", "ts_ms", "after"), ["order_id"], "lsn")
    return last.where(F.col("op") != "d").select(
        "order_id", "after.cust_no", "after.product_code", "after.ordered_at", "after.amount",
        "after.quantity", "after.channel", "after.status",
        F.col("lsn").alias("last_lsn"), F.timestamp_millis("ts_ms").alias("changed_at"),
    )


def shop_b_current(changes: DataFrame) -> DataFrame:
    """Current shop B sales with the fields as stored."""
    cols = ["customer_id", "sku", "created", "total_cents", "qty", "sales_channel", "state", "action", "committed_at", "change_id"]
    last = fold_latest(changes.select("id", *cols), ["id"], "change_id")
    return last.where(F.col("action") != "DELETE").select(
        "id", "customer_id", "sku", "created", "total_cents", "qty", "sales_channel", "state",
        F.col("change_id").alias("last_change_id"), F.col("committed_at").alias("changed_at"),
    )


def arrival_lag(changes: DataFrame, late_seconds: int = 3600, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-lag percentiles per source and UTC commit day."""
    from lakeloom.functions.dates import utc_date

    lag = (F.unix_micros("arrived_at") - F.unix_micros("committed_at")) / F.lit(1e6)
    d = changes.select("source", utc_date("committed_at").alias("commit_date"), lag.alias("lag"))
    return d.groupBy("source", "commit_date").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("lag") > late_seconds).alias("n_late"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_p"),
    ).select("source", "commit_date", "n_changes", "n_late",
             F.col("_p")[0].alias("p50_lag"), F.col("_p")[1].alias("p99_lag"))
