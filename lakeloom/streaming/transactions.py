"""Consolidated orders kept current while order changes and catalog rows stream in, in any order.

No order waits for its product: it is stored without one, and again once the catalog row is there.
Each trigger recomputes only the orders that it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cdc
from lakeloom.operators.marts import consolidate
from lakeloom.operators.products import unify_products
from lakeloom.sinks.batches import BatchStore, newest
from lakeloom.streaming.cdc import MOST_BATCHES
from lakeloom.streaming.sources import run_available

SOURCES = ("shop_a_changes", "shop_b_changes", "shop_a_products", "shop_b_products")
ORDER, PRODUCT = ["source", "order_id"], ["source", "code"]


def transactions_stream(spark: SparkSession, streams: dict[str, DataFrame], links: DataFrame, path: str, checkpoint: str) -> None:
    """Run until the available input of all ``SOURCES`` is processed. ``links`` are the complete customer links.

    Orders, catalog and result are stored as batches under ``path``. A repeated batch stores the same rows again, so a
    restart from the checkpoint neither loses nor doubles anything."""
    tagged = [streams[name].select(F.struct("*").alias(name)) for name in SOURCES]
    events = tagged[0]
    for stream in tagged[1:]:
        events = events.unionByName(stream, allowMissingColumns=True)
    orders = BatchStore(spark, f"{path}/orders", cdc.CHANGE_SCHEMA)
    catalog, table = BatchStore(spark, f"{path}/catalog"), BatchStore(spark, f"{path}/table")

    def fold_orders(rows: DataFrame) -> DataFrame:
        return cdc.current_state(rows).select(*cdc.CHANGE_SCHEMA.fieldNames())

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:010}"
        a, b, products_a, products_b = [batch.where(F.col(s).isNotNull()).select(f"{s}.*") for s in SOURCES]
        orders.add(fold_orders(cdc.standardize_shop_a(a).unionByName(cdc.standardize_shop_b(b))), name)
        catalog.add(unify_products(products_a, products_b).select(*PRODUCT, "product_unified_id", F.lit(batch_id).alias("batch")), name)

        state, products = fold_orders(orders.read()), newest(catalog.read(), PRODUCT, "batch")
        changed = orders.read([name]).select(*ORDER, F.lit(True).alias("changed"))
        arrived = catalog.read([name]).select("source", F.col("code").alias("product_code"), F.lit(True).alias("arrived")).distinct()
        touched = state.join(changed, ORDER, "left").join(arrived, ["source", "product_code"], "left").where("changed or arrived")
        rows = touched.select(*ORDER, *[c for c in cdc.LIVE_COLUMNS if c not in (*ORDER, "changed_at")], F.col("committed_at").alias("changed_at"), "op")
        table.add(consolidate(rows, links, products).withColumn("batch", F.lit(batch_id)), name)
        orders.merge_if_over(MOST_BATCHES, fold_orders)
        catalog.merge_if_over(MOST_BATCHES, lambda r: newest(r, PRODUCT, "batch"))
        table.merge_if_over(MOST_BATCHES, lambda r: newest(r, ORDER, "batch"))

    query = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The consolidated live orders as the last complete trigger left them."""
    rows = newest(BatchStore(spark, f"{path}/table").read(), ORDER, "batch")
    return rows.where(F.col("op") == cdc.UPSERT).select(*cdc.LIVE_COLUMNS, "customer_unified_id", "product_unified_id")
