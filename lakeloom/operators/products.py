"""Unified product catalog over both shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import normalize_label, sha256_hex


def unify_products(shop_a: DataFrame, shop_b: DataFrame) -> DataFrame:
    """One row per catalog row with ``product_unified_id``: the SHA-256 of normalized
    category and name, so the same product in both catalogs gets one id; rows without a
    category keep an id of their own (source and code)."""
    a = shop_a.select(
        F.lit("shop_a").alias("source"), F.col("product_code").alias("code"),
        normalize_label("category").alias("category_norm"), normalize_label("description").alias("name_norm"),
        F.col("list_price").cast("double").alias("price"),
    )
    b = shop_b.select(
        F.lit("shop_b").alias("source"), F.col("sku").alias("code"),
        normalize_label(F.substring_index("category_path", ">", 1)).alias("category_norm"),
        normalize_label("title").alias("name_norm"),
        (F.col("price_cents") / F.lit(100.0)).alias("price"),
    )
    u = a.unionByName(b)
    pid = F.when(F.col("category_norm").isNotNull(),
                 sha256_hex(F.concat_ws("|", "category_norm", F.coalesce("name_norm", F.lit("")))))
    pid = pid.otherwise(sha256_hex(F.concat_ws(":", "source", "code")))
    return u.select("source", "code", pid.alias("product_unified_id"), "category_norm", "name_norm", "price")


def product_dimension(catalog: DataFrame) -> DataFrame:
    """One row per unified product with its codes per source (bounded per product)."""
    return catalog.groupBy("product_unified_id").agg(
        F.min("category_norm").alias("category_norm"),
        F.min("name_norm").alias("name_norm"),
        F.sort_array(F.collect_list(F.when(F.col("source") == "shop_a", F.col("code")))).alias("shop_a_codes"),
        F.sort_array(F.collect_list(F.when(F.col("source") == "shop_b", F.col("code")))).alias("shop_b_skus"),
        F.countDistinct("source").cast("int").alias("n_sources"),
        F.min("price").alias("min_price"),
    )
