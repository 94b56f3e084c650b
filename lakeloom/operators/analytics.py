"""Customer analytics: k-means segments and co-purchase graph search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpointed


def customer_features(consolidated: DataFrame) -> DataFrame:
    c = consolidated.where(F.col("customer_unified_id").isNotNull())
    return c.groupBy("customer_unified_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("spend"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def _standardized(features: DataFrame, cols: list[str]) -> DataFrame:
    # One row of means and deviations, applied as literals.
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    z = []
    for c in cols:
        m, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0:
            z.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            z.append(((F.col(c) - F.lit(m)) / F.lit(sd)).alias(f"z_{c}"))
    return features.select(*features.columns, *z)


def cluster_customers(consolidated: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """k-means on standardized spend and order count. Spark ML's k-means (k-means||
    initialisation) gives the start; Lloyd rounds then run until no customer changes
    cluster, so every customer is nearest to its own cluster's mean."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = ["spend", "n_orders"]
    feats = _standardized(customer_features(consolidated), cols).transform(checkpointed)
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select(*feats.columns, F.col("cluster").cast("int")).transform(checkpointed)
    z = [F.col(f"z_{c}") for c in cols]
    for _ in range(max_rounds):
        centres = assigned.groupBy("cluster").agg(*[F.avg(f"z_{c}").alias(f"c_{c}") for c in cols]).collect()
        if not centres:
            break
        # k centres at most: a small literal array evaluated JVM-side per row.
        arr = F.array(*[F.struct(F.lit(r["cluster"]).alias("id"),
                                 *[F.lit(r[f"c_{c}"]).alias(f"c_{c}") for c in cols]) for r in centres])

        def dist(s):
            return sum(((zc - s[f"c_{c}"]) * (zc - s[f"c_{c}"])) for zc, c in zip(z, cols))

        best = F.aggregate(
            arr, F.struct(F.lit(None).cast("int").alias("id"), F.lit(float("inf")).alias("d")),
            lambda acc, s: F.when(dist(s) < acc["d"], F.struct(s["id"].alias("id"), dist(s).alias("d"))).otherwise(acc),
        )["id"]
        nxt = assigned.select(*feats.columns, best.alias("cluster"), F.col("cluster").alias("_old")).transform(checkpointed)
        moved = nxt.where(F.col("cluster") != F.col("_old")).limit(1).count()
        assigned = nxt.drop("_old")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"clusters did not settle in {max_rounds} rounds")
    return assigned.select("customer_unified_id", "spend", "n_orders", "cluster")


def co_purchase_edges(consolidated: DataFrame) -> DataFrame:
    return consolidated.where(F.col("customer_unified_id").isNotNull() & F.col("product_unified_id").isNotNull()).select(
        F.col("customer_unified_id").alias("customer"), F.col("product_unified_id").alias("product")
    ).distinct()


def product_associations(consolidated: DataFrame, min_customers: int = 3, split_above: int = 500) -> DataFrame:
    """Product pairs that at least ``min_customers`` customers bought, with the lift over chance.

    A basket is the set of a customer's products. Products in fewer baskets than that are dropped before
    pairs form. A pair's first product decides which part of a large basket it belongs to: one with over
    ``split_above`` products has as many parts as that fits in, and each is paired with the whole basket by a
    task of its own. Pairs are counted before they move."""
    edges = checkpointed(co_purchase_edges(consolidated))
    n_baskets = edges.select("customer").distinct().count()
    # Numbers stand in for the long product ids while pairs are counted.
    products = checkpointed(edges.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_customers)
                            .withColumn("no", F.monotonically_increasing_id()))
    baskets = checkpointed(edges.join(products, "product").select("customer", "no"))
    parts = baskets.groupBy("customer").agg(F.ceil(F.count(F.lit(1)) / split_above).alias("parts"))
    baskets = baskets.join(parts, "customer")
    first = baskets.select("customer", F.pmod(F.xxhash64("no"), F.col("parts")).alias("part"), F.col("no").alias("a"))
    second = baskets.select("customer", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("no").alias("b"))
    pairs = first.join(second, ["customer", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")).where(
        F.col("n_both") >= min_customers)
    one, other = [products.select(F.col("no").alias(c), F.struct(F.col("product").alias("id"), "n").alias(f"p_{c}")) for c in "ab"]
    found = pairs.join(one, "a").join(other, "b").select("n_both", F.least("p_a", "p_b").alias("x"), F.greatest("p_a", "p_b").alias("y"))
    lift = F.col("n_both") * F.lit(float(n_baskets)) / (F.col("x.n") * F.col("y.n"))
    return found.select(F.col("x.id").alias("product_a"), F.col("y.id").alias("product_b"), "n_both",
                        F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"), lift.alias("lift"))


def top_customers(consolidated: DataFrame, n: int = 3) -> DataFrame:
    c = consolidated.where(F.col("customer_unified_id").isNotNull())
    return c.groupBy("customer_unified_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("customer_unified_id")
    ).limit(n).select(F.col("customer_unified_id").alias("node_id"))


def reachable(edges: DataFrame, seeds: DataFrame, max_hops: int = 4) -> DataFrame:
    """Breadth-first search over the customer-product graph from seed customers: each hop
    joins the frontier to the edges and keeps only nodes not reached before."""
    visited = seeds.select(F.lit("customer").alias("node_type"), "node_id", F.lit(0).alias("hops")).distinct().transform(checkpointed)
    frontier = visited
    for hop in range(1, max_hops + 1):
        from_customers = frontier.where(F.col("node_type") == "customer").join(
            edges, frontier["node_id"] == edges["customer"]).select(F.lit("product").alias("node_type"), F.col("product").alias("node_id"))
        from_products = frontier.where(F.col("node_type") == "product").join(
            edges, frontier["node_id"] == edges["product"]).select(F.lit("customer").alias("node_type"), F.col("customer").alias("node_id"))
        nxt = (from_customers.unionByName(from_products).distinct()
               .join(visited, ["node_type", "node_id"], "left_anti")
               .withColumn("hops", F.lit(hop))).transform(checkpointed)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).transform(checkpointed)
        frontier = nxt
    return visited.select("node_type", "node_id", F.col("hops").cast("int"))
