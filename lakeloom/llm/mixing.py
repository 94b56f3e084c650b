"""Mixing sources to target weights by hash thresholds.

Every document has a fixed random place between 0 and 1, the hash of its id. A source takes the
documents below a threshold, which is found from histograms: sum the sizes by source and hash
bucket, find the bucket in which the running sum crosses the budget, and split only that bucket
further. No source is sorted, and no task needs all documents of one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpointed

#: Bits of the hash that each level of histograms tells apart, and the number of levels.
BITS, LEVELS = 9, 4

#: Sources that fit into every task's memory; more of them are joined by a shuffle.
BROADCAST_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Targets of sources: ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per source, with ``source`` and ``source_size``. Sources in code-point
    order, null last, take the ``weights`` in turn and share the total size by them. No target
    exceeds ``max_repeats`` times its source; the excess is shared by weight among the others.

    Sources fill up in the order of capacity per weight. The filled ones are those that come
    before the first whose capacity exceeds its share of what they leave.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array([F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weights_left)
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(every)
    rows = rows.withColumn("level", level["level"])
    return rows.select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def _by_source(rows: DataFrame, source: Column, targets: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with their source's entry in the checkpointed ``targets``.

    Up to ``BROADCAST_ROWS`` sources travel to the rows, so a source with most rows stays spread out.
    """
    side = F.broadcast(targets) if targets.count() <= BROADCAST_ROWS else targets
    return rows.join(side, source.eqNullSafe(targets["source"]), how)


def fit_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Hash thresholds of all sources, from rows of ``source``, ``size`` and ``place``.

    One row per source: ``source_size``, ``target``, ``whole`` (how often all of it is taken) and
    ``low`` (documents whose place has a smaller prefix are taken once more).
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = source_targets(totals, weights, max_repeats).withColumn("whole", whole)
    # budget: words still to take from the bucket with prefix low.
    targets = targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = checkpointed(targets.withColumn("low", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        rows = sized.select(F.col("source").alias("of"), "size", "place")
        inside = _by_source(rows, F.col("of"), targets)
        inside = inside.where(_prefix(level - 1) == F.col("low")) if level > 1 else inside
        sums = inside.groupBy("of", _prefix(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        sums = sums.withColumn("upto", F.sum("words").over(running))
        crossing = F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "words"))
        first = _by_source(sums, F.col("of"), targets).groupBy("of").agg(F.min(crossing).alias("first"))
        found = targets.join(first, F.col("source").eqNullSafe(F.col("of")), "left")
        taken = F.col("first.upto") - F.col("first.words")
        # Without a crossing the whole range fits, and the threshold lies behind it.
        behind = F.shiftleft(F.col("low") + 1, BITS)
        low = F.coalesce(F.col("first.bucket"), behind)
        if level == LEVELS:
            low = low + F.when(F.col("budget") - taken > F.col("first.words") / 2, 1).otherwise(0)
        targets = checkpointed(
            found.select(
                "source", "source_size", "target", "whole",
                (F.col("budget") - F.coalesce(taken, F.lit(0))).alias("budget"), low.alias("low"),
            )
        )
    return targets


def _place(doc_id: Column) -> Column:
    return F.xxhash64(doc_id)


def _prefix(level: int) -> Column:
    return F.shiftrightunsigned("place", 64 - BITS * level)


def _copies(place: Column, whole: Column, low: Column) -> Column:
    return whole + (F.shiftrightunsigned(place, 64 - BITS * LEVELS) < low).cast("long")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    doc_id = F.col(id_column)
    return checkpointed(
        docs.select(
            doc_id.alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), _place(doc_id).alias("place")
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies``, one row for
    each row of ``docs``. All documents of a source are taken as often as its target holds the whole
    source, and those below its threshold once more; the sum is within half a document of the
    target. Empty and null texts have size 0. Null sources form a source of their own. Rows that
    share an id stay or go together; other columns are ignored.
    """
    sized = _sized(docs, id_column, text_column, source_column)
    rows = _by_source(sized.withColumnRenamed("source", "of"), F.col("of"), fit_mix(sized, weights, max_repeats))
    return rows.select("doc_id", "size", "source_size", "target", _copies(F.col("place"), F.col("whole"), F.col("low")).alias("copies"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The documents of the mix with all their columns, each as often as ``mix`` takes it."""
    targets = fit_mix(_sized(docs, id_column, text_column, source_column), weights, max_repeats)
    targets = targets.select(F.col("source"), F.struct("whole", "low").alias("mix_of_source"))
    rows = _by_source(docs, docs[source_column], targets)
    of_source = targets["mix_of_source"]
    copies = _copies(_place(docs[id_column]), of_source["whole"], of_source["low"])
    times = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return rows.select(*[docs[c] for c in docs.columns], times.alias("copy_of_mix")).drop("copy_of_mix")
