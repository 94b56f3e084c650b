"""Hard negatives from hyperplane trees: rows of another label that score just below a positive.

Each node of a tree has several split points, and a row belongs to the nearest one. A node keeps,
for every pair of a split point and a branch, the least and greatest distance between them. A query looks
for distances within a window, so by the triangle inequality its distance to one split point rules
out every branch whose range lies too near or too far. Leaves are compared exactly.

Scores are inner products. They turn into distances once every stored vector gets one more component
that brings all of a tree to the same length, and queries get a zero there.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.metric_tree import quantized
from lakeloom.session import checkpointed

#: Rows of a leaf, and branches of a node.
LEAF, BRANCHES = 128, 16

#: Slack for rounding in distances; scores themselves are exact integers below 2**53.
SLACK = 1e-6

#: Stands for no score and no row.
NOTHING = -(1 << 62)


class HyperplaneTree:
    """A tree over integer vectors with ids; ``compared`` counts the scores it had to compute."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.length = float(squares.max())
        self.full = np.hstack([vectors, np.sqrt(self.length - squares)[:, None]])
        self.ids, self.vectors = ids, vectors
        self.compared = 0
        self.root = self._grown(np.arange(len(ids)))

    def _grown(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        own = self.full[rows]
        # Split points lie far apart: each is the candidate farthest from those before it.
        candidates = own[np.linspace(0, len(rows) - 1, 4 * BRANCHES).astype(np.int64)]
        splits = candidates[:1]
        nearest = _distances(candidates, splits)[:, 0]
        while len(splits) < BRANCHES and nearest.max() > 0:
            splits = np.vstack([splits, candidates[nearest.argmax()]])
            nearest = np.minimum(nearest, _distances(candidates, splits[-1:])[:, 0])
        away = _distances(own, splits)
        branch = away.argmin(axis=1)
        parts = [np.flatnonzero(branch == b) for b in np.unique(branch)]
        if len(parts) == 1:
            return rows
        least = np.array([away[part].min(axis=0) for part in parts])
        most = np.array([away[part].max(axis=0) for part in parts])
        return splits, least, most, [self._grown(rows[part]) for part in parts]

    def search(self, own: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows of each query with a score from ``low`` to ``high``.

        Equal scores go to smaller ids. A query doesn't find the id in ``own``. Missing rows have the
        score ``NOTHING``.
        """
        # Shorter vectors count as padded with zeros, and so does the component that makes lengths equal.
        width = self.vectors.shape[1]
        flat = np.zeros((len(queries), width))
        flat[:, : queries.shape[1]] = queries[:, :width]
        raised = np.hstack([flat, np.zeros((len(queries), 1))])
        square = (flat**2).sum(axis=1) + self.length
        scores = np.full((len(queries), k), NOTHING, np.int64)
        found = np.full((len(queries), k), NOTHING, np.int64)
        near = np.sqrt(np.maximum(0, square - 2 * high)) * (1 - SLACK) - SLACK
        far = np.sqrt(np.maximum(0, square - 2 * low)) * (1 + SLACK) + SLACK

        def visit(node: tuple | np.ndarray, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                self.compared += len(node) * len(active)
                new = flat[active] @ self.vectors[node].T
                fits = (new >= low[active, None]) & (new <= high[active, None]) & (self.ids[node] != own[active, None])
                some = np.flatnonzero(fits.any(axis=1))
                if not len(some):
                    return
                at = active[some]
                new = np.where(fits[some], new[some], NOTHING).astype(np.int64)
                every = np.hstack([scores[at], new])
                names = np.hstack([found[at], np.where(fits[some], self.ids[node], NOTHING)])
                best = np.lexsort((names, -every), axis=1)[:, :k]
                scores[at], found[at] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
                full = at[scores[at, -1] > NOTHING]
                low[full] = np.maximum(low[full], scores[full, -1])
                far[full] = np.sqrt(np.maximum(0, square[full] - 2 * low[full])) * (1 + SLACK) + SLACK
                return
            splits, least, most, branches = node
            away = _distances(raised[active], splits)
            order = [(away - low_).max(axis=1).sum() for low_ in most]
            for b in np.argsort(order):
                reach = far[active, None]
                open_ = (away - most[b] <= reach) & (least[b] - away <= reach) & (away + most[b] >= near[active, None])
                left = active[open_.all(axis=1)]
                if len(left):
                    visit(branches[b], left)

        if len(queries):
            visit(self.root, np.arange(len(queries)))
        return scores, found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def _matrix(vectors: list) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of ``id``, ``label``, ``v``, ``low`` and ``high`` in blocks of at most ``size``, each of one label."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, labels, vectors, low, high = zip(*held)
            held.clear()
            packed = _packed(ids=np.array(ids), vectors=_matrix(vectors).astype(np.int64), low=np.array(low), high=np.array(high))
            return pa.RecordBatch.from_arrays([pa.array([labels[0]], pa.int64()), pa.array([packed])], ["label", "block"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
            for id_, label, v, low, high in zip(*columns[:2], batch.column(2), *columns[2:]):
                if held and (len(held) == size or held[0][1] != label):
                    yield block()
                held.append((id_, label, v.values.to_numpy(zero_copy_only=False), low, high))
        if held:
            yield block()

    return rows.select("id", "label", "v", "low", "high").mapInArrow(gather, "label long, block binary")


def _search(trees: DataFrame, queries: DataFrame, slots: int, sample: bytes, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for every query from trees of its own label, or of all others."""
    copies = queries.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    match = (F.col("t.label") == F.col("q.label")) if same_label else (F.col("t.label") != F.col("q.label"))
    # Partitions by number are not merged, so that slots are searched side by side.
    trees, copies = [side.repartition(4 * slots, "slot") for side in (trees, copies)]
    met = trees.alias("t").join(copies.alias("q").hint("merge"), (F.col("t.slot") == F.col("q.slot")) & match)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.load(io.BytesIO(sample))
        ids, labels, vectors = known["ids"], known["labels"], known["vectors"].astype(np.float64)
        stored, tree = None, None
        for batch in batches:
            for block, asked, label in zip(*batch.columns):
                if block.as_py() != stored:
                    stored = block.as_py()
                    rows = np.load(io.BytesIO(stored))
                    tree = HyperplaneTree(rows["ids"], rows["vectors"].astype(np.float64))
                q = np.load(io.BytesIO(asked.as_py()))
                low, high = q["low"].astype(np.float64), q["high"].astype(np.float64)
                own = q["ids"]
                # The sampled rows are rows of the table, so a query's k-th best of them bounds what it looks for.
                width = min(vectors.shape[1], q["vectors"].shape[1])
                scores = q["vectors"][:, :width].astype(np.float64) @ vectors[:, :width].T
                fits = ((labels == label.as_py()) == same_label) & (ids != own[:, None]) & (scores >= low[:, None]) & (scores <= high[:, None])
                if scores.shape[1] >= k:
                    low = np.maximum(low, np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k])
                best, found = tree.search(own, q["vectors"].astype(np.float64), low, high, k)
                at, _ = hit = np.nonzero(best > NOTHING)
                columns = [own[at], q["high"][at], found[hit], best[hit]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "high", "id", "score"])

    found = met.select("t.block", F.col("q.block").alias("asked"), "q.label").mapInArrow(search, "query_id long, high long, id long, score long")
    best = Window.partitionBy("query_id", "high").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    tree_size: int = 1 << 14,
    sample: int = 2048,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as one of its positives.

    Anchors are the rows that fulfil ``is_anchor``. Components are quantized, so scores are exact integers.
    An anchor's positives are its best ``positives`` other rows of the same label. For each, the best
    ``negatives`` rows of other labels follow that reach ``least_percent`` of the positive's score and don't exceed
    it: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id; there are fewer rows where there are fewer candidates.

    Rows with a null id or label or an unusable vector take no part; a shorter vector counts as padded
    with zeros. Repeated rows count once. Other columns are ignored.

    Every tree holds at most ``tree_size`` neighbours of one label. About ``sample`` rows, picked by a hash, say
    which rows are neighbours and where a search may start; they don't change the result. Of equal vectors of one
    label only the smallest ids can appear in it, so only those are indexed.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        quantized(F.col(vector_column), scale).alias("v"), is_anchor.alias("anchor"),
    ).where("id is not null and label is not null and v is not null")
    k = max(positives, negatives)
    equal = Window.partitionBy("label", "v").orderBy("id")
    indexed = rows.withColumn("n", F.dense_rank().over(equal)).where(F.col("n") <= k + 1).select("id", "label", "v").distinct()
    indexed = checkpointed(indexed)

    known = indexed.orderBy(F.xxhash64("id"), "id", "label").limit(sample).collect()
    anchors = checkpointed(rows.where("anchor").select("id", "label", "v").distinct())
    pivots = _matrix([r.v for r in known])
    stored = _packed(ids=np.array([r.id for r in known], np.int64), labels=np.array([r.label for r in known], np.int64), vectors=pivots.astype(np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corners = pivots[:64]
        for batch in batches:
            own = _matrix([v.values.to_numpy(zero_copy_only=False) for v in batch.column("v")])
            width = min(own.shape[1], corners.shape[1])
            region = ((corners**2).sum(axis=1) - 2 * own[:, :width] @ corners[:, :width].T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int64())], ["id", "label", "v", "region"])

    # Ranges split a label or region that holds very many rows.
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    order = ["label", "region", "id"]
    placed = indexed.mapInArrow(place, "id long, label long, v array<long>, region long").repartitionByRange(slots, *order).sortWithinPartitions(*order)
    anything = [F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")]
    trees = checkpointed(_blocks(placed.select("id", "label", "v", *anything), tree_size).withColumn("slot", F.spark_partition_id()))

    def asked(queries: DataFrame) -> DataFrame:
        return _blocks(queries.repartition("label").sortWithinPartitions("label", "id"), 512)

    best = _search(trees, asked(anchors.select("*", *anything)), slots, stored, positives, same_label=True)
    best = checkpointed(best.select(F.col("query_id").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # The least whole score that reaches the percentage.
    low = F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(20,0)")).cast("long")
    windows = best.select("anchor_id", low.alias("low"), F.col("positive_score").alias("high")).where("low <= high").distinct()
    windows = windows.join(anchors, F.col("anchor_id") == F.col("id")).select("id", "label", "v", "low", "high")
    found = _search(trees, asked(windows), slots, stored, negatives, same_label=False)
    return best.join(found, (F.col("anchor_id") == F.col("query_id")) & (F.col("positive_score") == F.col("high"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
