"""Exact top-k search by inner product in metric trees.

Vectors are stored in pages. A page has a routing vector, a covering radius that no vector below
it exceeds, and the distance to the routing vector of its parent; entries of a leaf keep their
distance to the page's routing vector. A query opens the page with the smallest possible
distance first and stops when no page can beat its k-th result; the triangle inequality on
stored distances rules out pages and entries before their own distance is computed.

The largest inner product is the smallest distance once every stored vector gets one more
component that brings all of them to the same length, and queries get a zero there.

Each tree holds vectors of one neighbourhood. A query knows from a sample of the stored vectors which
score it must reach, so trees far from it are left after a few distances.
"""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpointed

PAGE = 64

#: Neighbourhoods that the vectors are dealt out by.
REGIONS = 64

#: Slack for rounding in distances; scores themselves are exact integers.
SLACK = 1e-6


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or has a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * scale)))


@dataclass
class Tree:
    """A metric tree of at most three levels: root, groups of pages, pages."""

    ids: np.ndarray
    vectors: np.ndarray
    to_page: np.ndarray
    page_start: np.ndarray
    page_route: np.ndarray
    page_radius: np.ndarray
    page_parent: np.ndarray
    group_start: np.ndarray
    group_route: np.ndarray
    group_radius: np.ndarray
    length: float
    compared: int = 0

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> "Tree":
        """Bulk-load a tree from integer vectors, one row each."""
        squares = (vectors**2).sum(axis=1)
        full = np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]])
        order = _near_together(full, np.arange(len(ids)))
        full = full[order]
        page_start = np.append(np.arange(0, len(ids), PAGE), len(ids))
        page_route = np.array([full[a:b].mean(axis=0) for a, b in zip(page_start, page_start[1:])])
        to_page = np.sqrt(((full - np.repeat(page_route, np.diff(page_start), axis=0)) ** 2).sum(axis=1))
        page_radius = np.maximum.reduceat(to_page, page_start[:-1])
        group_start = np.append(np.arange(0, len(page_route), 16), len(page_route))
        group_route = np.array([page_route[a:b].mean(axis=0) for a, b in zip(group_start, group_start[1:])])
        page_parent = np.sqrt(((page_route - np.repeat(group_route, np.diff(group_start), axis=0)) ** 2).sum(axis=1))
        group_radius = np.maximum.reduceat(page_parent + page_radius, group_start[:-1])
        return Tree(
            ids[order], vectors[order], to_page, page_start, page_route, page_radius, page_parent,
            group_start, group_route, group_radius, float(squares.max()),
        )

    def search(self, own: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id) pairs for an integer vector, without the row ``own``.

        Pairs with a score below ``floor`` may be missing. ``compared`` counts the scores computed.
        """
        square = float(query @ query)
        routed = np.append(query, 0.0)
        best: list[tuple[int, int]] = []
        reach = self._reach(square, floor)
        far = np.sqrt(((self.group_route - routed) ** 2).sum(axis=1))
        heap = [(max(0.0, d - r), True, g, d) for g, (d, r) in enumerate(zip(far.tolist(), self.group_radius.tolist()))]
        heapq.heapify(heap)
        while heap:
            least, is_group, at, distance = heapq.heappop(heap)
            if least > reach:
                break
            if is_group:
                a, b = self.group_start[at], self.group_start[at + 1]
                pages = a + np.flatnonzero(np.abs(distance - self.page_parent[a:b]) - self.page_radius[a:b] <= reach)
                d = np.sqrt(((self.page_route[pages] - routed) ** 2).sum(axis=1))
                for page, x, low in zip(pages.tolist(), d.tolist(), (d - self.page_radius[pages]).tolist()):
                    if low <= reach:
                        heapq.heappush(heap, (max(0.0, low), False, page, x))
                continue
            a, b = self.page_start[at], self.page_start[at + 1]
            rows = a + np.flatnonzero(np.abs(distance - self.to_page[a:b]) <= reach)
            scores = self.vectors[rows] @ query
            self.compared += len(rows)
            if len(best) == k:
                good = scores >= best[0][0]
                rows, scores = rows[good], scores[good]
            for score, i in zip(scores.tolist(), self.ids[rows].tolist()):
                if i == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (int(score), -i))
                else:
                    heapq.heappushpop(best, (int(score), -i))
            if len(best) == k:
                reach = min(reach, self._reach(square, best[0][0]))
        return best

    def _reach(self, square: float, score: float) -> float:
        """The distance at which a stored vector has this score with a query of squared length ``square``."""
        return np.sqrt(max(0.0, square + self.length - 2 * score)) * (1 + SLACK) + SLACK


def _near_together(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` ordered so that each page holds points close to each other."""
    if len(rows) <= PAGE:
        return rows
    own = points[rows]
    a = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    b = own[((own - a) ** 2).sum(axis=1).argmax()]
    order = np.argsort(own @ (b - a), kind="stable")
    half = -(-len(rows) // 2 // PAGE) * PAGE
    return np.concatenate([_near_together(points, rows[order[:half]]), _near_together(points, rows[order[half:]])])


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (id, components) as blocks of at most ``size`` vectors: ``number`` and ``block``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            width = max(len(v) for _, v in held)
            vectors = np.zeros((len(held), width), np.int64)
            for row, (_, v) in zip(vectors, held):
                row[: len(v)] = v
            small = np.result_type(np.min_scalar_type(vectors.min(initial=0)), np.min_scalar_type(vectors.max(initial=0)))
            out = io.BytesIO()
            np.savez(out, ids=np.array([i for i, _ in held], np.int64), vectors=vectors.astype(small))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["block"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((i, v.values.to_numpy(zero_copy_only=False)))
                if len(held) == size:
                    yield block()
        if held:
            yield block()

    return rows.mapInArrow(gather, "block binary")


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    tree_size: int = 1 << 14,
    query_block: int = 512,
    sample: int = 2048,
) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Queries are the rows of ``vectors`` that fulfil ``is_query``. Components are quantized, so
    scores are exact integers: columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    ties to the smaller id. A query has fewer rows if there are fewer candidates. Rows with a
    null id or an unusable vector take no part; a shorter vector counts as padded with zeros.
    Repeated rows of an id and its vector count once. An id with several vectors can be found with
    each of them, and as a query gets the ``k`` highest products of them all.

    Of rows with equal vectors only the ``k + 1`` smallest ids can appear in a result, so only
    those are indexed. Every tree holds at most ``tree_size`` vectors and meets every block of
    queries once. About ``sample`` rows, picked by a hash, say which vectors are neighbours and where
    a search may start; they don't change the result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), quantized(F.col(vector_column), scale).alias("v"), is_query.alias("q"))
    rows = rows.where("id is not null and v is not null")
    same = Window.partitionBy("v").orderBy("id")
    indexed = rows.select("id", "v").withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1).select("id", "v").distinct()
    indexed = checkpointed(indexed)
    known = indexed.orderBy(F.xxhash64("id"), "id", "v").limit(sample).collect()
    known_ids, known_vectors = np.array([r.id for r in known], np.int64), _matrix([r.v for r in known])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = known_vectors[:REGIONS]
        for batch in batches:
            own = _matrix([v.values.to_numpy(zero_copy_only=False) for v in batch.column(1)])
            width = min(own.shape[1], centres.shape[1])
            region = ((centres**2).sum(axis=1) - 2 * own[:, :width] @ centres[:, :width].T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int64())], ["id", "v", "region"])

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                ids, asked = _loaded(block.as_py())
                width = min(asked.shape[1], known_vectors.shape[1])
                scores = asked[:, :width] @ known_vectors[:, :width].T
                scores[ids[:, None] == known_ids] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(known_ids) >= k else np.full(len(ids), -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([floor.tolist()])], ["queries", "floors"])

    # Ranges also split a region that holds very many vectors.
    spread = vectors.sparkSession.sparkContext.defaultParallelism
    placed = indexed.mapInArrow(place, "id long, v array<long>, region long").repartitionByRange(spread, "region", "id")
    trees = _blocks(placed.sortWithinPartitions("region", "id").select("id", "v"), tree_size).withColumn("slot", F.spark_partition_id())
    queries = _blocks(rows.where("q").select("id", "v").distinct(), query_block).mapInArrow(bound, "queries binary, floors array<double>")

    # Every slot of trees gets a copy of every block of queries: a copy is a few hundred vectors.
    queries = queries.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    # Partitions by number are not merged, so that slots are searched side by side.
    trees, queries = [side.repartition(4 * spread, "slot") for side in (trees, queries)]
    met = trees.join(queries.hint("merge"), "slot").select("block", "queries", "floors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, tree = None, None
        for batch in batches:
            for block, asked, floors in zip(*batch.columns):
                if block.as_py() != stored:
                    stored = block.as_py()
                    tree = Tree.build(*_loaded(stored))
                found = []
                for own, query, floor in zip(*_loaded(asked.as_py()), floors.as_py()):
                    width = tree.vectors.shape[1]
                    query = np.pad(query[:width], (0, max(0, width - len(query))))
                    found += [(own, -i, score) for score, i in tree.search(own, query, k, floor)]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: list) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _loaded(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    stored = np.load(io.BytesIO(block))
    return stored["ids"], stored["vectors"].astype(np.float64)
