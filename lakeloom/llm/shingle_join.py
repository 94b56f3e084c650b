"""Near-duplicates by exact Jaccard similarity of word n-grams, joined in prefix trees.

Two sets can only be similar if they share one of their first shingles, in whatever order all sets
agree on. Here rare shingles come first, so the first shingles of most documents occur nowhere
else, and these documents are done. Each shared one sends its documents to the smallest of them, and
there a prefix tree holds the sets of all that came. A search walks down with the overlap so far, which sets with
a common beginning share, and leaves a branch when what remains can't reach the similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.session import checkpointed

#: One in so many shingles has its documents counted. The others count as common, which is always allowed.
COUNTED = 3

#: Buckets that tell which shingles very many documents hold.
BITS = 16

#: Words whose hash a process remembers.
REMEMBER = 400_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBER:
            self[word] = h
        return h


_hashes = _Hashes()


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct ``width``-word shingles of a whole text.

    Letters A-Z are lower-cased, and words lie between blanks, tabs and line breaks. Fewer words are one
    shingle, no words none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes.view(np.int64)
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    out = (out ^ out >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique((out ^ out >> np.uint64(29)) >> np.uint64(1)).view(np.int64)


class PrefixTree:
    """Sets of one group as paths of a tree, shingles that most of them hold first.

    A node covers the sets ``low`` to ``high`` in the order of their paths, and its shingles are those
    that all of them have next. Children of a node have consecutive numbers.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        ends = np.cumsum(self.size)
        _, shingle, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Numbers by falling frequency; a shingle that only one set holds never adds to an overlap.
        number = np.empty(len(found), np.int64)
        number[np.argsort(-found, kind="stable")] = np.arange(len(found))
        self.shared = int((found > 1).sum())
        paths = [np.sort(p[p < self.shared]) for p in np.split(number[shingle], ends[:-1])]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.size = self.size[self.order]
        self._grow()

    def _grow(self) -> None:
        common = [0]
        for a, b in zip(self.paths, self.paths[1:]):
            n = min(len(a), len(b))
            apart = np.flatnonzero(a[:n] != b[:n])
            common.append(int(apart[0]) if len(apart) else n)
        common = np.array(common)
        # Nodes by breadth, each as its range of paths and the depth where its shingles start and end.
        nodes = [(0, len(self.paths), 0, 0)]
        self.children = []
        for low, high, _, depth in nodes:
            # Paths that end here come first and have no branch.
            while low < high and len(self.paths[low]) == depth:
                low += 1
            starts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] <= depth)).tolist()] if low < high else []
            self.children.append((len(nodes), len(nodes) + len(starts)))
            for a, b in zip(starts, [*starts[1:], high]):
                end = int(common[a + 1 : b].min()) if b - a > 1 else len(self.paths[a])
                nodes.append((a, b, depth, end))
        self.low, self.high, start, self.depth = np.array(nodes).T
        parts = [self.paths[a][s:e] for a, s, e in zip(self.low, start, self.depth)]
        self.offset = np.cumsum([0, *map(len, parts)])
        self.shingles = np.concatenate(parts)
        self.last = np.array([p[-1] if len(p) else -1 for p in parts])
        self.longest = np.array([max(map(len, self.paths[a:b])) for a, b in zip(self.low, self.high)])
        self.smallest = np.minimum.reduceat(np.append(self.size, 1 << 40), np.stack([self.low, self.high], 1).ravel())[::2]
        self.largest = np.maximum.reduceat(np.append(self.size, 0), np.stack([self.low, self.high], 1).ravel())[::2]

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of sets at least ``percent`` similar, enough of them to connect all that are."""
        group = np.arange(len(self.paths))
        changes = np.arange(len(self.paths))
        found = []
        held = np.zeros(self.shared + 1, bool)
        for own, path in enumerate(self.paths):
            held[path] = True
            size = self.size[own]
            stack = [(0, 0)]
            near = []
            while stack:
                node, overlap = stack.pop()
                a, b = self.children[node]
                for at in range(self.low[node], self.high[node]):
                    if at >= own or len(self.paths[at]) > self.depth[node]:
                        break
                    if group[at] != group[own] and 100 * overlap >= percent * (size + self.size[at] - overlap):
                        near.append(at)
                if a == b or self.low[a] >= own:
                    continue
                # All branches at once: overlap with their shingles, and the most that can follow.
                sums = np.cumsum(held[self.shingles[self.offset[a] : self.offset[b]]], dtype=np.int64)
                sums = np.concatenate([[0], sums])[self.offset[a : b + 1] - self.offset[a]]
                so_far = overlap + np.diff(sums)
                rest = np.minimum(len(path) - np.searchsorted(path, self.last[a:b], side="right"), self.longest[a:b] - self.depth[a:b])
                least = np.maximum(self.smallest[a:b], (percent * size + 99) // 100)
                useful = (100 + percent) * (so_far + rest) >= percent * (size + least)
                useful &= (self.low[a:b] < own) & (percent * least <= 100 * size) & (100 * self.largest[a:b] >= percent * size)
                # A branch whose sets are all connected with this one has nothing to add.
                one = (changes[self.high[a:b] - 1] == changes[self.low[a:b]]) & (group[self.low[a:b]] == group[own])
                stack += zip((a + np.flatnonzero(useful & ~one)).tolist(), so_far[useful & ~one].tolist())
            held[path] = False
            new = {int(group[at]): at for at in near}
            if new:
                found += [(self.order[own], self.order[at]) for at in new.values()]
                group[np.isin(group, list(new))] = group[own]
                changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        return found


def _link_groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each group of ``rows``: ``leader``, ``slot``, ``node`` and ``text``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets = None, {}

        def linked() -> pa.RecordBatch:
            nodes = [node for node, _ in sets]
            pairs = PrefixTree(list(sets.values())).links(percent) if len(sets) > 1 else []
            a, b = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in side], pa.int64()) for side in (a, b)], ["a", "b"])

        for batch in batches:
            for leader, slot, node, text in zip(*batch.columns):
                if key != (leader.as_py(), slot.as_py()):
                    yield linked()
                    key, sets = (leader.as_py(), slot.as_py()), {}
                own = shingle_set(text.as_py(), width)
                sets[node.as_py(), xxhash.xxh128_digest(own)] = own
        yield linked()

    rows = rows.select("leader", "slot", "node", "text").repartition("leader", "slot").sortWithinPartitions("leader", "slot", "node")
    return rows.mapInArrow(link, "a long, b long")


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    split_above: int = 1 << 22,
) -> DataFrame:
    """Near-duplicate component of every document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link if their sets of distinct ``width``-word shingles share at least ``percent`` percent of
    their union. ``component_id`` is the smallest id reachable over links, the document's own included. Null texts and
    texts without words have no shingles and link with nothing.

    Repeated rows are all returned. Rows without an id link with nothing and have no component. Different texts
    under one id may count as one document. Other columns are ignored.

    A group of over ``split_above`` shingles is split into slots, and each slot also gets the document that the group was
    sent to. What doesn't connect with that document then meets all slots.
    """
    text = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text_ in batch.column(1):
                own = shingle_set(text_.as_py(), width)
                if not len(own):
                    rows.append((0, None, None))
                    continue
                name = int(np.uint64(xxhash.xxh64_intdigest(own)).view(np.int64))
                rest = own % COUNTED != 0
                missing = max(0, (100 - percent) * len(own) // 100 + 1 - int((~rest).sum()))
                first = np.concatenate([own[~rest], own[rest][:missing]])
                # Copies within a task give their shingles once.
                rows.append((len(own), name, None if name in seen else first))
                seen.add(name)
            sizes, names, first = zip(*rows)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "name", "first"])

    described = checkpointed(text.mapInArrow(describe, "doc_id long, n_shingles long, name long, first array<long>"))
    named = described.where("name is not null and doc_id is not null")
    classes = checkpointed(named.groupBy("name").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"), F.max(F.size("first")).alias("known")))

    members = checkpointed(_meetings(named.select("name", F.explode("first").alias("shingle")), classes, percent))
    total = F.sum("size").alias("total")
    slots = F.ceil(F.col("total") / split_above)
    members = members.join(members.groupBy("leader").agg(total), "leader").select("leader", "node", slots.alias("slots"))
    own_slot = F.pmod(F.xxhash64("node"), F.col("slots"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)

    def link(rows: DataFrame) -> DataFrame:
        # Merging at every size keeps the plan, and so the memory it needs, the same.
        texts = text.join(rows.distinct().hint("merge"), F.col("doc_id") == F.col("node"))
        return checkpointed(_link_groups(texts, width, percent))

    links = link(members.withColumn("slot", F.explode(F.when(F.col("node") == F.col("leader"), everywhere).otherwise(F.array(own_slot)))).drop("slots"))
    split = members.where("slots > 1")
    if not split.isEmpty():
        found = connected_components(links)
        at = found.select(F.col("node").alias("leader"), F.col("component").alias("leads"))
        split = split.join(found, "node", "left").join(at, "leader", "left")
        apart = ~F.coalesce("component", "node").eqNullSafe(F.coalesce("leads", "leader"))
        split = split.withColumn("slot", F.explode(F.when(apart, everywhere).otherwise(F.array(own_slot))))
        links = links.unionByName(link(split.select("leader", "node", "slot")))

    components = classes.join(connected_components(links), "node", "left").select("name", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.join(components, "name", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def _meetings(shingles: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Which sets meet where: ``leader``, ``node`` and ``size``.

    The order of shingles that all sets agree on: by number of sets that hold them, then those that are common,
    then those not counted. ``shingles`` has all of a set's counted shingles, and others if its first ones need them.
    """
    # A bucket with over 1% of the sets holds a common shingle. There are few, so they are broadcast.
    bucket = F.shiftrightunsigned("shingle", 63 - BITS)
    sums = classes.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    most = 4 * sums[0] / (1 << BITS) + sums[1] / 100
    common = shingles.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).where(F.col("n") > most).select("bucket")
    marked = shingles.join(F.broadcast(common), bucket == F.col("bucket"), "left")
    kind = F.when(F.col("shingle") % COUNTED != 0, 2).when(F.col("bucket").isNotNull(), 1).otherwise(0)
    marked = marked.select("name", "shingle", kind.alias("kind"))

    counted = marked.where("kind = 0").repartition("shingle").distinct()
    counted = counted.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    late = marked.where("kind > 0").withColumn("sets", F.lit(0).cast("long"))
    ordered = counted.unionByName(late).groupBy("name").agg(F.sort_array(F.collect_set(F.struct("kind", "sets", "shingle"))).alias("shared"))

    # Similar sets lack at most this share of each other, so they have one of one more in common. Shingles that only
    # one set holds come before all these.
    first = F.floor((100 - percent) * F.col("size") / 100) + 1 - (F.col("known") - F.size("shared"))
    heads = ordered.join(classes, "name").where(first > 0).select("node", "size", F.explode(F.slice("shared", F.lit(1), first.cast("int"))["shingle"]).alias("shingle"))
    leaders = heads.groupBy("shingle").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return heads.join(leaders, "shingle").select("leader", "node", "size").distinct()
