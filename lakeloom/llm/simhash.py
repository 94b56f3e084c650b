"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are one class from the start. Two fingerprints that differ in at most
``radius`` bits agree on some of the blocks a fingerprint is cut into, so only classes that
share these blocks are compared. The comparison is bit-sliced: 64 fingerprints stand in 64
vertical bit planes, a few bitwise operations advance 64 distances at once in carry-save
counters, and a plane set is abandoned as soon as all its distances exceed the radius.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeloom.llm.components import connected_components
from lakeloom.session import checkpointed

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)

#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 15


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a whole text, as a signed 64-bit integer; 0 without words.

    Letters A-Z are lower-cased, words lie between blanks, tabs and line breaks, and a bit is set
    if over half of the hashed shingles have it. A text shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    width = min(shingle, len(words))
    n = len(words) - width + 1
    starts, stops = (ends - lengths)[:n].tolist(), (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        hashes = [digest(line[a:b], 42) for a, b in zip(starts[i : i + CHUNK], stops[i : i + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column, as a long."""

    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """64 planes for each row of 64 fingerprints: bit ``i`` of plane ``b`` is bit ``b`` of print ``i``."""
    bits = np.unpackbits(np.ascontiguousarray(rows, "<u8").view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.transpose(0, 2, 1)), axis=2, bitorder="little").view("<u8")[:, :, 0]


def within(prints: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each print, a 64-bit mask of the columns of its ``planes`` at most ``radius`` bits away.

    ``planes`` has one row of 64 planes per print.
    """
    out = np.zeros(len(prints), np.uint64)
    alive = np.arange(len(prints))
    # Two's-complement distances in vertical counters, lowest digit first, with a sticky overflow.
    counters = [np.zeros(len(prints), np.uint64) for _ in range(radius.bit_length() + 1)]
    over = np.zeros(len(prints), np.uint64)
    for first in range(0, 64, 8):
        for b in range(first, first + 8):
            bit = (prints >> np.uint64(b)) & np.uint64(1)
            carry = planes[:, b] ^ (np.uint64(0) - bit)
            for k, digit in enumerate(counters):
                counters[k], carry = digit ^ carry, digit & carry
            over |= carry
        near = ~(over | _above(counters, radius))
        keep = np.flatnonzero(near)
        if len(keep) < len(near):
            alive, prints, planes, over = alive[keep], prints[keep], planes[keep], over[keep]
            counters = [c[keep] for c in counters]
            near = near[keep]
        if not len(alive):
            return out
    out[alive] = near
    return out


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ONES)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def links_in_groups(prints: np.ndarray, groups: np.ndarray, radius: int, units: int = 1 << 14) -> np.ndarray:
    """Join prints of a group that lie within ``radius`` bits; returns each print's root index.

    ``groups`` holds sorted group numbers. Prints that chain together in their group get the
    index of the first of them, so a group gives fewer links than it has members.
    """
    root = np.arange(len(prints))
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sizes = np.diff(np.append(starts, len(prints)))
    # Members of a group stand in blocks of 64; every member meets every block of its group.
    blocks = np.repeat(np.arange(len(starts)), -(-sizes // 64))
    first_block = np.cumsum(-(-sizes // 64)) - -(-sizes // 64)
    block_start = starts[blocks] + 64 * (np.arange(len(blocks)) - first_block[blocks])
    block_size = np.minimum(64, starts[blocks] + sizes[blocks] - block_start)
    columns = np.arange(64)
    planes = np.empty((len(blocks), 64), np.uint64)
    for i in range(0, len(blocks), 1024):
        at = np.minimum(block_start[i : i + 1024, None] + columns, len(prints) - 1)
        planes[i : i + 1024] = bit_planes(prints[at])
    group = np.repeat(np.arange(len(starts)), sizes)
    meets = -(-sizes // 64)[group]
    ends = np.cumsum(meets)
    for low in range(0, int(ends[-1]) if len(ends) else 0, units):
        unit = np.arange(low, min(low + units, ends[-1]))
        member = np.searchsorted(ends, unit, side="right")
        block = first_block[group[member]] + unit - (ends - meets)[member]
        near = within(prints[member], planes[block], radius)
        for b in range(64):
            hit = np.flatnonzero(((near >> np.uint64(b)) & np.uint64(1)).astype(bool) & (block_size[block] > b))
            _union(root, member[hit], block_start[block[hit]] + b)
    return root


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _masks(positions: list[int], radius: int) -> list[int]:
    """Masks of which at least one is equal in any two prints within ``radius`` on ``positions``.

    The positions are cut into ``radius + 2`` runs; at least two of them are untouched.
    """
    runs = np.array_split(positions, radius + 2)
    return [sum(1 << int(b) for r in pair for b in r) for pair in combinations(runs, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    radius: int = 2,
    split_above: int = 1 << 14,
) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits. ``component_id`` is
    the smallest id reachable over links, the document's own included. Empty and null texts have
    fingerprint 0 and link like any other. Repeated rows are all returned; other columns are
    ignored.

    Classes that agree on half of the bits meet in a group. A group of over ``split_above``
    classes is dealt out again by half of its remaining bits, which bounds every group
    by the number of values of the other half.
    """
    prints = checkpointed(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    wide = _masks(list(range(64)), radius)
    keyed = classes.select(
        "fingerprint", "node", F.explode(F.array([F.struct(F.lit(_signed(m)).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value")) for m in wide])).alias("key")
    ).select("fingerprint", "node", "key.*")
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
    keyed = keyed.join(sizes, ["mask", "value"])
    finer = F.lit(None)
    for m in wide:
        rest = [b for b in range(64) if not m >> b & 1]
        masks = F.array([F.lit(_signed(m | s)) for s in _masks(rest, radius)])
        finer = F.when(F.col("mask") == _signed(m), masks).otherwise(finer)
    keyed = keyed.withColumn("mask", F.explode(F.when(F.col("members") > split_above, finer).otherwise(F.array("mask"))))
    keyed = keyed.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint", "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        n = 0

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            mask, value, prints_, node = rows
            new = np.ones(len(mask), bool)
            new[1:] = (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])
            root = links_in_groups(prints_.view(np.uint64), np.cumsum(new), radius)
            tied = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

        for batch in batches:
            held.append(np.array([c.to_numpy() for c in batch.columns], np.int64))
            n += batch.num_rows
            if n >= 1 << 16:
                rows = np.concatenate(held, axis=1)
                # The last group may go on in the next batch.
                last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield linked(rows[:, :cut])
                held, n = [rows[:, cut:]], rows.shape[1] - cut
        if n:
            yield linked(np.concatenate(held, axis=1))

    grouped = keyed.repartition("mask", "value").sortWithinPartitions("mask", "value", "node")
    components = connected_components(grouped.mapInArrow(link, "a long, b long"))
    named = classes.join(components, "node", "left").select(F.col("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with all their columns, but of each component only the document with the smallest id.

    Rows that share an id are one document, and the one whose text sorts first stands for it. A row
    without an id is known by its text, and only stays if no document with an id is close to it.
    """
    unnamed = F.lit(1 << 62) + F.pmod(F.xxhash64(text_column), F.lit(1 << 62))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), unnamed).alias("key"), F.struct("*").alias("doc"))
    text = F.col("doc")[text_column]
    # Repeats are mostly dropped before rows move, and the join below finds the others where it needs them.
    repeats = Window.partitionBy("key").orderBy(text)
    once = rows.withColumn("n", F.row_number().over(repeats)).where("n = 1")
    found = near_duplicates(rows.select("key", text.alias("text")), "key", "text", shingle, radius)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    return once.join(copies, "key", "left_anti").select("doc.*")
