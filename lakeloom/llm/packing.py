"""Packing documents into training sequences of near-equal length.

Multiway differencing: every piece starts as a partial partition of its own. The two partial
partitions with the largest imbalance are merged with opposing order, the fullest window of one
onto the emptiest of the other, until one partition remains.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeloom.llm.encoder import word_encoder



def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt to ``windows`` groups with near-equal sums."""
    # A partial partition: (-imbalance, number, its windows by falling excess over the emptiest).
    # Windows that hold nothing are left out while there are any.
    heap = [(-s, i, [(s, (i,))]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = len(a) + len(b) - windows
        if shared <= 0:
            merged = a + b
        else:
            low_a, low_b = a[len(a) - shared :], b[len(b) - shared :]
            merged = a[: len(a) - shared] + b[: len(b) - shared]
            merged += [(x + y, (p, q)) for (x, p), (y, q) in zip(low_a, reversed(low_b))]
        merged.sort(key=lambda w: -w[0])
        if len(merged) == windows and merged[-1][0]:
            least = merged[-1][0]
            merged = [(x - least, p) for x, p in merged]
        made += 1
        heapq.heappush(heap, (-merged[0][0], made, merged))
    return [_flat(held) for _, held in heap[0][2]] if heap else []


def _flat(held: tuple) -> list[int]:
    out, todo = [], [held]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo.extend(x)
        else:
            out.append(x)
    return out


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows, by differencing, of which none exceeds ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = difference(sizes, windows)
        over = max((sum(sizes[i] for i in w) for w in dealt), default=0) - capacity
        if over <= 0:
            return dealt
        windows += max(1, over * windows // capacity // 2)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    piece: int = 512,
    batch_windows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: its ``doc_id``, its place in the document
    (``start``, ``length``, of ``doc_tokens``), its place in the packed data (``sequence_id``,
    ``offset``) and its ``ids`` as little-endian unsigned 32-bit integers.

    A document fills as many whole sequences as it can. The rest is cut into pieces of at most
    ``piece`` tokens, which are dealt out in batches of about ``batch_windows`` sequences. Each
    task packs the rows it reads, so nothing is shuffled and memory is bound by a batch and
    the longest document. A null text counts as empty and holds the end id alone; repeated
    documents are packed each time; other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        rest: list[tuple] = []
        held = 0

        def deal() -> None:
            nonlocal sequence
            for window in near_equal_windows([len(r[4]) // 4 for r in rest], capacity):
                offset = 0
                for i in sorted(window):
                    doc, start, length, tokens, ids = rest[i]
                    rows.append((doc, start, length, tokens, sequence, offset, ids))
                    offset += length
                sequence += 1
            rest.clear()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                whole = n - n % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, n, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                    sequence += 1
                for start in range(whole, n, piece):
                    cut = ids[4 * start : 4 * (start + piece)]
                    rest.append((doc, start, len(cut) // 4, n, cut))
                held += n
                if held >= capacity * batch_windows:
                    deal()
                    yield flush()
                    held = 0
        deal()
        yield flush()

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(id_column, text_column).mapInArrow(pack, schema)
