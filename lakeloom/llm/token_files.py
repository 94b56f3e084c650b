"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Frequent tokens get small ranks, and a rank takes one to four bytes. The lengths stand apart
from the values, four to a control byte, so a reader finds all positions of a document with
one table lookup per control byte and gathers the values without a loop.

A folder of token files holds two Parquet tables:

* ``ranks``: one row with the token id of every rank,
* ``documents``: one row per document in ascending id order, with its number of tokens, its
  control and value bytes, and its place (``part``, and the tokens before it in that part).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeloom.llm.encoder import word_encoder

#: Bytes of each of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` turned into these bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    stored = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = stored[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= stored[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def token_ids(text, tokenizer: str, end_id: int | None = None):
    """Column of a text's token ids as little-endian unsigned 32-bit integers, end id included."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = word_encoder(tokenizer)
        return pd.Series([encoder.encode(t) + end for t in texts], dtype=object)

    return encode(text)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenize every whole text of ``docs`` and write the token files to ``folder``.

    Each text is encoded once, into a staging table beside the files; the corpus-wide token
    counts give the ranks. A null text counts as empty and holds the end id alone. Rows that
    share an id, or have none, are all kept (null ids first). Other columns are ignored.
    """
    spark = docs.sparkSession
    staged = docs.select(F.col(id_column).alias("doc_id"), token_ids(F.col(text_column), tokenizer, end_id).alias("ids"))
    staged.write.option("compression", "zstd").parquet(f"{folder}/staged")
    staged = spark.read.parquet(f"{folder}/staged")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(seen) > len(total):
                    seen[: len(total)] += total
                    total = seen
                else:
                    total[: len(seen)] += seen
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], ["token", "n"])

    counts = staged.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One entry per token in use: the vocabulary bounds it, not the corpus.
    ranked = [row.token for row in counts.orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame([(ranked,)], "tokens array<long>").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1)]
            packed = [pack(rank_of[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([c for c, _ in packed], pa.binary()),
                    pa.array([d for _, d in packed], pa.binary()),
                ],
                ["doc_id", "n_tokens", "control", "data"],
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            added = [pa.array(np.full(len(n), part, np.int64)), pa.array(starts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "part", "part_start"])

    id_type = staged.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_tokens long, control binary, data binary"
    coded = staged.mapInArrow(encode, columns).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "data")
    placed = coded.mapInArrow(place, f"{columns}, part long, part_start long")
    placed.write.option("compression", "zstd").parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before this one. ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{folder}/documents")
    token_of = np.array(spark.read.parquet(f"{folder}/ranks").first().tokens, "<u4")

    @pandas_udf("binary")
    def decode(control: pd.Series, data: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([token_of[unpack(*x)].tobytes() for x in zip(control, data, n)], dtype=object)

    # One row per part: the window sees the number of written files, not of documents.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return stored.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", decode("control", "data", "n_tokens").alias("ids")
    )
