"""The corpus operators over a folder of tables, with the settings used in production."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import chat, language, metric_tree, mixing, packing, quality_model, ratio_filter, shingle_join, simhash, token_files
from lakeloom.session import job_dir

#: Id that ends each document in token files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and sum up each document's ids."""
    out = job_dir(spark, "token_files", fresh=True)
    token_files.write_token_files(_table(spark, folder, "documents"), out, _tokenizer(), END_ID)
    read = token_files.read_token_files(spark, out)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fourth of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.accepted")


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return metric_tree.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of quality of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    score = quality_model.quality_of(F.col("text"), quality_model.fit_quality(docs))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= quality_model.KEPT_FROM)


def chat_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def ratio_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, likelihood ratio and verdict of every document; good, harmless ones are trusted."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    rules = ratio_filter.rules_of(F.col("text"), ratio_filter.fit_ratios(docs, trusted))
    found = docs.select("doc_id", rules.alias("rules")).select("doc_id", "rules.*")
    return found.select(*[c for c in found.columns if c != "score"], "score")


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in packed sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), END_ID, capacity=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word shingles and near-duplicate component of every document."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), width=5, percent=80)
