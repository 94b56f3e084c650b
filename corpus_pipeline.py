"""From raw documents to packed training sequences, in stages that each write their result.

Every stage is a function of (spark, docs, folder): ``docs`` is what the stage before it kept, and
``folder`` holds the source tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import language, mixing, packing, quality_model, simhash
from lakeloom.session import job_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all of them, rejects."""
    model = quality_model.fit_quality(docs)
    return docs.where(quality_model.quality_of(F.col("text"), model) >= quality_model.KEPT_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = language.learn_languages(docs)
    return docs.where(language.language_of(F.col("text"), model)["accepted"])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight; documents of small sources repeat."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, capacity=4096)


STAGES = [
    ("quality", keep_quality),
    ("language", keep_known_languages),
    ("near duplicates", drop_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored as Parquet."""
    out = job_dir(spark, "corpus", fresh=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
