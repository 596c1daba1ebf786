"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor left and is written before
the next one reads it, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.llm import mixing, neardup, packing, quality, secrets, words
from logshelf.operators.joins import bounded_broadcast


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the fixed quality rules and those learned from labels keep."""
    rules = quality.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge(docs, rules).where("kept").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = neardup.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    scanned = secrets.scan(docs, secrets.rarity_limits(docs))
    text = secrets.masked(F.col("record.text"), F.col("spans"))
    return scanned.select("record", text.alias("masked")).select(*[
        F.col("masked").alias(c) if c == "text" else F.length("masked").cast("long").alias(c) if c == "n_chars"
        else F.col("record")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixing.mixed(docs, words.count_words, (5.0, 2.0, 1.0), share=1.5, max_repeat=2.0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024, one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage's output is stored in the shared work folder."""
    root = new_work_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
