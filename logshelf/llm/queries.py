"""The jobs of this package over a folder of tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.llm import (extract, hard_negatives, importance, language, mixing, neardup, neighbours, packing, quality, secrets,
                          sharding, urls, warc, words)
from logshelf.llm.storage import settled

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SEED = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shuffled shards; with a 17th shard, documents would only move into it."""
    docs = table(spark, folder, "documents")
    path = new_work_root(spark, "shards")
    sharding.write_shards(docs, path, "doc_id", 16, SEED, F.coalesce(F.octet_length("text"), F.lit(0)))
    stored = sharding.read_shards(spark, path, docs.schema)
    doc = F.col("record")
    return stored.select(
        doc["doc_id"].alias("doc_id"), (F.coalesce(F.octet_length(doc["text"]), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(doc["text"], F.lit("")), "utf-8")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), sharding.shard_of(doc["doc_id"], 17, SEED).alias("grown_shard"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, repeated payloads once, then read back as one row per capture."""
    path = new_work_root(spark, "archives")
    pages = warc.mark_revisits(table(spark, folder, "pages"))
    warc.write_archives(pages, path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = warc.read_archives(spark, path).select(
        "record_id", "type", "concurrent_to", "headers", F.octet_length("payload").alias("bytes"),
        F.sha1("payload").alias("digest"), F.when(F.col("type") == "metadata", F.col("payload")).alias("payload"))
    captures = warc.assemble(records)
    stated = F.regexp_extract(F.element_at(F.col("response.headers"), "WARC-Payload-Digest"), "sha1:(.*)", 1)
    revisit = F.col("response.type") == "revisit"
    fact = lambda name: F.nullif(warc.warc_field(F.col("metadata.payload"), name), F.lit("")).cast("long")
    return captures.select(
        fact("page").alias("page_id"),
        F.when(revisit, fact("payloadLength")).otherwise(F.col("response.bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.col("response.digest")).alias("payload_digest"),
        F.col("response.type").alias("record_type"), fact("refersToPage").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the fixed and the learned quality rules keep it."""
    docs = table(spark, folder, "documents")
    judged = quality.judge(docs, quality.fit_rules(docs, table(spark, folder, "labels")))
    return judged.select("record.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (table(spark, folder, "pages").select("page_id", "url", extract.main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources at target weights takes."""
    docs = settled(table(spark, folder, "documents").select(
        "doc_id", "source", words.count_words(F.col("text")).alias("size"), mixing.draw(SEED, F.col("doc_id")).alias("draw")))
    cut = mixing.cuts(docs, SOURCE_WEIGHTS, share=1.5, max_repeat=2.0)
    return mixing.take(docs, cut, F.col("source"), F.col("draw"), F.col("size")).select(
        "doc_id", "size", "mix.source_size", "mix.target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024, one row per piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


ADDRESS_RULES = [
    urls.PathRule("allow", "com", "/"),
    urls.PathRule("block", "example.com", "/en/"),
    urls.PathRule("allow", "www.example.com", "/en/"),
    urls.PathRule("block", "net", "/es/"),
    urls.PathRule("block", "net", "/fr/"),
]


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by hand-written rules first and by rules mined from labels else."""
    pages = table(spark, folder, "pages")
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    mined = urls.mine_rules(pages.join(labels, "page_id"))
    host, path = urls.host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), urls.blocked(F.col("url"), mined).alias("mined"))
    fixed = urls.fitting_rule(F.col("host"), F.col("path"), ADDRESS_RULES)
    return judged.withColumn("fixed", fixed).select(
        "page_id", "host", "path", "fixed.rule",
        F.coalesce("fixed.verdict", F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every 50th one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    index = neighbours.fit_index(vectors, vectors.count())
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), index)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scanned = secrets.scan(docs, secrets.rarity_limits(docs))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return scanned.select("record.doc_id", number("assign"), number("access"), number("hex"),
                          F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
                          secrets.listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one document of each that stays."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 100th embedding; every 7th row's label is moved on by one, so that labels and nearness disagree at times."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"),
                                                     hard_negatives.quantized(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning, to measure accuracy."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3 == 1)
    known = language.learn(docs, ~F.col("held_out"))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), known).alias("found")).select("doc_id", "held_out", "found.*")
