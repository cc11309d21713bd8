"""Prepares a corpus for training: from raw documents to token ids, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, decontaminate, quality, secrets, simhash
from eventlens.llm.queries import labelled, vocabulary
from eventlens.llm.rows import cut, table

MIN_QUALITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = quality.train(labelled(spark, root, 4, 2))
    scored = quality.score(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("__text")), machine, "__text")
    return scored.filter(F.col("quality") >= MIN_QUALITY).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, then text hash."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    marked = simhash.fingerprints(docs.select("text", order.alias("order"))).select("order", "fingerprint")
    # Components are named after the first document of each fingerprint, told apart by number.
    marked = cut(marked.groupBy("fingerprint").agg(F.min("order").alias("order")))
    groups = simhash.components(marked.select(F.col("fingerprint").alias("doc_id"), "fingerprint"), "doc_id", 4)
    first = groups.join(marked, "fingerprint").groupBy("component_id").agg(F.min("order").alias("kept")).select("kept.*")
    own = docs.withColumns({"__unnamed": F.col("doc_id").isNull(), "__id": F.coalesce("doc_id", F.lit(0)), "__hash": F.xxhash64("text")})
    first = first.select(F.col("unnamed").alias("__unnamed"), F.coalesce("id", F.lit(0)).alias("__id"), F.col("hash").alias("__hash"))
    keys = ["__unnamed", "__id", "__hash"]
    return own.join(first, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("__text"))
    found = decontaminate.find_passages(whole, table(spark, root, "benchmark"), "__text")
    return found.filter("n_hit = 0").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars brought up to date."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, vocabulary()).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result. Each stage is written to the shared checkpoint folder and read again."""
    docs = table(spark, sf_dir, "documents")
    cut(spark.range(0))  # settles the checkpoint folder
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
