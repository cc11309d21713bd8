"""The text jobs over whole stored tables: documents, pages, embeddings and benchmark in one folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (bpe, decontaminate, hamming, html, language_model, manifest, minhash, quality, resample,
                           secrets, simhash, token_counts, toxicity)
from eventlens.llm.rows import cut, id_hash, table

#: Ranks of the byte-level vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NEIGHBOURS = 10


def vocabulary(folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes()


def fold(parts: int, held_out: int) -> Column:
    """Whether a document belongs to the part that is kept from training."""
    return F.pmod(id_hash("doc_id"), F.lit(parts)) == held_out


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents").select("doc_id", "text")


def labelled(spark: SparkSession, root: str, parts: int, held_out: int) -> DataFrame:
    """Documents with their labels, without the held-out part."""
    labels = table(spark, root, "labels").select("doc_id", "quality", "toxic").filter(~fold(parts, held_out))
    return documents(spark, root).join(labels, "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, by a lexicon learned from four fifths of the labelled ones."""
    lexicon = toxicity.learn(labelled(spark, root, 5, 0))
    return toxicity.score(documents(spark, root), lexicon).select(
        "doc_id", fold(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = html.extract(table(spark, root, "pages").select("page_id", "url", "html"), to="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a suffix tree learned from six sevenths of them."""
    docs = documents(spark, root)
    texts = docs.filter(~fold(7, 2)).select("text")
    counts = cut(language_model.word_counts(texts).select("key", "n"))
    tree = language_model.learn(texts, counts)
    return language_model.score(docs, tree).select(
        "doc_id", fold(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The exact nearest vectors, by differing signs, of every twentieth vector."""
    codes = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code"))
    found = hamming.nearest(codes, codes.filter("id % 20 = 0"), NEIGHBOURS)
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    ranks = vocabulary()
    decoded = bpe.decode(bpe.encode(documents(spark, root), ranks).drop("text"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontaminate.find_passages(documents(spark, root), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, root), words_per_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each line of every document; a document without text has one row without a line."""
    found = token_counts.count_sections(documents(spark, root), vocabulary()).select("doc_id", F.posexplode_outer("sections"))
    return found.select("doc_id", F.col("pos").alias("line"), "col.start", "col.end", "col.n_tokens", "col.n_crossing")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    spans = secrets.find_secrets(documents(spark, root))
    written = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    known = F.filter("secrets", lambda s: s.kind != "entropy")
    return spans.select("doc_id", *(of(k).alias(f"n_{k}") for k in secrets.KINDS[:3]),
                        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, by a machine trained on three quarters of the labelled ones."""
    machine = quality.train(labelled(spark, root, 4, 2))
    return quality.score(documents(spark, root), machine).select(
        "doc_id", fold(4, 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hashes that prove each document unchanged, checked against copies of a third of them with letters in lower case."""
    docs = table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = ["doc_id", "source", "lang", "n_chars"]
    folded = manifest.record_hash([*fields, F.translate("text", capitals, capitals.lower())])
    leaves = docs.select("doc_id", "lang", manifest.record_hash([*fields, "text"]).alias("leaf"),
                         F.when(id_hash("doc_id") % 3 == 0, folded).alias("changed"))
    built = manifest.build(leaves, "doc_id", "lang").withColumn("folded_root", F.element_at("version", -1))
    return built.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 5% of all longer documents that a draw by likeness to the benchmark picks, with everyone's weight."""
    found = resample.resample(documents(spark, root), table(spark, root, "benchmark"))
    features = sum((F.greatest(F.col("n_words") - k, F.lit(0)) for k in range(1, resample.LONGEST)), F.col("n_words"))
    return found.select("doc_id", features.alias("n_features"), "weight", "score", "rank")


def shingle_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one of each to keep."""
    return minhash.near_duplicates(documents(spark, root), words=4, percent=80)
