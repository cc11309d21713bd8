"""The corpus pipeline on the stored sample and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = [(None, None, "en", "s", None), (None, "", "en", "s", 0), (5000, "token = 'made1up2for3the4test'", "en", "s", 9)]
    odd = docs.union(spark.createDataFrame(extra, docs.schema)).union(docs.limit(20))  # repeated rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, sf001)
        assert kept.columns == docs.columns, name
        assert stage(spark, odd.limit(0), sf001).count() == 0
        if name == "near duplicates":
            assert kept.groupBy("doc_id").count().filter("count > 1").count() == 0
        if name == "secrets":
            assert kept.filter("doc_id = 5000").first().text.startswith("[SECRET]")
            assert kept.filter(F.length("text") != F.col("n_chars")).count() == 0


def test_run_returns_tokens_of_what_is_left(spark, sf001):
    done = corpus_pipeline.run(spark, sf001)
    assert 0 < done.count() < 1000 and done.filter(F.size("token_ids") != F.col("n_tokens")).count() == 0
