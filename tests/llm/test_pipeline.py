"""The corpus pipeline on small rows."""

import os
import random

import corpus_pipeline
from spanforge.llm.sizes import stored


def test_stages_keep_clean_documents(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.001")
    given = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = odd_docs.select("doc_id", "text", "lang", "shard", "start").toDF("doc_id", "text", "lang", "source", "n_chars")
    docs = given.union(odd.selectExpr("doc_id + 100000", "text", "lang", "cast(source as string)", "n_chars"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"test-{name}")
        kept.append(docs.count())
        if name != "packing":
            assert docs.columns == given.columns
            assert docs.select("doc_id").distinct().count() == docs.count() or name == "language"
    assert kept[0] == given.count() + 10 and kept[1] > 0.8 * given.count() and kept[2] > 0.9 * kept[1] and kept[3] == kept[2]
    assert docs.select("doc_id").distinct().count() == kept[3]


def prose(seed):
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(80))


def test_rows_are_judged_one_by_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a, b, c, d, e = map(prose, range(5))
    rows = [(None, a), (None, b), (None, a), (5, b), (7, c), (7, d), (7, d), (None, e)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (5, b), (7, c), (7, d), (0, e)])

    leak = max((r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()), key=len)
    mixed = spark.createDataFrame([(None, a), (None, leak), (7, c), (7, leak), (7, c)], "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, mixed, folder).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == sorted([(0, a), (7, c), (7, c)])

    mixed = docs.union(spark.createDataFrame([(None, "12 34", "en"), (7, None, "en")], docs.schema))
    assert corpus_pipeline.keep_known_languages(spark, mixed, folder).count() == len(rows)


def test_unlabelled_documents_stay(spark, data_root):
    texts = [prose(1), "日本語", "12 34 --", " ", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, os.path.join(data_root, "sf0.001"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
