"""The corpus pipeline: every stage's decisions reach the next one."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # A made-up text without letters, which the first stage rejects.
    docs = docs.unionByName(spark.createDataFrame([(10**6, "123 456", None, None, 7)], docs.schema))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline_test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[1] == counts[0] - 1 and counts[2] < counts[1] and counts[2] == counts[3] == counts[4]
    assert docs.where("n_chars <> length(text)").count() == 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == counts[4] and encoded.where("n_tokens = 0").count() <= docs.where("text = ''").count()


def test_language_stage_drops_languages_that_training_lacks(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up texts in scripts that no labelled document uses, one with a Latin name in it, and an English one.
    texts = ["Сегодня утром мы долго шли вдоль реки", "今天早上 我们沿着河边 走了很久", "Вчера мы купили новый Linux в магазине", "We walked along the river this morning"]
    added = spark.createDataFrame([(10**6 + i, text, None, None, len(text)) for i, text in enumerate(texts)], docs.schema)
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(added), sf001)
    assert [r.doc_id for r in kept.where(f"doc_id >= {10**6}").collect()] == [10**6 + 3]
    assert kept.count() == docs.count() + 1
