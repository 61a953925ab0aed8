"""From raw documents to token ids: each stage reads what the one before it kept.

run() writes every stage's result to the shared folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm import benchmark_overlap, language, near_duplicates, repeated_passages, sentencepieces
from sensorcast.llm.storage import stored, table
from sensorcast.llm.token_counts import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those of whose words the model of the labelled documents knows less than half.

    Those are texts in other scripts. Another language in a known script shares its n-grams and stays.
    """
    found = language.with_language(docs, language.train(docs.where(~language.held_out())))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("known") >= 0.5)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id also holds."""
    return _counted(repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs)))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    found = benchmark_overlap.benchmark_overlap(docs, table(spark, tables_dir, "benchmark"))
    return _counted(repeated_passages.remove_spans(docs, found.where(F.size("spans") > 0)))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left of each document, and the text decoded from them."""
    return sentencepieces.encode_and_decode(docs, tokenizer_path())


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the whole documents table after all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
