"""Token counts with a cache keyed by what a text says and by which tokenizer counted it.

Counting joins the digest of each text with the stored counts of the same tokenizer. Only texts that the cache does not
know are encoded, each distinct one once, and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast import workspace
from sensorcast.llm.storage import table
from sensorcast.llm.words import PIECE_BYTES, pieces

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CACHE_SCHEMA = "digest binary, n_tokens bigint"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens of texts as the tokenizer's own library does, without begin, end or added special tokens."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces_of = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces_of.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _count(batches: Iterator[pa.RecordBatch], name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    count = counter(name, content)
    for batch in batches:
        for first, texts in pieces(batch.column("content"), PIECE_BYTES):
            n = pa.array(count([t.decode() for t in texts]), pa.int64())
            yield pa.record_batch([batch.column("digest").slice(first, len(texts)), n], ["digest", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """Bytes and tokens of each whole text: doc_id, n_bytes and n_tokens, one row per input row.

    documents: doc_id and text; a null text counts as an empty one. tokenizer: a .json or .model file. cache_dir: a folder
    that runs share; each tokenizer version has its own table there. Rows appended twice by runs at the same time are
    harmless.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    cache_path = f"{cache_dir}/{hashlib.sha256(content).hexdigest()[:32]}"
    # An empty first append makes the table readable before anything is counted.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)

    docs = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"))
    docs = docs.withColumn("digest", content_digest(F.col("content")))
    # Copies are reduced to one row within each task, before texts are shuffled.
    distinct = docs.groupBy("digest").agg(F.first("content").alias("content"))
    misses = distinct.join(known, "digest", "left_anti")
    misses.select("digest", "content").mapInArrow(partial(_count, name=tokenizer, content=content), CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return docs.select("doc_id", "digest", F.octet_length("content").cast("bigint").alias("n_bytes")).join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def content_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over the context limit; the cache belongs to the folder."""
    cache = workspace.stable_dir(spark, "token_counts", workspace.fingerprint(tables_dir))
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer_path(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
