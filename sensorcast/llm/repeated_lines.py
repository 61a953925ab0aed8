"""Removal of lines that many documents share, kept current as documents come and go.

A line's key is the digest of the line without white space at its ends and with A-Z in lower case. The index holds

- an exact table of how many documents hold each key, from which documents can be taken out again, and
- a cuckoo filter for each shard of the keys that are common now. Keys enter a filter when enough documents hold them
  and leave it when too few do.

Lines are first looked up in the filters, without a shuffle. Only what the filters let through is compared with the
exact table, so a filter's false alarms never drop a line. Documents are never changed: a line that is no longer common
is back in the next result.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.storage import stored, table
from sensorcast.llm.words import LOWER_ASCII

MIN_DOCUMENTS = 10
#: A filter has 4 places of 16 bits in each bucket (256 KB) and takes this many keys at most on average.
BUCKETS, PLACES = 1 << 15, 4
SHARD_KEYS = 100_000
#: Filters sent to every task (64 MB). Lines of further shards all go to the exact table.
SENT_SHARDS = 256
KICKS = 500

_WHITE_SPACE = b" \t\n\x0b\f\r"
_LOWER = LOWER_ASCII.tobytes()


@dataclass(frozen=True)
class LineIndex:
    """counts: key and n (documents that hold it). filters: shard and slots, null if a shard's filter is overfull."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line of a text; blank lines have an empty one. A null text is one empty line."""
    lines = [line.strip(_WHITE_SPACE) for line in (text or "").encode().translate(_LOWER).split(b"\n")]
    return [hashlib.md5(line, usedforsecurity=False).digest() if line else b"" for line in lines]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text"):
            counts.update(set(line_keys(text.as_py())) - {b""})
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["key", "n"])


def _places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number that deals a key to its shard, fingerprint (never 0) and first bucket of each key."""
    digits = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16).astype(np.int64)
    return digits[:, 13:] @ [65536, 256, 1], np.maximum(digits[:, :2] @ [256, 1], 1), digits[:, 2:5] @ [65536, 256, 1] % BUCKETS


def _step(prints):
    """Distance between the two buckets of a fingerprint, so that either leads to the other."""
    return prints * 0x5BD1 % BUCKETS


def insert(slots: array, fingerprint: int, bucket: int) -> bool:
    """Put a fingerprint into one of its buckets, moving others if both are full. False if no place was found."""
    for kick in range(KICKS):
        for at in (bucket, bucket ^ _step(fingerprint)):
            for place in range(at * PLACES, at * PLACES + PLACES):
                if not slots[place]:
                    slots[place] = fingerprint
                    return True
        place = bucket * PLACES + kick % PLACES
        slots[place], fingerprint = fingerprint, slots[place]
        bucket ^= _step(fingerprint)
    return False


def remove(slots: array, fingerprint: int, bucket: int) -> None:
    """Take one copy of an inserted fingerprint out."""
    for at in (bucket, bucket ^ _step(fingerprint)):
        for place in range(at * PLACES, at * PLACES + PLACES):
            if slots[place] == fingerprint:
                slots[place] = 0
                return


def _change_filter(shard: tuple, filters: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply a shard's changes. An overfull filter is given up: its lines then all go to the exact table."""
    old = filters.column("slots").to_pylist()
    slots = array("H", old[0] if old and old[0] else bytes(2 * BUCKETS * PLACES))
    fits = not old or old[0] is not None
    if changes.num_rows:
        _, prints, buckets = _places(changes.column("key").to_pylist())
        for fingerprint, bucket, common in sorted(zip(prints.tolist(), buckets.tolist(), changes.column("common").to_pylist(), strict=True), key=lambda x: x[2]):
            if common:
                fits = fits and insert(slots, fingerprint, bucket)
            else:
                remove(slots, fingerprint, bucket)
    return pa.table({"shard": pa.array([shard[0].as_py()], pa.int64()), "slots": pa.array([slots.tobytes() if fits else None], pa.binary())})


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    """Deal keys to shards by the same number as `_places`."""
    return keys.withColumn("shard", F.conv(F.hex(F.substring("key", 14, 3)), 16, 10).cast("bigint") % shards)


def update_index(index: LineIndex | None, added: DataFrame | None = None, removed: DataFrame | None = None, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """The index after documents were added or removed. Without an index, a new one is made.

    added, removed: documents with a text column; other columns are ignored. Every row counts as a document, repeated
    ones too; blank lines don't count. Removed documents must have been added before.
    """
    min_documents = index.min_documents if index else min_documents
    parts = [index.counts.withColumn("change", F.lit(0).cast("bigint"))] if index else []
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            counted = docs.select(F.col("text").cast("string")).mapInArrow(_count, "key binary, n bigint")
            parts.append(counted.select("key", F.lit(0).cast("bigint").alias("n"), (F.col("n") * sign).alias("change")))
    if not parts:
        raise ValueError("an index needs documents")
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    merged = stored(together.groupBy("key").agg(F.sum("n").alias("before"), F.sum(F.col("n") + F.col("change")).alias("n")), "repeated_lines")

    now, before = F.col("n") >= min_documents, F.col("before") >= min_documents
    common = merged.agg(F.count_if(now)).first()[0]
    shards = index.shards if index else 1
    rebuild = common > SHARD_KEYS * shards
    while common > SHARD_KEYS * shards:
        shards *= 2
    changes = merged.where(now if rebuild or not index else now != before).select("key", now.alias("common"))
    filters = index.filters if index and not rebuild else merged.sparkSession.createDataFrame([], "shard bigint, slots binary")
    changed = filters.groupBy("shard").cogroup(_with_shard(changes, shards).groupBy("shard")).applyInArrow(_change_filter, "shard bigint, slots binary")
    return LineIndex(merged.where("n > 0").select("key", "n"), stored(changed, "repeated_lines"), shards, min_documents)


def _look_up(batches: Iterator[pa.RecordBatch], filters: dict[int, bytes | None], shards: int, sent: int) -> Iterator[pa.RecordBatch]:
    """Keys of each document that may be common: those found in their shard's filter, and all of shards not sent."""
    numbers = np.array(sorted(k for k, v in filters.items() if v is not None), np.int64)
    slots = np.frombuffer(b"".join(filters[k] for k in numbers.tolist()), np.uint16).reshape(-1, BUCKETS, PLACES)
    empty = np.arange(shards) < sent
    empty[list(filters)] = False
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            keys = list(set(line_keys(text.as_py())) - {b""})
            if not keys:
                continue
            shard, prints, first = _places(keys)
            shard %= shards
            possible = ~empty[shard]
            if len(numbers):
                at = np.minimum(np.searchsorted(numbers, shard), len(numbers) - 1)
                found = (slots[at, first] == prints[:, None]).any(axis=1) | (slots[at, first ^ _step(prints)] == prints[:, None]).any(axis=1)
                possible &= found | (numbers[at] != shard)
            hits = np.flatnonzero(possible)
            if len(hits):
                same = pa.array(np.full(len(hits), row))
                yield pa.record_batch([batch.column("doc_id").take(same), batch.column("text_hash").take(same), pa.array([keys[i] for i in hits], pa.binary())], ["doc_id", "text_hash", "key"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, dropped = [], [], []
        for text, common in zip(batch.column("text"), batch.column("keys").to_pylist(), strict=True):
            text, common = text.as_py() or "", set(common or ())
            keep = [key not in common for key in line_keys(text)]
            texts.append("\n".join(line for line, kept in zip(text.split("\n"), keep, strict=True) if kept) if common else text)
            sizes.append(len(keep))
            dropped.append(len(keep) - sum(keep))
        yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_common_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """The documents without the lines that at least `min_documents` documents of the index hold.

    documents: doc_id (bigint) and text (string); other columns are ignored. Returns one row per input row: doc_id,
    text, n_lines (before dropping) and n_dropped. A null text becomes an empty one, which is one empty line. Blank
    lines stay. Repeated rows and rows without an id are treated like any other.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    filters = {r.shard: bytes(r.slots) if r.slots is not None else None for r in index.filters.where(F.col("shard") < SENT_SHARDS).collect()}
    possible = docs.mapInArrow(partial(_look_up, filters=filters, shards=index.shards, sent=SENT_SHARDS), "doc_id bigint, text_hash bigint, key binary")
    common = index.counts.where(F.col("n") >= index.min_documents).select("key")
    found = possible.join(common, "key").groupBy("doc_id", "text_hash").agg(F.collect_set("key").alias("keys"))
    found = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "keys")
    # Rows that repeat both id and text share one entry, which suits them all.
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select("doc_id", "text", "keys").mapInArrow(_cut, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents hold them, and a digest of what is left."""
    docs = table(spark, tables_dir, "documents")
    cut = drop_common_lines(docs, update_index(None, added=docs))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
