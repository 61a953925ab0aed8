"""Removal of passages that repeat across documents, found by sorting suffixes to a limited depth.

Every 50-byte string of every text is looked at, so the suffixes are never shuffled one by one:

1. The first digit of a suffix is the smallest hash among the 8-byte strings of its first 50 bytes. Neighbouring
   suffixes mostly share it, so they travel as one run of text to the bucket of that digit. Equal 50-byte strings have
   the same digit and meet in the same bucket.
2. Runs that a task sees in several documents are sent once, for the smallest document; the others are settled there.
   A passage in very many documents thus reaches its bucket once for each few MB of text, not once for each document.
3. Within a bucket, suffixes are sorted by their next bytes, most significant first, and a group of one leaves after
   each pass. The groups left after 50 bytes are exactly the repeated strings.

The number of buckets follows the size of the corpus, so that a bucket stays at a few MB.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.storage import table
from sensorcast.llm.words import mix, pieces, release_memory

DEPTH = 50
GRAM = 8
BUCKET_BYTES = 3 << 20
#: Texts whose runs are packed together; larger packs compress better.
SENT_BYTES = 4 << 20

#: Where each sorting pass reads eight bytes of a suffix; together they cover its first 50 bytes.
PASSES = ((0, 8), (16, 24), (32, 40, 42))

_ODD = np.uint64(0xD6E8FEB86659FD93)


def _words_at_every_byte(data: bytes) -> np.ndarray:
    """The eight bytes from each position, as a number."""
    return np.ndarray((len(data),), "<u8", buffer=data + bytes(8), strides=(1,))


def _first_digits(data: bytes) -> np.ndarray:
    """Smallest hash among the grams of the DEPTH bytes from each position."""
    least = (mix(_words_at_every_byte(data)) >> np.uint64(32)).astype(np.uint32)
    width, grams = 1, DEPTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into runs of suffixes with one first digit, packed by bucket; repeats within a piece are settled."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, texts in pieces(batch.column("text"), SENT_BYTES):
            data = b"".join(texts)
            if len(data) < DEPTH:
                continue
            begins = np.cumsum([0, *map(len, texts)])
            digits = _first_digits(data)
            cut = np.zeros(len(data) + DEPTH, bool)
            cut[1 : len(data)] = digits[1:] != digits[:-1]
            cut[begins[:-1]] = True
            long = np.flatnonzero(np.diff(begins) >= DEPTH)
            cut[begins[long + 1] - DEPTH + 1] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data)) + DEPTH - 1
            text = np.searchsorted(begins, starts, "right") - 1
            inside = (text < len(texts)) & (starts + DEPTH <= begins[np.minimum(text + 1, len(texts))])
            starts, ends, text = starts[inside], ends[inside], text[inside]
            doc = ids[first + text]
            # Runs are only compared within this piece, so Python's own hash serves and takes no arrays.
            run = np.fromiter((hash(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.int64, len(starts))
            order = np.lexsort((doc, run))
            new = np.append(True, run[order][1:] != run[order][:-1])
            smallest = doc[order][new][np.cumsum(new) - 1]
            settled = np.zeros(len(order), bool)
            settled[order] = doc[order] > smallest
            at = (starts - begins[text]).astype(np.int32)
            size = (ends - starts).astype(np.int32)
            bucket = (mix(digits[starts].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            out_bucket, out = [int(bucket[0]) if len(bucket) else 0], [_packed(doc[settled], at[settled], size[settled], None)]
            open_runs = np.flatnonzero(~settled)
            open_runs = open_runs[np.argsort(bucket[open_runs], kind="stable")]
            for group in np.split(open_runs, np.flatnonzero(np.diff(bucket[open_runs])) + 1):
                if len(group):
                    out_bucket.append(int(bucket[group[0]]))
                    out.append(_packed(doc[group], at[group], size[group], b"".join([data[a:b] for a, b in zip(starts[group].tolist(), ends[group].tolist(), strict=True)])))
            yield pa.record_batch([pa.array(out_bucket, pa.int32()), pa.array(out, pa.binary())], ["bucket", "runs"])


def _packed(doc: np.ndarray, at: np.ndarray, size: np.ndarray, data: bytes | None) -> bytes:
    """Runs as one compressed Arrow stream: document, place in it, length, and the bytes of all runs if still open.

    Documents and places are written as differences, which are small and compress well.
    """
    batch = pa.record_batch([pa.array(np.diff(doc, prepend=doc.dtype.type(0))), pa.array(np.diff(at, prepend=np.int32(0))), pa.array(size)], ["doc", "at", "size"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    head = sink.getvalue().to_pybytes()
    body = b"" if data is None else _codec().compress(data, asbytes=True)
    return len(head).to_bytes(4, "little") + (0 if data is None else len(data)).to_bytes(8, "little") + head + body


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    head, size = int.from_bytes(packed[:4], "little"), int.from_bytes(packed[4:12], "little")
    runs = pa.ipc.open_stream(packed[12 : 12 + head]).read_all().combine_chunks()
    data = _codec().decompress(packed[12 + head :], size, asbytes=True) if size else b""
    return np.cumsum(runs.column("doc").to_numpy()), np.cumsum(runs.column("at").to_numpy(), dtype=np.int32), runs.column("size").to_numpy(), data


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=6)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of documents that a smaller document also holds, from the runs of whole buckets."""
    waiting = defaultdict(list)
    for batch in batches:
        for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            if int.from_bytes(packed[4:12], "little"):
                waiting[bucket].append(packed)
            else:
                doc, at, size, _ = _unpacked(packed)
                yield _spans(doc, at, size)
    while waiting:
        _, packed = waiting.popitem()
        parts = [_unpacked(p) for p in packed]
        doc, at, size = (np.concatenate([p[i] for p in parts]) for i in range(3))
        yield _spans(*_repeated_runs(doc, at, size, b"".join(p[3] for p in parts)))
        release_memory()


def _spans(doc: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(doc, pa.int64()), pa.array(at, pa.int32()), pa.array(at + size, pa.int32())], ["doc_id", "from", "to"])


def _repeated_runs(doc: np.ndarray, at: np.ndarray, size: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes of the runs to DEPTH bytes; merge those that a smaller document repeats into spans."""
    begins = np.cumsum(size, dtype=np.int64) - size
    counts = size - DEPTH + 1
    run = np.repeat(np.arange(len(size), dtype=np.int32), counts)
    suffix = np.arange(len(run), dtype=np.int32) + np.repeat((begins - (np.cumsum(counts) - counts)).astype(np.int32), counts)
    words = _words_at_every_byte(data)
    group = np.zeros(len(suffix), np.uint64)
    for number, offsets in enumerate(PASSES):
        for offset in offsets:
            group = (group ^ words[suffix + offset]) * _ODD
            group ^= group >> np.uint64(32)
        if number < len(PASSES) - 1:
            # Only groups of one must be found here, so 40 bits of the group and the place can be sorted as one number.
            bits = np.uint64(max(1, int(len(suffix)).bit_length()))
            ordered = np.sort((group >> bits << bits) | np.arange(len(suffix), dtype=np.uint64))
            order, ordered = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), ordered >> bits
        else:
            order = np.argsort(group)
            ordered = group[order]
        same = np.append(False, ordered[1:] == ordered[:-1]) if len(ordered) else np.zeros(0, bool)
        more = same.copy()
        more[:-1] |= same[1:]
        keep = order[more]
        if number < len(PASSES) - 1:
            keep.sort()
        suffix, run, group = suffix[keep], run[keep], group[keep]
    if not len(suffix):
        return doc[:0], at[:0], size[:0]
    new = np.append(True, group[1:] != group[:-1])
    smallest = np.minimum.reduceat(doc[run], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.sort(suffix[doc[run] > smallest])
    if not len(hit):
        return doc[:0], at[:0], size[:0]
    edge = np.flatnonzero(np.append(True, np.diff(hit) > 1))
    first, last = hit[edge], hit[np.append(edge[1:], len(hit)) - 1]
    owner = np.searchsorted(begins, first, "right") - 1
    return doc[owner], (at[owner] + first - begins[owner]).astype(np.int32), (last - first + DEPTH).astype(np.int32)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte ranges of each text that consist of 50-byte strings which a document with a smaller id also holds.

    documents: doc_id (bigint) and text (string); other columns are ignored. An id belongs to one text; exact copies of
    a row count as one. Returns doc_id and spans (array of from, to; they may overlap) for documents that have any.
    Null texts, texts under 50 bytes and rows without an id neither give nor get a span.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    runs = docs.mapInArrow(partial(_send, buckets=buckets), "bucket int, runs binary").repartition(buckets, "bucket")
    spans = runs.mapInArrow(_repeats, "doc_id bigint, from int, to int")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted maximal ranges covered by the spans."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["from"], s["to"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for begin, end in removed:
        kept.append(text[at:begin])
        at = end
    return b"".join([*kept, text[at:]])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text = (text or "").encode()
            removed = merged(spans or [])
            rows.append((len(text), sum(b - a for a, b in removed), len(removed), hashlib.sha256(without(text, removed)).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document, as sizes and a digest of the remaining bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(_digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            texts.append(without(text.encode(), merged(spans)).decode(errors="ignore") if text and spans else text)
        columns = [pa.array(texts, f.type) if f.name == "text" else batch.column(f.name) for f in batch.schema if f.name != "spans"]
        yield pa.record_batch(columns, [f.name for f in batch.schema if f.name != "spans"])


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the spans cut out of their texts; what is left of a split character goes too.

    spans: doc_id and spans, an array of from and to in UTF-8 bytes, as repeated_spans returns them.
    """
    spans = spans.select(F.col("doc_id"), F.col("spans"))
    return documents.drop("spans").join(spans, "doc_id", "left").select(*documents.drop("spans").columns, "spans").mapInArrow(_cut, documents.drop("spans").schema)
