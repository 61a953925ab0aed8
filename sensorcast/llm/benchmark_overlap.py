"""Benchmark passages inside documents, found with an FM-index over each piece of the corpus.

The benchmark items are the queries: every window of 10 consecutive item words, or the whole item if it is shorter.
Each piece of a few MB of documents gets its own index, made and searched within one task:

- Words that occur in no item cannot be part of a match. Each of them ends the text before it, like the end of a
  document, so suffixes are compared only up to the next such word and sorting takes few passes.
- All windows are searched backwards at the same time, one word at a time, by ranks in a wavelet matrix.
- The index keeps every eighth text position; an occurrence walks back to the next kept one to learn its place.

The corpus is read once and not shuffled. Items are handed to the tasks in blocks of at most BLOCK_BYTES of text; each
further block reads the corpus once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.storage import table
from sensorcast.llm.words import ALPHANUMERIC, Words, pieces

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
SAMPLED = 8


@dataclass
class Phrases:
    """Windows of benchmark items as rows of word numbers, filled up with 0 on the left."""

    vocabulary: np.ndarray  # sorted word hashes; word number i + 1 is vocabulary[i]
    windows: np.ndarray
    lengths: np.ndarray
    window_of: np.ndarray  # pairs of a window and an item that holds it, sorted by window
    item_of: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]]) -> Phrases:
        words = Words([text for _, text in items], ALPHANUMERIC)
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        rows, owners = [np.zeros((0, WINDOW_WORDS), np.int64)], []
        for (item, _), begin, end in zip(items, words.first[:-1], words.first[1:], strict=True):
            own = numbers[begin:end] + 1
            if len(own) >= WINDOW_WORDS:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, WINDOW_WORDS))
            elif len(own):
                rows.append(np.pad(own, (WINDOW_WORDS - len(own), 0))[None])
            owners += [item] * (max(1, len(own) - WINDOW_WORDS + 1) if len(own) else 0)
        windows, window_of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        order = np.argsort(window_of.ravel(), kind="stable")
        return cls(vocabulary, windows, (windows > 0).sum(axis=1), window_of.ravel()[order], [owners[i] for i in order])


class WaveletMatrix:
    """Counts of a number among the first i entries of a sequence, for many pairs at once."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(int(largest).bit_length())):
            ones = ((values >> bit) & 1).astype(bool)
            ranks = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((bit, ranks, len(values) - int(ranks[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(end)
        for bit, ranks, zeros in self.levels:
            one = ((value >> bit) & 1).astype(bool)
            begin = np.where(one, zeros + ranks[begin], begin - ranks[begin])
            end = np.where(one, zeros + ranks[end], end - ranks[end])
        return end - begin


class FMIndex:
    """Full-text index of a sequence of word numbers in which every 0 ends a text; the last entry is 0."""

    def __init__(self, text: np.ndarray, largest: int):
        rank = suffix_ranks(text)
        order = np.empty(len(text), np.int64)
        order[rank] = np.arange(len(text))
        self.before = np.where(order > 0, text[order - 1], 0)
        self.smaller = np.cumsum(np.bincount(text, minlength=largest + 2)) - np.bincount(text, minlength=largest + 2)
        self.matrix = WaveletMatrix(self.before, largest)
        # Places at a text's start are kept too: nothing precedes them that could be walked to.
        kept = (order % SAMPLED == 0) | (self.before == 0)
        self.kept, self.kept_before, self.places = kept, np.cumsum(kept) - kept, order[kept]

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index rows of the suffixes that begin with each window, as first and end."""
        first, end = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.before))
        open_ = np.arange(len(windows))
        for word in windows.T[::-1]:
            open_ = open_[(word[open_] > 0) & (first[open_] < end[open_])]
            w = word[open_]
            first[open_] = self.smaller[w] + self.matrix.rank(w, first[open_])
            end[open_] = self.smaller[w] + self.matrix.rank(w, end[open_])
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text where the suffixes of these index rows begin."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            at = rows[walking]
            word = self.before[at]
            rows[walking] = self.smaller[word] + self.matrix.rank(word, at)
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.places[self.kept_before[rows]] + steps


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of each suffix when compared up to its first 0, ties between those going to the earlier one.

    Known orders of 1, 2, 4, ... words are combined; only suffixes that are still tied take part in the next pass.
    """
    order = np.argsort(text.astype(np.uint16) if len(text) and text.max() < 1 << 16 else text, kind="stable")
    ordered = text[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    new[ordered == 0] = True
    rank = np.empty(len(text), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    tied = order[~(new & np.append(new[1:], True))]
    depth = 1
    while len(tied):
        key = rank[tied] * len(text) + rank[tied + depth]
        sorted_ = np.argsort(key, kind="stable")
        tied, key = tied[sorted_], key[sorted_]
        group = key // len(text)
        start = np.append(True, group[1:] != group[:-1])
        new = np.append(True, key[1:] != key[:-1])
        at = np.arange(len(tied))
        rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(start, at, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        depth *= 2
    return rank


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Window number and first word of each occurrence of a window in the texts."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), max(0, len(phrases.vocabulary) - 1))
    known = phrases.vocabulary[at] == words.hashes if len(phrases.vocabulary) else np.zeros(len(at), bool)
    numbers = np.where(known, at + 1, 0)
    # A 0 after each text; of several 0 in a row the first one does.
    numbers = np.insert(numbers, words.first[1:], 0)
    place = np.insert(np.arange(len(known)), words.first[1:], -1)
    useful = np.append(True, (numbers[1:] > 0) | (numbers[:-1] > 0))
    numbers, place = numbers[useful], place[useful]
    index = FMIndex(numbers, len(phrases.vocabulary))
    first, end = index.search(phrases.windows)
    counts = end - first
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(window)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return window, place[index.locate(rows)]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal ranges covered by the given ones."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > ends[:-1])
    return list(zip(begins[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True))


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column("text"), SHARD_BYTES):
            words = Words(texts, ALPHANUMERIC)
            window, begin = occurrences(words, phrases) if len(words.hashes) else (np.zeros(0, np.int64),) * 2
            end = begin + phrases.lengths[window]
            text = np.searchsorted(words.first, begin, "right") - 1
            hits, spans, items = ([[] for _ in texts] for _ in range(3))
            order = np.argsort(text, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if len(order) else []:
                t = text[own[0]]
                hits[t] = [{"from": a - words.first[t], "to": b - words.first[t]} for a, b in _ranges(begin[own], end[own])]
                spans[t] = [{"from": words.starts[a + words.first[t]] - words.text_starts[t], "to": words.ends[b + words.first[t] - 1] - words.text_starts[t]} for a, b in ((h["from"], h["to"]) for h in hits[t])]
                found = np.unique(window[own])
                pairs = np.concatenate([np.arange(a, b) for a, b in zip(np.searchsorted(phrases.window_of, found), np.searchsorted(phrases.window_of, found, "right"), strict=True)])
                items[t] = sorted({phrases.item_of[p] for p in pairs})
            ranges = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.record_batch(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(words.counts, pa.int64()), pa.array(hits, ranges), pa.array(spans, ranges), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "spans", "items"],
            )


def _blocks(items: DataFrame) -> Iterator[Phrases]:
    """The items in blocks of bounded size, at least one."""
    block, size, made = [], 0, False
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna().toLocalIterator():
        text = text.encode()
        if block and size + len(text) > BLOCK_BYTES:
            yield Phrases.of(block)
            block, size, made = [], 0, True
        block.append((item, text))
        size += len(text)
    if block or not made:
        yield Phrases.of(block)


def benchmark_overlap(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that are part of a benchmark passage.

    documents: doc_id and text; items: item_id and text; other columns are ignored. Words are runs of ASCII letters
    (A-Z as a-z), digits and non-ASCII characters. Items without words, text or id match nothing.
    Returns one row per doc_id: n_words, hits (word ranges that windows cover), spans (the same as ranges of UTF-8
    bytes) and items (ids of the items with an occurring window). Null texts have no words. Rows that repeat a doc_id
    give one row, as do all rows without an id.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    span = "array<struct<from: bigint, to: bigint>>"
    found = [docs.mapInArrow(partial(_search, phrases=block), f"doc_id bigint, n_words bigint, hits {span}, spans {span}, items array<string>") for block in _blocks(items)]
    joined = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(F.when(F.size(c) > 0, F.col(c)))).alias(c) for c in ("hits", "spans", "items")),
    )
    return joined.withColumns({"hits": _merged("hits"), "spans": _merged("spans"), "items": F.array_sort(F.array_distinct("items"))})


def _merged(ranges: str):
    """Overlapping and touching ranges of the column as one each."""
    return F.expr(f"""
        aggregate(array_sort({ranges}), cast(array() AS array<struct<from: bigint, to: bigint>>), (done, r) ->
            CASE WHEN size(done) > 0 AND r.from <= element_at(done, -1).to
                 THEN concat(slice(done, 1, size(done) - 1), array(named_struct('from', element_at(done, -1).from, 'to', greatest(element_at(done, -1).to, r.to))))
                 ELSE concat(done, array(r)) END)""")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (n, r) -> n + r.to - r.from)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )
