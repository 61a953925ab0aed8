"""Spelling variants of the corpus's words, found in a variable-length gram index.

Two words are near if they differ by one inserted, deleted or replaced character.

1. A dictionary of frequent grams is built from all words. From each letter of a word starts one gram: the shortest
   one that is not in the dictionary, so common beginnings are followed by longer grams.
2. One edit only affects the grams that reach over its place. All other grams of a word stand unchanged in its near
   words. As a word has more letters than a gram, some always remain.
3. For each place of an edit, the lists of the remaining grams are merged: a near word stands in all of them. As the
   lists are only of use together, the remaining grams are hashed into one key, and words that share a key are
   candidates. That takes a few rows per word, however long the lists of single grams are.
4. Candidates are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.storage import stored
from sensorcast.llm.words import LOWER_ASCII, mix, prefix_hashes, range_hashes

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word's form is this many times as frequent as the word.
FORM_RATIO = 5
#: Words that share a key agree everywhere but within LONGEST_GRAM letters, so longer grams give far more candidates.
SHORTEST_GRAM, LONGEST_GRAM = 2, 3
#: A gram is frequent if it is more than one in this many of all grams of its length; bounds the dictionary.
GRAM_SHARE = 1000

LETTERS = "a-zÀ-ÿ"
_LOWER = LOWER_ASCII.tobytes()
_END = np.uint32(0)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _count(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    runs = re.compile(f"[{LETTERS}]{{{least},}}")
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column("text").cast(pa.binary()):
            counts.update(runs.findall((text.as_py() or b"").translate(_LOWER).decode()))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of the texts, with A-Z in lower case, and how often they occur (n).

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF. Shorter and rarer words are left out. Null
    texts have no words; columns besides text are ignored, and repeated rows count again.
    """
    counted = documents.select(F.col("text").cast("string")).mapInArrow(partial(_count, least=least_letters), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The words of a batch laid end to end as code points, an end mark after each."""

    def __init__(self, words: list[str]):
        data = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.is_letter = data != _END
        ends = np.flatnonzero(~self.is_letter)
        #: Position of the end mark of the word that each letter or end mark belongs to, and of the word's first letter.
        self.end = np.repeat(ends, np.diff(ends, prepend=-1))
        self.start = np.repeat(np.append(0, ends[:-1] + 1), np.diff(ends, prepend=-1))
        self.prefix = prefix_hashes(data)

    def grams(self, starts: np.ndarray, size: int) -> np.ndarray:
        return range_hashes(self.prefix, starts, starts + size)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = Letters(batch.column("word").to_pylist())
        for size in range(SHORTEST_GRAM, LONGEST_GRAM):
            starts = np.flatnonzero(letters.is_letter & (np.arange(len(letters.end)) + size <= letters.end + 1))
            keys, counts = np.unique(letters.grams(starts, size), return_counts=True)
            yield pa.record_batch([pa.array(np.full(len(keys), size)), pa.array(keys.view(np.int64)), pa.array(counts)], ["size", "gram", "n"])


def gram_dictionary(words: DataFrame, share: int = GRAM_SHARE) -> np.ndarray:
    """Sorted hashes of the frequent grams of all words: at most `share` for each length."""
    counts = words.select("word").mapInArrow(_count_grams, "size bigint, gram bigint, n bigint").groupBy("size", "gram").agg(F.sum("n").alias("n"))
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    frequent = counts.where(F.col("n") > max(1, letters // share)).select("gram").toArrow().column("gram")
    return np.sort(frequent.to_numpy().view(np.uint64))


def gram_ends(letters: Letters, dictionary: np.ndarray) -> np.ndarray:
    """For each letter, where the gram that starts there ends: the shortest gram outside the dictionary.

    A gram also ends after the end mark. Whether it goes on only depends on what it holds, so an edit outside a gram
    never changes it.
    """
    ends = np.minimum(np.arange(len(letters.end)) + SHORTEST_GRAM, letters.end + 1)
    growing = np.flatnonzero(letters.is_letter)
    for size in range(SHORTEST_GRAM, LONGEST_GRAM):
        growing = growing[(growing + size <= letters.end[growing]) & (ends[growing] == growing + size)]
        if not len(growing) or not len(dictionary):
            break
        hashes = letters.grams(growing, size)
        growing = growing[dictionary[np.minimum(np.searchsorted(dictionary, hashes), len(dictionary) - 1)] == hashes]
        ends[growing] += 1
    return ends


def _keys(batches: Iterator[pa.RecordBatch], dictionary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word and place of an edit, the hash of all grams that the edit leaves alone.

    changed: whether the place is a letter of the word (replaced, or missing in the near word) or a gap between letters
    (where the near word has one more).
    """
    for batch in batches:
        letters = Letters(batch.column("word").to_pylist())
        at = np.flatnonzero(letters.is_letter)
        ends = gram_ends(letters, dictionary)[at]
        grams = range_hashes(letters.prefix, at, ends)
        # Grams before the edit keep their distance from the word's start, grams after it that from its end.
        before, after = np.zeros(len(letters.end) + 2, np.uint64), np.zeros(len(letters.end) + 1, np.uint64)
        np.add.at(before, ends, mix(grams * _LEFT + (at - letters.start[at]).astype(np.uint64)))
        after[at] = mix(grams * _RIGHT + (letters.end[at] - at).astype(np.uint64))
        before, after = np.cumsum(before), np.append(np.cumsum(after[::-1])[::-1], np.uint64(0))
        # A gram that holds the end mark ends one place behind it, where the next word starts.
        first = before[letters.start] if len(letters.start) else before[:0]
        word = np.cumsum(~letters.is_letter) - ~letters.is_letter
        everywhere = np.arange(len(letters.end))
        left, right = before[everywhere] - first, after[everywhere] - after[letters.end]
        past = after[everywhere + 1] - after[letters.end]
        for changed, places, rest in ((True, at, past[at]), (False, everywhere, right)):
            keys = mix(left[places] * _LEFT + rest)
            yield pa.record_batch([batch.column("id").take(pa.array(word[places])), pa.array(keys.view(np.int64)), pa.array(np.full(len(places), changed))], ["id", "key", "changed"])


def near_words(words: DataFrame, share: int = GRAM_SHARE) -> DataFrame:
    """Pairs of words (word, near) that differ by one character, in both directions.

    words: distinct words of at least LONGEST_GRAM + 1 characters in a column word; others are ignored.
    """
    # Long words are only moved once, so a hash stands for the word. Words that share one are told apart at the end.
    named = words.select("word", F.xxhash64("word").alias("id"))
    keys = stored(named.mapInArrow(partial(_keys, dictionary=gram_dictionary(words, share)), "id bigint, key bigint, changed boolean"), "spelling_variants")
    changed, other = keys.where("changed").select("key", F.col("id").alias("a")), keys.select("key", F.col("id").alias("b"))
    likely = changed.join(other, "key").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = likely.join(named.select(F.col("id").alias("a"), "word"), "a").join(named.select(F.col("id").alias("b"), F.col("word").alias("near")), "b")
    pairs = stored(both.where("levenshtein(word, near, 1) = 1").select("word", "near"), "spelling_variants")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(documents: DataFrame, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of the documents, each with the much more frequent word that it is probably a variant of.

    documents: text (string); see count_words for what counts as a word. Returns one row per word: word, form (the near
    word of largest count, ties to the first in code-point order, if it is at least `ratio` times as frequent; else
    null), root (the last word when forms are followed), n, n_near (near words) and form_n (the form's count).
    An empty table gives no rows.
    """
    words = stored(count_words(documents, least_count=least_count), "spelling_variants")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * ratio
    found = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "spelling_variants")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """The last form of each word that has one. Each round doubles the steps; counts grow at each, so few are needed."""
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_variants")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
