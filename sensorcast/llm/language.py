"""Language of documents by word frequencies, with character n-grams for words that training did not see.

A word known from training counts with its log frequency in each language. An unseen word falls back to its n-grams of
four characters, then three, two and one: the longest length of which any n-gram is known decides. The scores of all
words of a text add up; the language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm.storage import stored, table
from sensorcast.llm.words import Words, mix, pieces, range_hashes

#: Training reads about this many documents of each language, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4000
#: Each language keeps its most frequent words and n-grams, up to this many; the model is sent to every task.
LANGUAGE_ENTRIES = 200_000
NGRAMS = (4, 3, 2, 1)
#: An n-gram says less than a word, and less the shorter it is.
BACKOFF = 0.4
UNDETERMINED = "und"

LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class LanguageModel:
    """keys: sorted hashes of known words and n-grams; scores: log frequency of each in each language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each hash, and whether it is known."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return self.scores[at], self.keys[at] == hashes


def _lowered(texts: list[bytes]) -> list[bytes]:
    return [text.decode().lower().encode() for text in texts]


def _ngrams(words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the chosen words, and the position in `chosen` that each belongs to."""
    first_bytes = np.flatnonzero((words.data & 0xC0) != 0x80)
    begin = np.searchsorted(first_bytes, words.starts[chosen])
    counts = np.maximum(0, np.searchsorted(first_bytes, words.ends[chosen]) - begin - n + 1)
    owner = np.repeat(np.arange(len(chosen)), counts)
    at = np.arange(len(owner)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
    hashes = range_hashes(words.prefix, first_bytes[at], first_bytes[at + n])
    return mix(hashes + np.uint64(n)), owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and n-grams (kind n) per language, added up within each piece."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in pieces(batch.column("text")):
            words = Words(_lowered(texts), LETTERS)
            text_of = words.texts_of()
            names, lang_of = np.unique(np.array(langs[first : first + len(texts)], object), return_inverse=True)
            for kind in (0, *NGRAMS):
                hashes, owner = _ngrams(words, np.arange(len(words.hashes)), kind) if kind else (words.hashes, np.arange(len(words.hashes)))
                lang = lang_of[text_of[owner]]
                for i, name in enumerate(names):
                    keys, counts = np.unique(hashes[lang == i], return_counts=True)
                    yield pa.record_batch(
                        [pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                        ["lang", "kind", "key", "n"],
                    )


def train(documents: DataFrame) -> LanguageModel | None:
    """Learn from documents (doc_id, text, lang); rows without text or lang are left out. None if no row is left.

    At most about TRAINING_DOCUMENTS documents of each language are read, and the LANGUAGE_ENTRIES most frequent words
    and n-grams of each language kept, so a language with few documents keeps its own.
    """
    labelled = documents.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    totals = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not totals:
        return None
    wanted = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, TRAINING_DOCUMENTS / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted[F.col("lang")] * 1_000_000)
    counts = stored(chosen.select("text", "lang").mapInArrow(_count, "lang string, kind int, key bigint, n bigint").groupBy("key", "kind", "lang").agg(F.sum("n").alias("n")), "language")
    #: All that a language has of each kind, entries left out below included.
    whole = {(r.kind, r.lang): r.n for r in counts.groupBy("kind", "lang").agg(F.sum("n").alias("n")).collect()}
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key", "kind")))
    most = ranked.groupBy("key", "kind").agg(F.min("rank").alias("rank"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).where(F.col("rank") <= LANGUAGE_ENTRIES)
    languages = sorted(totals)
    rows = most.select("key", "kind", *(F.coalesce(F.col("n")[lang], F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages))).toArrow()
    if not rows.num_rows:
        return None
    keys, kinds = rows.column("key").to_numpy().view(np.uint64), rows.column("kind").to_numpy()
    n = np.stack([rows.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1).astype(np.float64)
    scores = np.empty_like(n)
    for kind in np.unique(kinds):
        own = kinds == kind
        scores[own] = np.log((n[own] + 0.5) / (np.array([whole.get((kind, lang), 0) for lang in languages]) + 0.5 * own.sum()))
    order = np.argsort(keys)
    return LanguageModel(languages, keys[order], scores[order].astype(np.float32))


def score_words(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word in each language, and whether the model knows the word or any of its n-grams."""
    scores, known = model.lookup(words.hashes)
    scores[~known] = 0
    unseen, weight = np.flatnonzero(~known), 1.0
    for n in NGRAMS:
        weight *= BACKOFF
        if not len(unseen):
            break
        hashes, owner = _ngrams(words, unseen, n)
        found, hit = model.lookup(hashes)
        owner, found = owner[hit], found[hit]
        hits = np.bincount(owner, minlength=len(unseen))
        for lang in range(len(model.languages)):
            scores[unseen, lang] = weight * np.bincount(owner, found[:, lang], minlength=len(unseen)) / np.maximum(1, hits)
        unseen = unseen[hits == 0]
    known[:] = True
    known[unseen] = False
    return scores, known


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document = batch.column("document")
        for first, texts in pieces(document.field("text")):
            has_letter = np.array(batch.column("has_letter").slice(first, len(texts)).to_pylist(), bool)
            best, share, familiar = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
            if model is not None:
                words = Words(_lowered(texts), LETTERS)
                # A word that occurs several times in the piece is scored once.
                _, once, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                scores, known = (x[which] for x in score_words(words.at(once), model))
                sums = np.stack([np.bincount(words.texts_of(), scores[:, i], minlength=len(texts)) for i in range(len(model.languages))], axis=1)
                chances = np.exp(sums - sums.max(axis=1, keepdims=True))
                best, share = sums.argmax(axis=1), chances.max(axis=1) / chances.sum(axis=1)
                familiar = np.bincount(words.texts_of(), known, minlength=len(texts)) / np.maximum(1, words.counts)
            named = [model.languages[i] if model is not None and ok else UNDETERMINED for i, ok in zip(best, has_letter, strict=True)]
            yield pa.record_batch(
                [document.slice(first, len(texts)), pa.array(named, pa.string()), pa.array(np.where(has_letter, share, 0.0)), pa.array(familiar)],
                ["document", "lang_pred", "score", "known"],
            )


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Each input row as a struct `document`, next to the language of its text: lang_pred, score and known.

    score is the share of the winner among all languages' likelihoods. known is the share of the text's words that the
    model knows or of which it knows an n-gram; a text in the script of no trained language has hardly any.

    A text that is null, empty or holds no letter is 'und' with score 0, as is every text if there is no model. Rows may
    repeat and have any further columns; nothing is shuffled.
    """
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = T.StructType([rows.schema["document"]]).add("lang_pred", "string").add("score", "double").add("known", "double")
    return rows.mapInArrow(partial(_predict, model=model), schema)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each text as doc_id, lang_pred, score and known; see with_language."""
    found = with_language(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), model)
    return found.select("document.doc_id", "lang_pred", "score", "known")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by the CRC-32 of its id: never learned from, so that accuracy can be measured on it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
