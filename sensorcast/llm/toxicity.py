"""Toxicity of documents, learned from confirmed toxic examples and unlabelled text.

Labelled clean text is not needed: the risk of calling clean text toxic is estimated on unlabelled text and corrected
by the share of toxic documents that it contains. As that estimate must not fall below zero, a step that would push it
there is turned round (non-negative positive-unlabelled learning).

Features are words and the beginnings of longer words, so that unseen forms of a toxic word count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.language import LETTERS, held_out
from sensorcast.llm.storage import stored, table
from sensorcast.llm.words import Words, mix, pieces, range_hashes

#: Training takes about this many toxic and unlabelled documents, chosen by a hash of their ids.
TOXIC_DOCUMENTS = 2000
UNLABELLED_DOCUMENTS = 5000
#: A feature is used if this many toxic examples have it, however many there are: rare languages and kinds of abuse count.
LEAST_EXAMPLES = 3
#: Lengths in bytes of the word beginnings.
BEGINNINGS = (4, 5, 6, 7, 8)
TOXIC_FROM = 0.3
STEPS, RATE, SHRINKAGE = 300, 0.05, 2e-4


@dataclass
class ToxicityModel:
    keys: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes, kind by kind, with the word that each belongs to."""
    yield words.hashes, np.arange(len(words.hashes))
    for n in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > n)
        yield mix(range_hashes(words.prefix, words.starts[longer], words.starts[longer] + n) + np.uint64(n)), longer


def _scale(n_words: np.ndarray) -> np.ndarray:
    """What one occurrence counts in a text of so many words."""
    return 3 / np.sqrt(np.maximum(20, n_words))


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the piece each feature occurs."""
    for batch in batches:
        for _, texts in pieces(batch.column("text")):
            words = Words(texts, LETTERS)
            text_of = words.texts_of()
            for hashes, word in _features(words):
                order = np.lexsort((text_of[word], hashes))
                hashes, text = hashes[order], text_of[word][order]
                once = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
                keys, n = np.unique(hashes[once], return_counts=True)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _examples(batches: Iterator[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The chosen features of each text, as packed feature numbers and values."""
    for batch in batches:
        toxic = batch.column("confirmed").to_pylist()
        for first, texts in pieces(batch.column("text")):
            words = Words(texts, LETTERS)
            text_of, scale = words.texts_of(), _scale(words.counts)
            found = []
            for hashes, word in _features(words):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                found.append(text_of[word[hit]] * len(keys) + at[hit])
            cells, n = np.unique(np.concatenate(found), return_counts=True)
            text = cells // len(keys)
            cuts = np.searchsorted(text, np.arange(1, len(texts)))
            numbers = np.split((cells % len(keys)).astype(np.int32), cuts)
            values = np.split((n * scale[text]).astype(np.float32), cuts)
            yield pa.record_batch(
                [pa.array(toxic[first : first + len(texts)], pa.bool_()), pa.array([x.tobytes() for x in numbers], pa.binary()), pa.array([x.tobytes() for x in values], pa.binary())],
                ["confirmed", "numbers", "values"],
            )


def fit(toxic: np.ndarray, example: np.ndarray, feature: np.ndarray, value: np.ndarray, n_features: int, prior: float) -> tuple[np.ndarray, float]:
    """Logistic weights that minimise the non-negative positive-unlabelled risk.

    toxic: whether each example is a confirmed one; example, feature and value: the cells of the feature table that are
    not 0; prior: share of toxic documents in unlabelled text.
    """
    known, unknown = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = np.bincount(example, value * weights[feature], minlength=len(toxic)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean_risk = np.logaddexp(0, z[unknown]).mean() - prior * np.logaddexp(0, z[known]).mean()
        clean = np.zeros(len(toxic))
        clean[unknown] = p[unknown] / len(unknown)
        clean[known] = -prior * p[known] / len(known)
        slope = clean if clean_risk >= 0 else -clean
        if clean_risk >= 0:
            slope[known] -= prior * (1 - p[known]) / len(known)
        gradient = np.append(np.bincount(feature, value * slope[example], minlength=n_features) + SHRINKAGE * weights[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic); None without a confirmed toxic document.

    The share of toxic documents in unlabelled text is taken from the labels. About TOXIC_DOCUMENTS confirmed and
    UNLABELLED_DOCUMENTS other documents are read, so the work on the driver is bounded.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    n_toxic, n_known = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    texts = documents.select("doc_id", "text").dropna()
    n_texts = texts.count()
    if not n_toxic or not n_texts:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    confirmed = known.where("toxic = 1").where(place < TOXIC_DOCUMENTS / n_toxic).select("doc_id", F.lit(True).alias("confirmed"))
    unlabelled = texts.where(place < UNLABELLED_DOCUMENTS / n_texts).select("doc_id", F.lit(False).alias("confirmed"))
    chosen = unlabelled.unionByName(confirmed)
    sample = stored(texts.join(chosen, "doc_id").select("confirmed", "text"), "toxicity")
    if sample.select("confirmed").distinct().count() < 2:
        return None
    present = sample.where("confirmed").select("text").mapInArrow(_present, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_EXAMPLES)
    keys = np.sort(present.select("key").toArrow().column("key").to_numpy().view(np.uint64))
    if not len(keys):
        return None
    rows = sample.mapInArrow(partial(_examples, keys=keys), "confirmed boolean, numbers binary, values binary").toArrow()
    numbers = [np.frombuffer(x, np.int32) for x in rows.column("numbers").to_pylist()]
    values = np.concatenate([np.frombuffer(x, np.float32) for x in rows.column("values").to_pylist()])
    example = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
    prior = min(0.9, n_toxic / n_known)
    weights, bias = fit(np.array(rows.column("confirmed").to_pylist(), bool), example, np.concatenate(numbers), values, len(keys), prior)
    return ToxicityModel(keys, weights, bias)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column("text")):
            z = np.full(len(texts), -np.inf if model is None else model.bias)
            if model is not None:
                words = Words(texts, LETTERS)
                _, once, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                weights = np.zeros(len(once))
                for hashes, word in _features(words.at(once)):
                    at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
                    weights[word] += np.where(model.keys[at] == hashes, model.weights[at], 0)
                z += np.bincount(words.texts_of(), weights[which], minlength=len(texts)) * _scale(words.counts)
            yield pa.record_batch([batch.column("doc_id").slice(first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))))], ["doc_id", "score"])


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Chance that each text is toxic: doc_id and score, one row per input row.

    Null and empty texts get the score of a text without any known feature. Without a model all scores are 0.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(partial(_score, model=model), "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), table(spark, tables_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
