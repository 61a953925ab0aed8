"""Corpus operators against plain Python on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import pairwise

import pytest

from sensorcast.llm import benchmark_overlap, language, near_duplicates, quality, repeated_passages, sentencepieces, token_counts, toxicity

random.seed(5)
WORDS = ["of", "the", "river", "É", "häuser", "tion", "a1", "x-y", "ninety", "Zeta", "lamp", "cold", "green", "stone", "wind"]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("edit" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


# Made-up texts: copies, near copies, shared passages, repeated rows and texts without words.
BASE, PASSAGE = prose(300), prose(20)
TEXTS = [
    BASE, edited(BASE, 60), BASE, edited(BASE, 9), prose(80) + " " + PASSAGE, PASSAGE + " " + prose(50), PASSAGE, None, "", "  \n ", "one two",
    "one  TWO", "é" * 60, "é" * 70, "x" * 3000, "1 2 3", prose(3000),
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "src", 1.5) for i, t in enumerate(texts)]
    # Extra columns bear names that the operators use themselves.
    return spark.createDataFrame([*rows, rows[4], (None, "no id " + PASSAGE, None, None)] if texts else [], "doc_id bigint, text string, digest string, score double")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def sets(texts):
    out = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        out.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def test_near_duplicates_match_brute_force(spark):
    found = by_id(near_duplicates.near_duplicates(documents(spark)))
    shingles = sets(TEXTS)
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
    for i in range(len(TEXTS)):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(shingles[i]), component[i], component[i] == i)
    assert found[None].component_id is None and found[None].kept


def test_partners_of_a_document_do_not_grow_with_its_group(spark, monkeypatch):
    compared = []
    likely_pairs = near_duplicates._likely_pairs
    monkeypatch.setattr(near_duplicates, "_likely_pairs", lambda pairs, classes: compared.append(pairs.count()) or likely_pairs(pairs, classes))
    for size in (200, 800):
        # Made-up copies of one text, each with another word changed.
        words = BASE.split(" ")
        docs = spark.createDataFrame([(i, " ".join([*words[: i % 300], f"edit{i}", *words[i % 300 + 1 :]])) for i in range(size)], "doc_id bigint, text string")
        compared.clear()
        assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
        assert 0 < sum(compared) <= near_duplicates.FIRST_BANDS * size


def test_small_language_keeps_its_words_beside_large_ones(spark, monkeypatch):
    # Made-up languages: two large ones with many words, and one with few documents.
    monkeypatch.setattr(language, "LANGUAGE_ENTRIES", 300)
    rng = random.Random(1)
    texts = [("baca dade face gabe", "small")] * 2
    for lang, letters in (("large", "abcde"), ("second", "cdefg")):
        texts += [(" ".join("".join(rng.choices(letters, k=6)) for _ in range(200)), lang) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id bigint, text string, lang string")
    model = language.train(docs)
    found = language.identify(spark.createDataFrame([(1, "face baca dade")], "doc_id bigint, text string"), model).first()
    assert found.lang_pred == "small"
    assert len(model.keys) <= 3 * 300


def test_repeated_passages_match_brute_force(spark):
    docs = documents(spark)
    spans = {r.doc_id: repeated_passages.merged(r.spans) for r in repeated_passages.repeated_spans(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = {data[k : k + 50] for k in range(len(data) - 49)}
        covered = {b for k in range(len(data) - 49) if data[k : k + 50] in seen for b in range(k, k + 50)}
        assert {b for a, z in spans.get(i, []) for b in range(a, z)} == covered
        assert all(a[1] < b[0] for a, b in pairwise(spans.get(i, [])))
        seen |= own
    cut = repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs))
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert {r.doc_id: r.text for r in cut.collect()}[2] == ""


ITEMS = [("q1", PASSAGE), ("q2", "one two"), ("q3", None), ("q4", " ... "), ("q5", "a1"), (None, "river"), ("q6", "never seen words " * 5)]


def test_benchmark_windows_match_brute_force(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = by_id(benchmark_overlap.benchmark_overlap(documents(spark), items))

    def words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))

    for i, text in enumerate(TEXTS):
        own, hit, names = words(text), set(), set()
        for name, item in ITEMS:
            w = words(item)
            for window in ([w[k : k + 10] for k in range(max(1, len(w) - 9))] if w and name else []):
                at = [k for k in range(len(own) - len(window) + 1) if own[k : k + len(window)] == window]
                hit |= {k + j for k in at for j in range(len(window))}
                names |= {name} if at else set()
        assert found[i].n_words == len(own)
        assert {k for h in found[i].hits for k in range(h["from"], h["to"])} == hit
        assert found[i].items == sorted(names)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library_and_comes_back(spark, tokenizer):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer)
    texts = [*TEXTS, "  a  b\n\nc\td ﬁ Ⅳ 😀", "<s> </s> <0x0A>", "=" * 100, *("".join(random.choices("aab  ...--=\n01étT", k=40)) for _ in range(300))]
    docs = documents(spark, texts)
    encoded = sentencepieces.encode(docs, tokenizer)
    tokens = by_id(encoded)
    assert all(tokens[i].tokens == library.encode(t or "") for i, t in enumerate(texts))
    decoded = by_id(sentencepieces.decode(encoded, tokenizer))
    assert all(decoded[i].text == (t or "") for i, t in enumerate(texts))


def test_encoded_documents_hold_the_decoded_text(spark, tokenizer, tmp_path):
    # The made-up last text holds the character that the tokenizer uses for spaces.
    texts = [*TEXTS, "a\u2581b"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = sentencepieces.encoded_documents(spark, str(tmp_path))
    assert found.count() == len(texts) + 2
    rows = by_id(found)
    assert all((rows[i].text, rows[i].restored) == (t or "", True) for i, t in enumerate(TEXTS))
    assert (rows[len(TEXTS)].text, rows[len(TEXTS)].restored) == ("a b", False)
    assert all(r.n_tokens == len(r.tokens) for r in rows.values())


def test_token_counts_encode_only_new_texts(spark, tokenizer, tmp_path, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer)
    docs = documents(spark)
    for _ in range(2):
        counts = token_counts.count_tokens(docs, tokenizer, str(tmp_path))
        assert counts.count() == docs.count()
        found = by_id(counts)
        assert all((found[i].n_tokens, found[i].n_bytes) == (len(library.encode(t or "")), len((t or "").encode())) for i, t in enumerate(TEXTS))
    stored = spark.read.parquet(f"{tmp_path}/*")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS}) + 1


def test_empty_tables(spark, tokenizer, tmp_path):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (
        near_duplicates.near_duplicates(docs),
        repeated_passages.repeated_spans(docs),
        benchmark_overlap.benchmark_overlap(docs, items),
        sentencepieces.encode(docs, tokenizer),
        token_counts.count_tokens(docs, tokenizer, str(tmp_path)),
        language.identify(docs, language.train(docs.selectExpr("doc_id", "text", "text AS lang"))),
        toxicity.score(docs, toxicity.train(docs, labels)),
        quality.score(quality.measure(docs), quality.train(quality.measure(docs), labels)),
    ):
        assert result.count() == 0


def test_models_score_every_row(spark):
    """Without labels the scores are defined too, for texts of any kind."""
    docs = documents(spark)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    n = docs.count()
    for result in (language.identify(docs, None), toxicity.score(docs, toxicity.train(docs, labels)), quality.score(quality.measure(docs), quality.train(quality.measure(docs), labels))):
        assert result.where("score BETWEEN 0 AND 1").count() == n


def test_toxicity_learns_rare_kinds_of_abuse(spark):
    # Made-up words stand for abuse: a common kind in 200 documents and a rare one in 5.
    texts = [prose(20) + word for word, n in ((" grumpfel", 200), (" zworkalt", 5), ("", 600)) for _ in range(n)]
    labels = spark.createDataFrame([(i, int(i < 205)) for i in range(len(texts))], "doc_id bigint, toxic int")
    model = toxicity.train(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), labels)
    found = by_id(toxicity.score(documents(spark, [prose(20) + " grumpfel", prose(20) + " zworkalt", *(prose(20) for _ in range(3))]), model))
    assert min(found[0].score, found[1].score) >= toxicity.TOXIC_FROM > max(found[i].score for i in (2, 3, 4))


def accuracy(scored, labels, column):
    held = scored.where("held_out").join(labels, "doc_id").where(f"{column} IS NOT NULL")
    return held.selectExpr(f"avg(int(predicted = {column}))").first()[0]


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    assert accuracy(quality.document_quality(spark, sf01), labels, "quality") > 0.95
    assert accuracy(toxicity.document_toxicity(spark, sf01), labels, "toxic") > 0.85
    langs = spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("doc_id", "lang")
    found = language.document_languages(spark, sf01).withColumnRenamed("lang_pred", "predicted")
    assert accuracy(found, langs, "lang") > 0.97
    assert found.where("predicted = 'und'").count() == 0


def test_reading_tree_rules():
    printed = """Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= 2.0E-3)
      Predict: 0.0
     Else (feature 1 > 2.0E-3)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    assert set(quality.tree_rules(printed, ["a", "b"])) == {(("a", False, 1.5),), (("a", False, 1.5), ("b", False, 0.002)), (("a", False, 1.5), ("b", True, 0.002)), (("a", True, 1.5),)}


def test_text_digest_of_remaining_bytes(spark, sf001):
    row = repeated_passages.repeated_passages(spark, sf001).where("n_removed = 0").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
