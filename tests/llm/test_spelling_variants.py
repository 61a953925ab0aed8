"""Near words against plain Python, for made-up words with planted misspellings."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensorcast.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def brute_force(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate({c: c + 32 for c in range(65, 91)})] if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    syllables = ["tion", "en", "er", "ün", "sta", "le", "aa", "a", "É", "re"]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(60)] + ["aaaaaaaaaa", "x" * 500]
    texts: list[str | None] = []
    for word in words:
        texts.append(" ".join([word] * rng.choice([5, 30, 200, 1500])))
        for _ in range(6):
            i, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            texts.append(", ".join([word[:i] + ("" if kind == 0 else rng.choice("aeÿnt")) + word[i + (kind < 2) :]] * rng.choice([4, 5, 6, 31])))
    texts += [" ".join([word] * n) for word, n in (("laterne", 900), ("laternen", 150), ("laternenn", 25), ("latternenn", 5))]
    return [*texts, None, "", "short Words", "Stationen9stationen_STATIONEN-stationen\nstationen"]


def test_matches_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = spelling_variants.spelling_variants(docs).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    want = brute_force(texts)
    assert len(rows) == len(want) and found == want
    assert any(root != form for form, root, *_ in want.values() if form)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_any_dictionary_finds_all_near_words(spark):
    words = spark.createDataFrame([(w,) for w in brute_force(made_up_texts())], "word string")
    want = {(a.word, b.word) for a in words.collect() for b in words.collect() if one_edit(a.word, b.word)}
    for share in (3, 100, 10**9):
        assert {(r.word, r.near) for r in spelling_variants.near_words(words, share).collect()} == want
