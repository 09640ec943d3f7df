"""Spelling variants against a comparison of all words. The words are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from newsbeat.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((x for x in words if one_edit_apart(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * n else None for w, n in words.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_match_all_pairs(spark):
    random = np.random.default_rng(2)
    letters = list("abcdeéÿ×z")
    stems = ["".join(random.choice(letters, random.integers(5, 9))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "q" * 300, "q" * 299 + "r"]
    texts = [None, "", " ", "short a b c"]
    for k, stem in enumerate(stems):
        own = stem
        for n in (200, 35, 7, 5):
            texts.append(f"{own.upper() if own.isascii() and k % 2 else own}, " * n)
            at = int(random.integers(0, len(own)))
            own = own[:at] + str(random.choice([*letters, ""])) + own[at + int(random.integers(0, 2)) :]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(4)).collect()
    assert {tuple(r) for r in got} == expected(texts) and len(got) == len({r.word for r in got})
    assert any(r.root not in (r.word, r.form) for r in got)


def test_small_filters_lose_no_word(spark):
    words = ["".join(chr(97 + (k // 26**i) % 26) for i in range(6)) for k in range(0, 3000, 7)]
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    filters = spelling.build_filters(table, most_blocks=4)
    assert sum(map(len, filters.values())) <= 5
    want = {(a, b) for a in words for b in words if one_edit_apart(a, b)}
    assert {(r.word, r.near) for r in spelling.near_words(table).collect()} == want


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
