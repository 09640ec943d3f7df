"""Each corpus operator against a plain Python version, on small rows with odd cases.

All texts, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from newsbeat.llm import (cover_tree, licenses, line_dedup, mixing, packing, passage_dedup, perplexity,
                          personal_data, simhash, toxicity)

WORD = "[^\x20\x09-\x0D]+"
LONG = " ".join(f"w{i * 7919 % 5003}" for i in range(60))
TEXTS = [
    None, "", " \t\n", "One two three four five.", "One two three four five.", f"a {LONG} b", f"c  {LONG}\nd",
    LONG.upper(), "Menu\nfirst own line", " menu \nsecond own line", "MENU\n\nthird", "menu",
    "ü😀 mail a.b@c.de, 1.2.3.4.5.6.7.8 and +44 20 7946 0958; 4111 1111 1111 1111",
    "Released under the MIT license.\nAll rights reserved.", "x" * 30_000 + "@", "tick " * 3000,
    "<|endoftext|> a  b   c \n d", "idiot scum idiot",
]


def words(text):
    return re.findall(WORD, text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """One row for each text, a repeated row, and columns named like those the operators add."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i, "own", 7) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, size long, block string, n_words int"
    return spark.createDataFrame([*rows, rows[3]], schema).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return [*enumerate(TEXTS), (3, TEXTS[3])]


def test_frequent_lines_go_from_every_document(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    held = Counter(k for _, t in texts for k in {key(x) for x in (t or "").split("\n")})
    want = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < 3]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_dedup.drop_frequent_lines(docs, min_docs=3, batches=4)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in found.collect()) == want


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = []
    for i, text in texts:
        own = words(lower(text))
        shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, p in prints:
            group[i] = min(group[j] for j, q in prints if (p ^ q).bit_count() <= 3)
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter((i, p, group[i]) for i, p in prints)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_unrelated_texts_with_one_id_or_none_stay(spark):
    first, second, third = ("".join(f"{word}{k} " for k in range(40)) for word in ("tree", "sea", "hill"))
    rows = [(None, first), (None, second), (None, second), (7, first), (8, third), (8, second), (9, third)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(7, first), (8, second), (8, third)} and len(kept) == 3
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows[:3], "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([first, second])


def test_fingerprints_up_to_three_bits_apart_share_a_shard(spark):
    random = np.random.default_rng(6)
    base = random.integers(-(2**63), 2**63 - 1, 150)
    values = [int(v) for v in base] + [int(v ^ np.int64(sum(1 << int(b) for b in random.choice(63, 1 + k % 4, replace=False)))) for k, v in enumerate(base)]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {frozenset((r.src, r.dst)) for r in edges.collect()}
    assert got == {frozenset((values[k], values[k + 150])) for k in range(150) if k % 4 < 3}


def test_sliced_shards_lose_no_link(spark):
    values = [5 ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    edges = simhash.linked_fingerprints(prints, slice_rows=10)
    assert {r.component for r in simhash.connected_components(edges).collect()} == {min(values)}


def test_repeated_passages_go_everywhere(docs, texts):
    size = 35
    seen = Counter(tuple(w[k : k + size]) for _, t in texts for w in [words(t)] for k in range(len(w) - size + 1))
    want = Counter()
    for i, text in texts:
        own = words(text)
        gone = {p for k in range(len(own) - size + 1) if seen[tuple(own[k : k + size])] > 1 for p in range(k, k + size)}
        want[i, " ".join(w for p, w in enumerate(own) if p not in gone), len(own), len(gone)] += 1
    found = passage_dedup.drop_repeated_passages(docs, block_bytes=10_000)
    assert found.columns[: len(docs.columns)] == docs.columns
    assert Counter((r[0], " ".join(words(r[1])), r[-2], r[-1]) for r in found.collect()) == want


def test_packed_pieces_are_the_tokens_of_the_texts(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, streams = Counter(), {}
    for i, text in texts:
        ids = streams[i] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece, stop in enumerate(range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)):
            want[i, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())] += 1
            start = stop
    rows = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    total = sum(len(streams[i]) for i, _ in texts)
    assert len(places) <= math.ceil(total / 1024) + 1
    assert sum(len(r.ids) for r in packing.training_sequences(docs).collect()) == total


@pytest.mark.parametrize("end", ["x", "", "\n<|endoftext|> \n", "7", "\n\n!"])
def test_long_white_space_has_the_ids_of_the_plain_tokenizer(end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.default_ranks(), "rb") as file:
        encoder = packing.TextEncoder(file.read())
    for space in (" " * 1_500_000, "\n" * 20_001, " \t\n\u3000" * 5_000):
        text = f"one  two{space}{end}"
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_two_fit_replaces_the_smallest():
    bins = packing.best_two_fit([60, 30, 22, 18], 100)
    assert sorted(map(sorted, bins)) == [[0, 2, 3], [1]]


def test_mix_reaches_the_targets(spark):
    sizes = {"a": 40, "b": 400, "c": 300, None: 60}
    rows = [(i, source, "w " * (1 + i % 5)) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs).collect()
    total = Counter()
    for _, source, text in rows:
        total[source] += len(words(text))
    weight, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        rest = sum(total.values()) - sum(3 * total[s] for s in capped)
        target = {s: 3 * total[s] if s in capped else rest * weight[s] / sum(w for x, w in weight.items() if x not in capped) for s in weight}
        if not (over := {s for s in weight if target[s] > 3 * total[s]}):
            break
        capped |= over
    taken = Counter()
    for r in mixed:
        assert r.copies <= 3 and r.target == pytest.approx(target[r.source]) and r.source_size == total[r.source]
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - target[s]) <= 10 for s in weight)
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, mixing.mix_sources(docs).collect()))


def test_mix_keeps_columns_and_odd_rows(docs):
    clashing = docs.withColumnsRenamed({"lang": "cell_source", "block": "cell_size", "n_words": "mix_bucket"})
    assert Counter(mixing.take_mix(clashing).collect()) == Counter(mixing.take_mix(docs).collect())
    assert mixing.mix_sources(docs).count() == len(TEXTS) + 1
    assert mixing.take_mix(docs).columns == docs.columns


def test_mix_shuffles_documents_once_with_the_columns_it_needs(docs):
    plan = lambda frame: frame._jdf.queryExecution().executedPlan().toString()
    assert plan(mixing.take_mix(docs)).count("Exchange hashpartitioning") == 2  # of documents and of cells
    shuffled = plan(mixing.mix_sources(docs).select("doc_id", "copies")).split("Exchange hashpartitioning")[1].split("+- ")[1]
    assert "xxhash64(text#" in shuffled and not re.search(r"[\[ ]text#", shuffled)


def test_mix_counts_words_once_when_it_places_documents(docs):
    plan = mixing.take_mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_mix_tells_a_missing_source_from_an_empty_one(spark):
    rows = [(i, source, "w " * n) for i, (source, n) in enumerate([(None, 1), ("", 2), (None, 3), ("", 4), ("a", 5), (None, 1)])]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((r.doc_id, r.source, r.source_size) for r in mixed) == [(0, None, 5), (1, "", 6), (2, None, 5), (3, "", 6), (4, "a", 5), (5, None, 5)]


def test_quality_statistics_and_verdict(docs, texts):
    got = {r.doc_id: r for r in perplexity.quality_verdicts(docs).collect()}
    for i, text in texts:
        own, row = words(text), got[i]
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        again = {p for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for p in range(k, k + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(again))
        assert row.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own))
        assert not (row.kept and row.base_failed)


def test_language_model_matches_plain_kneser_ney(spark):
    texts = ["ABracadabra!", "Абракадабра 中文", "", "abba 😀", "cab cab cad"] * 3 + ["barb", "дар"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    plain = ["".join(chr(perplexity.folded(ord(c) & 0xFFFF)) for c in t) for t in texts]
    assert plain[0] == "abracadabra." and plain[1] == "абракадабра 中文"
    level = Counter(("\0\0\0" + t)[k : k + 4] for t in plain for k in range(len(t)))
    models = []
    for order in (4, 3, 2, 1):
        most = [max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4)]
        y = most[0] / (most[0] + 2 * most[1])
        cut = {g: min(min(n, 3), max(0.1, min(n, 3) - (min(n, 3) + 1) * y * most[min(n, 3)] / most[min(n, 3) - 1])) for g, n in level.items()}
        total, rest = Counter(), Counter()
        for g, n in level.items():
            total[g[:-1]] += n
            rest[g[:-1]] += cut[g]
        models.append((level, cut, total, rest))
        level = Counter(g[1:] for g in level)

    def p(gram):
        counts, cut, total, rest = models[4 - len(gram)]
        return (counts[gram] - cut[gram]) / total[gram[:-1]] + rest[gram[:-1]] / total[gram[:-1]] * (p(gram[1:]) if len(gram) > 1 else 1 / 65536)

    number = lambda gram: int.from_bytes(b"".join((ord(c) & 0xFFFF).to_bytes(2, "big") for c in gram), "big", signed=True)
    got = {r.gram: r.p for r in perplexity.kneser_ney(perplexity.count_grams(docs)).collect()}
    assert got == pytest.approx({number(g): p(g) for g in models[0][0]})


def test_junk_and_shuffled_letters_are_rejected(spark):
    random = np.random.default_rng(1)
    rows = []
    for lang, first, second in (("en", "bdfgklmnprst", "aeiou"), ("ru", "бдгклмнпрст", "аеиоу")):
        syllables = [a + b for a in first for b in second]
        rows += [(len(rows) + k, lang, " ".join("".join(random.choice(syllables, 3)) for _ in range(80))) for k in range(200)]
    shuffled = "".join(random.permutation(list(rows[-1][2])))
    rows += [(998, "en", " ".join(f"{k}%{k * k}zxq" for k in range(80))), (999, "ru", " ".join(shuffled.split()))]
    kept = {r.doc_id: r.kept for r in perplexity.quality_verdicts(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert not kept.pop(998) and not kept.pop(999) and sum(kept.values()) >= 390


def test_toxicity_learns_words_that_mark_toxic_documents(spark):
    random = np.random.default_rng(1)
    words_of = lambda: " ".join("".join(random.choice(list("abcdeghiklmnostuv"), 5)) for _ in range(30))
    rows = [(i, words_of() + (" Grolfix!" if i % 6 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, ""), (9002, "new text, grolfix")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, *model).collect()}
    right = [(score[i] >= 0.7) == (i % 6 == 0) for i in range(300, 600)]
    assert sum(right) >= 297 and score[9002] >= 0.7 and score[9000] == score[9001] < 0.5
    assert toxicity.drop_toxic(docs, *model).count() == sum(s < 0.7 for s in score.values())


def test_base_personal_data_matches_plain_patterns(docs, texts):
    def luhn(d):
        return sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda hit: re.sub("[^0-9]", "", hit)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(x) <= 255 for x in h.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda h: 16 <= len(digits(h)) <= 19 and luhn(digits(h))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 8 <= len(digits(h)) <= 15)]
    want = Counter((i, tuple((k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, t or "") if ok(m[0]))) for i, t in texts if i != 14)
    got = Counter((r.doc_id, tuple(map(tuple, r.base))) for r in personal_data.find_personal_data(docs).collect() if r.doc_id != 14)
    assert got == want


def test_many_matches_in_one_text_take_linear_time(spark):
    addresses = "".join(f"call 555-{k % 900 + 100}-{k % 9000 + 1000} at 10.0.{k % 256}.{k // 256 % 256}, " for k in range(100_000))
    phrases = "is under the MIT license and " * 100_000
    table = spark.createDataFrame([(1, addresses), (2, phrases)], "doc_id long, text string")
    begin = time.monotonic()
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    assert [s.start for s in found[1].base] == [m.end() for m in re.finditer(" at ", addresses)] and len(found[1].added) in (0, 100_000) and not found[2].base
    notices = {r.doc_id: r for r in licenses.find_licenses(table).select("doc_id", "phrases.word").collect()}
    assert notices[2].word == [1 + 6 * k for k in range(100_000)]
    assert time.monotonic() - begin < 60


def test_license_phrases_and_notices(docs):
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [(p.word, p.label) for p in got[13].phrases] == [(1, "mit")]
    assert [(b.line, b.label) for b in got[13].blocks] == [(1, "all-rights-reserved")]
    assert got[0].n_words == 0 and not got[3].phrases and not got[3].blocks


def test_wrapped_license_notices_are_found(spark):
    wrapped = {
        "mit": "x\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "gpl": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by",
        "all-rights-reserved": "one\ntwo. All rights\nreserved.",
    }
    apart = "all of it\nthe rights of others\nand a reserved seat"
    rows = [*wrapped.items(), ("none", apart), ("twice", "All rights reserved.\nAll rights reserved.")]
    got = {r.doc_id: [(b.line, b.label) for b in r.blocks] for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {"mit": [(2, "mit")], "bsd": [(0, "bsd")], "gpl": [(0, "gpl")], "all-rights-reserved": [(1, "all-rights-reserved")],
                   "none": [], "twice": [(0, "all-rights-reserved"), (1, "all-rights-reserved")]}


def test_license_notices_that_differ_in_one_word(spark):
    notice = "This work is licensed under "
    rows = [("cc-by", notice + "a Creative Commons Attribution 4.0 International License."),
            ("cc-by-nc", notice + "a Creative Commons Attribution-NonCommercial 4.0 International License."),
            ("gpl", notice + "the GNU General Public License, version 2."), ("gpl-3", notice + "the GNU General Public License, version 3.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: [b.label for b in r.blocks] for r in got} == {label: [label] for label, _ in rows}


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(40, 8))
    vectors = [*base, *(base[:20] + random.normal(size=(20, 8)) * 0.2), *base[:5], *(2 * base[:5])]
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 8, 0), (102, [1.0, None] * 4, 0), (103, [float("nan")] * 8, 0), (104, rows[0][1], None)]
    matrix = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(vectors)]])
    near = (matrix @ matrix.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.array([group[n].min() for n in near])
    want = {(i, int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(vectors))} | {(i, 0, i, True) for i in range(100, 105)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in cover_tree.near_duplicate_vectors(table, slice_rows=15).collect()} == want


@pytest.mark.parametrize("block", [1, 500, 1 << 20])
def test_close_pairs_of_unrelated_and_clustered_vectors(block):
    random = np.random.default_rng(7)
    own, other = random.normal(size=(2, 90, 6))
    other[:30] = own[:30] + random.normal(size=(30, 6)) * 0.1
    other[30:60] = own[0] + random.normal(size=(30, 6)) * 0.01
    own, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (own, other))
    for left, right in ((own, other), (own, other[:1]), (own[:1], own[:1]), (own[3:4], own[:2])):
        found = [pair for i, j in cover_tree.close_pairs(left, right, 0.9, block) for pair in zip(i.tolist(), j.tolist())]
        assert sorted(found) == [tuple(p) for p in np.argwhere(left @ right.T >= 0.9).tolist()]


def test_unrelated_vectors_take_little_memory():
    vectors = np.random.default_rng(8).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    found = sum(len(i) for i, _ in cover_tree.close_pairs(vectors, vectors, 0.93))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2000 and most < 100 << 20


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (line_dedup.drop_frequent_lines(docs), simhash.drop_near_duplicates(docs), packing.pack_documents(docs), mixing.take_mix(docs),
                  passage_dedup.drop_repeated_passages(docs), perplexity.quality_verdicts(docs), personal_data.find_personal_data(docs),
                  licenses.find_licenses(docs), toxicity.drop_toxic(docs, *toxicity.fit_toxicity(docs, labels)),
                  cover_tree.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert found.collect() == []
