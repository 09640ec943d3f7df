"""Names one edit apart are found, whatever their length."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from newsbeat.operators.spelling import LONGEST_DELETED, edit_keys, usual_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_names_one_edit_apart_share_a_key(spark):
    # Made-up names on both sides of the length at which the kind of key changes.
    rng, pairs = random.Random(3), []
    for length in [0, 1, 2, 5, 6, *range(LONGEST_DELETED - 2, LONGEST_DELETED + 4), 200]:
        for _ in range(20):
            name = "".join(rng.choice("abé𝄞") for _ in range(length))
            at = rng.randrange(length + 1)
            pairs.append((name, name[:at] + "x" + name[at:]))
            if length:
                pairs.append((name, name[:at - 1] + "x" + name[at:] if at else "x" + name[1:]))
    assert all(one_edit(a, b) for a, b in pairs)
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.where(~F.arrays_overlap(edit_keys(F.col("a")), edit_keys(F.col("b")))).collect() == []


def test_usual_spellings_match_a_comparison_of_all_names(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randrange(4, 8))): 4 ** rng.randrange(5) for _ in range(150)}
    best = {}
    for name, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 4 * n and one_edit(name, other)]
        if len(name) >= 5 and near:
            best[name] = min(near)[1]
    want = {}
    for name, usual in best.items():
        while usual in best:
            usual = best[usual]
        want[name] = usual
    assert len(want) > 20 and any(best[n] != u for n, u in want.items())
    table = spark.createDataFrame(list(counts.items()), "who string, n long")
    assert dict(usual_spellings(table, "who", "n", 5, 4).select("who", "usual").collect()) == want


def test_no_names_have_no_usual_spelling(spark):
    assert usual_spellings(spark.createDataFrame([], "who string, n long"), "who", "n", 6, 10).collect() == []
