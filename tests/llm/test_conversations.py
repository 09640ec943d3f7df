"""Conversation repair against a search from the end. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import cache

import numpy as np

from newsbeat.llm import conversations

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows):
    """Cost, letters and turns left of the best repair of (role, text, fault) rows, found from the end."""

    @cache
    def best(i, last, inserts=0):
        want, options = NEXT[last], []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserts < 2:
            cost, letters, kept = best(i, want[0], inserts + 1)
            options.append((cost + 5, "I" + letters, (f"{want}:", *kept)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, letters, kept = best(i + 1, last)
            options.append((cost + 2, "D" + letters, kept))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == want[0] or role[:1] == "s" and not last:
                    cost, letters, kept = best(i + 1, role[:1])
                    options.append((cost + extra, "K" + letters, (f"{role}:{text}", *kept)))
                cost, letters, kept = best(i + 1, want[0])
                options.append((cost + extra + 1, "R" + letters, (f"{want}:{text}", *kept)))
        return min(options, default=(10**9, "", ()))

    return best(0, "")


def expected(turns):
    turns = [(turn, *(" " if x is None else x for x in said)) for turn, *said in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    rows, seen, n = [], set(), defaultdict(int)
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        n[fault] += 1
        rows.append((role, text, fault))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, kept = cheapest(tuple(rows))
    return gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_repairs_match_a_search_from_the_end(spark):
    random = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "cut off", "", " \n", None, "Why?", "Ja. "]
    talks = {None: [(None, "user", "Hi."), (1, "assistant", "Hi.")]}
    for conv_id in range(400):
        size = int(random.integers(1, 14))
        odd = conv_id % 3 == 0
        talks[conv_id] = [(None if odd and random.random() < 0.1 else int(random.integers(0, 12)) if odd else k,
                           roles[random.integers(0, 6 if odd else 3)], texts[random.integers(0, 8)] if random.random() < 0.5 else f"Turn {k}.") for k in range(size)]
    rows = [(conv_id, *turn, "x") for conv_id, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in conversations.audit_conversations(table).collect()}
    assert got == {conv_id: expected(turns) for conv_id, turns in talks.items()}
    edits = defaultdict(list)
    for r in sorted(conversations.repair_conversations(table).collect(), key=lambda r: r.place):
        edits[r.conv_id].append(r)
    assert {c: "".join(r.edit for r in own) for c, own in edits.items()} == {c: figures[6] for c, figures in got.items()}
    for conv_id, own in edits.items():
        kept = "\n".join(f"{r.role}:{r.text}" for r in own if r.role is not None)
        assert hashlib.sha256(kept.encode()).hexdigest() == got[conv_id][7]


def test_only_undecided_turns_are_held():
    repair, most = conversations.Repair(), 0
    decided = 0
    for k in range(20_000):
        role = ("user", "assistant")[k % 2] if k % 7 else "user"
        decided += sum(1 for _ in repair.add(role, (k, f"Turn {k}."), None))
        most = max(most, k + 1 - decided)
    cost, rest = repair.finish()
    assert cost > 0 and most < 50 and decided + len(rest) >= 20_000


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit_conversations(table).collect() == conversations.repair_conversations(table).collect() == []
