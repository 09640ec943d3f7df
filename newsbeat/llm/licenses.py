"""Find licence notices in documents: exact phrases, and text blocks that contain a known notice.

The blocks are found by an exact set-similarity join of word windows with notice templates. Windows
cross line breaks, as notices are often wrapped, and are little longer than the template. The words
of a template are ordered by how rare they are in the corpus. A window that holds enough of them must
hold one of the first few (prefix filter), so only the words around those are searched, if they are
enough (length filter) and can still reach the threshold at each word looked up (positional filter).

Some notices differ in one word. A window must hold the words that tell a template from those of
other licences, and where one template has all words of another and more, only it is reported.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.words import read_documents

THRESHOLD = 0.8

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of well-known public licence notices, and their labels.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This work is licensed under the GNU General Public License, version": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "All rights reserved": "all-rights-reserved",
}

# Lower-case ASCII letters, digits and all other characters make words; the rest of ASCII parts them.
_PARTS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_PARTS).split()


class NoticeIndex:
    """Templates as word lists, rarest first, with their prefixes indexed by word."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.templates, self.prefix = [], {}
        for text, label in templates.items():
            whole = split_words(text.encode())
            words = sorted(set(whole), key=lambda w: (frequency.get(w, 0), w))
            least = math.ceil(threshold * len(words) - 1e-9)
            for word in words[: len(words) - least + 1]:
                self.prefix.setdefault(word, []).append(len(self.templates))
            self.templates.append((words, least, math.ceil(len(whole) / threshold), label))
        sets = [set(words) for words, *_ in self.templates]
        self.needed = [set().union(*(own - other for other, (*_, theirs) in zip(sets, self.templates) if theirs != label and len(own & other) >= least))
                       for own, (_, least, _, label) in zip(sets, self.templates)]
        self.finer = [[k for k, other in enumerate(sets) if own < other] for own in sets]

    def matches(self, text: list[bytes]) -> list[tuple[int, str, float]]:
        """The first word, label and containment of each notice among the words of a text."""
        near: dict[int, list[list[int]]] = {}  # by template: stretches of text that hold all windows to search
        for at, word in enumerate(text):
            for k in self.prefix.get(word, ()):
                span, stretches = self.templates[k][2], near.setdefault(k, [])
                if stretches and at - span < stretches[-1][1]:
                    stretches[-1][1] = at + span
                else:
                    stretches.append([max(0, at - span + 1), at + span])
        found = {}
        for k, stretches in near.items():
            words, least, span, _ = self.templates[k]
            found[k] = []
            for start, end in stretches:
                part = text[start:end]
                if len(part) >= least and reaches(words, set(part), least):
                    found[k] += [(start + first, start + last, held / len(words)) for first, last, held in best_windows(part, set(words), self.needed[k], least, span)]
        return sorted((first, self.templates[k][3], share) for k, windows in found.items() for first, last, share in windows
                      if not any(overlaps(found.get(j, []), first, last) for j in self.finer[k]))


def overlaps(windows: list[tuple[int, int, float]], first: int, last: int) -> bool:
    """Whether any of some windows, which are in order and apart, shares a word with first to last."""
    at = bisect_left(windows, first, key=lambda w: w[1])
    return at < len(windows) and windows[at][0] <= last


def reaches(words: list[bytes], held: set[bytes], least: int) -> bool:
    """Whether at least `least` of the words are held; ends as soon as they can't be."""
    spare = len(words) - least
    for word in words:
        spare -= word not in held
        if spare < 0:
            return False
    return True


def best_windows(text: list[bytes], wanted: set[bytes], needed: set[bytes], least: int, span: int) -> list[tuple[int, int, int]]:
    """Windows of at most `span` words that hold all needed words and `least` or more different wanted ones.

    Returns the first and last word and the number of different wanted words. Of windows that
    overlap, the one that holds the most stays, then the shortest.
    """
    hits = [i for i, word in enumerate(text) if word in wanted]
    inside, left, found = {}, 0, []
    for last in hits:
        inside[text[last]] = inside.get(text[last], 0) + 1
        while last - hits[left] >= span or inside[text[hits[left]]] > 1:
            word = text[hits[left]]
            inside[word] -= 1
            if not inside[word]:
                del inside[word]
            left += 1
        if len(inside) >= least and needed <= inside.keys():
            window = (hits[left], last, len(inside))
            if not found or found[-1][1] < window[0]:
                found.append(window)
            elif (window[2], window[0] - last) > (found[-1][2], found[-1][0] - found[-1][1]):
                found[-1] = window
    return found


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of a fixed set of words occurs."""

    def count(batches):
        total = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for word in words.intersection(split_words(text or b"")):
                    total[word] += 1
        yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return {bytes(word): n for word, n in rows}


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Every place (word number from 0) where the words of a phrase stand one after another."""
    text, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        place, counted, at = 0, 0, text.find(phrase)
        while at >= 0:
            place, counted = place + text.count(b" ", counted, at), at
            found.append((place, label))
            at = text.find(phrase, at + 1)
    return sorted(found)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence notices of each document.

    Returns doc_id, n_words, `phrases` (first word and label of each phrase found) and `blocks`
    (line of the first word from 0, label and containment of each stretch of words that holds at least
    `threshold` of the different words of a template). Case and line breaks don't matter. A null text has no words. The templates
    are a short fixed list and travel with the tasks.
    """
    vocabulary = {w for text in templates for w in split_words(text.encode())}
    index = NoticeIndex(templates, word_frequencies(docs, vocabulary), threshold)
    wanted = {b" " + b" ".join(split_words(p.encode())) + b" ": label for p, label in phrases.items()}

    def scan(batches):
        for batch in batches:
            sizes, places, blocks = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = split_words(text or b"")
                sizes.append(len(words))
                places.append([{"word": w, "label": x} for w, x in phrase_places(words, wanted)])
                found = [] if index.prefix.keys().isdisjoint(words) else index.matches(words)
                ends = list(accumulate(len(split_words(line)) for line in text.split(b"\n"))) if found else []
                blocks.append([{"line": bisect_right(ends, w), "label": label, "containment": c} for w, label, c in found])
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(places, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                pa.array(blocks, pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))],
                ["doc_id", "n_words", "phrases", "blocks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, phrases array<struct<word: long, label: string>>, blocks array<struct<line: long, label: string, containment: double>>")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, where licence phrases stand, its licence labels and how sure they are."""
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    found = F.size("phrases") > 0
    return find_licenses(read_documents(spark, tables)).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"), labels(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(found, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
