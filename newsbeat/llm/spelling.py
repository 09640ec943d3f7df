"""Group the spelling variants of words: each word leads to the far more frequent word next to it.

Two words are near if one inserted, deleted or replaced letter turns one into the other. For each word
of the corpus, all words it could turn into are tried against Bloom filters of the vocabulary, one for
each length of word. Only what they let through is shuffled and joined with the vocabulary itself,
which removes the false hits. The filters have a fixed largest size: with more words they let more
through, but never lose one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed
from newsbeat.llm.words import mix

MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5

# A word is a run of these letters; all of them are single bytes in Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
COUNTED_AT_ONCE = 1 << 19
BLOCKS_FOR_WORDS = 1 / 4  # 64-bit blocks for each word
MOST_BLOCKS = 1 << 21
LONGEST_SHARD = 64
_BASE = 0x9E3779B97F4A7C15
_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least `min_letters` letters that occur at least `min_count` times: word, n.

    Only A to Z are put in lower case. A null text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array([w.encode().lower() for w in counts], pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def by_length(words: list[str]):
    """Yield (places in `words`, matrix of their letters) for each length."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield own, np.frombuffer("".join(words[i] for i in own).encode("latin-1"), np.uint8).reshape(len(own), length)


def powers(length: int) -> np.ndarray:
    steps = np.full(length + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def masks(hashes: np.ndarray) -> np.ndarray:
    """The four bits (or fewer) of each hash in its block."""
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return bits


def blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


def shard(length: int) -> int:
    """Words of 64 letters and more share a filter."""
    return min(length, LONGEST_SHARD)


def build_filters(vocabulary: DataFrame, most_blocks: int = MOST_BLOCKS) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length: an array of 64-bit blocks, each word in one of them.

    Tasks hash the words and Spark joins the bits of each block; the driver gets at most `most_blocks`
    blocks (and 64 more).
    """
    size = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    counts = dict(vocabulary.groupBy(size).count().collect())
    room = min(BLOCKS_FOR_WORDS, most_blocks / max(1, sum(counts.values())))
    sizes = {length: int(n * room) + 1 for length, n in counts.items()}

    def hashed(batches):
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                hashes = mix((_CODE[letters] * powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))
                length = shard(letters.shape[1])
                yield pa.record_batch([pa.array(np.full(len(hashes), length)), pa.array(blocks(hashes, sizes[length])), pa.array(masks(hashes).view(np.int64))], ["length", "block", "bits"])

    filters = {length: np.zeros(n, np.uint64) for length, n in sizes.items()}
    rows = vocabulary.select("word").mapInArrow(hashed, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (rows.column(c).to_numpy() for c in ("length", "block", "bits"))
    for own in filters:
        here = length == own
        filters[own][block[here]] = bits[here].view(np.uint64)
    return filters


def probable_edits(letters: np.ndarray, filters: dict[int, np.ndarray], alphabet: bytes):
    """Yield (row, place, letter) for each edit of words of one length that the filters let through.

    Letter -1 deletes. A letter is only replaced by later ones, and of equal neighbours only the first is
    deleted: each pair of near words is found once, from one side.
    """
    length = letters.shape[1]
    power, inverse = powers(length), np.uint64(pow(_BASE, -1, 1 << 64))
    values = _CODE[letters] * power[:-1]
    up_to = np.cumsum(values, axis=1, dtype=np.uint64)
    total = up_to[:, -1:]

    def let_through(hashes: np.ndarray, length: int) -> np.ndarray:
        words = filters.get(shard(length))
        if words is None:
            return np.zeros(hashes.shape, bool)
        hashes = mix(hashes)
        bits = masks(hashes)
        return words[blocks(hashes, len(words))] & bits == bits

    first = np.ones(letters.shape, bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    for row, place in np.argwhere(first & let_through(up_to - values + (total - up_to) * inverse, length - 1)):
        yield row, place, -1
    for letter in alphabet:
        change = (_CODE[letter] - _CODE[letters]) * power[:-1]
        for row, place in np.argwhere((letters < letter) & let_through(total + change, length)):
            yield row, place, letter


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, from both sides: word, n, near, near_n."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))
    alphabet = "".join(chr(c) for c in range(256) if re.match(f"[{LETTERS}]", chr(c)) and not "A" <= chr(c) <= "Z").encode("latin-1")

    def probe(batches):
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1)
            for own, letters in by_length(words):
                found, edits = [], []
                for row, place, letter in probable_edits(letters, filters.value, alphabet):
                    word = words[own[row]]
                    found.append(own[row])
                    edits.append(word[:place] + (chr(letter) if letter >= 0 else "") + word[place + 1 :])
                at = pa.array(found, pa.int64())
                yield pa.record_batch([pa.array(edits, pa.string()), batch.column(0).take(at), counts.take(at)], ["near", "word", "n"])

    edits = vocabulary.select("word", "n").mapInArrow(probe, "near string, word string, n long")
    pairs = edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The frequent words of all texts and the word each is probably a misspelling of.

    Returns word, form, root, n, n_near and form_n. `form` is the most frequent near word (of several,
    the first by code point) if it occurs at least `ratio` times as often as the word; `root` is the
    end of the chain of forms, or the word itself. n_near counts the near words, and form_n how often
    the form occurs. Repeated rows count each time; texts without frequent words give no rows.
    """
    vocabulary = checkpointed(count_words(docs, min_letters, min_count))
    pairs = checkpointed(near_words(vocabulary))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.rank") >= ratio * F.col("n")
    words = checkpointed(vocabulary.join(near, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, -F.col("best.rank")).alias("form_n")))
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each form is `ratio` times as frequent as the word before, so chains are short; each round halves them.
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpointed(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = stepped.drop("next")
        if stepped.filter("next is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
