"""Quality rules for documents: simple text statistics, and perplexity bands for each language.

Perplexity comes from a character n-gram model with modified Kneser-Ney smoothing. Spark counts the
n-grams of the whole corpus and works out their probabilities, so the model grows with the corpus and is
never held whole. It is stored in arrays sorted by n-gram hash; a task that scores documents collects
the n-grams of many texts and looks them up in one pass over these arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed, file_system, shared_folder
from newsbeat.llm.words import Words, chunks, find_words, mix, per_text, read_documents

ORDER = 4
BITS = 16  # for each character of an n-gram, which fills one 64-bit number
MIN_WORDS = 10
MOST_REPEATED = 20
REPEAT_WORDS = 5
BAND = 8.0
MIN_SPREAD = 0.02
COUNTED_AT_ONCE = 1 << 20
SCORED_AT_ONCE = 1 << 24  # characters

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True


def folded(point: int) -> int:
    """What a character counts as: its lower-case letter, or one sign each for digits, white space, the
    punctuation of prose and other symbols."""
    char = chr(point)
    if char.isalpha():
        return ord(char.lower()[0])
    return ord("0" if char.isdigit() else " " if char.isspace() else "." if char in ".,;:!?'\"()-" else "#")


_FOLDED = np.array([folded(point) for point in range(1 << BITS)], np.uint64)


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of some texts, and the bounds of each text's.

    Letters count in lower case, other characters by kind. Characters above code point 65535 count as
    others. Before a text stand characters numbered 0. A null text has none.
    """
    known = [text or "" for text in texts.to_pylist()]
    bounds = np.cumsum([0, *map(len, known)])
    points = _FOLDED[np.frombuffer("".join(known).encode("utf-32-le", "surrogatepass"), np.uint32) & 0xFFFF]
    place = np.arange(len(points)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = points.copy()
    for k in range(1, ORDER):
        grams[k:] |= np.where(place[k:] >= k, points[:-k], np.uint64(0)) << np.uint64(BITS * k)
    return grams.view(np.int64), bounds


def summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams and their counts, from several such pairs."""
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts: gram, n. Tasks add up their own counts first."""

    def count(batches):
        found, size = [], 0
        for batch in batches:
            for part in chunks(batch):
                found.append(np.unique(character_grams(part.column("text"))[0], return_counts=True))
                size += len(found[-1][0])
                if size > COUNTED_AT_ONCE:
                    found = [summed(found)]
                    size = len(found[0][0])
                if size > COUNTED_AT_ONCE // 2 and len(found) == 1:
                    yield pa.record_batch([*map(pa.array, found[0])], ["gram", "n"])
                    found, size = [], 0
        if found:
            yield pa.record_batch([*map(pa.array, summed(found))], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The probability of each n-gram's last character after the others: gram, p.

    Modified Kneser-Ney: interpolated, with a discount each for counts of 1, 2 and 3 or more. The longest
    n-grams have their counts; shorter ones count the different characters before them. All n-grams
    to be scored were counted, so no others need a probability.
    """
    orders, level = [], checkpointed(counts)
    for order in range(ORDER, 0, -1):
        most = [max(1, n) for n in level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
        y = most[0] / (most[0] + 2 * most[1])
        one, two, more = (min(k, max(0.1, k - (k + 1) * y * most[k] / most[k - 1])) for k in (1, 2, 3))
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rows = level.select("gram", "n", cut.alias("cut"), F.shiftrightunsigned("gram", BITS).alias("context"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"))
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (BITS * (order - 1))) - 1))
        orders.append(rows.join(contexts, "context").select("gram", shorter.alias("shorter"), ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), (F.col("rest") / F.col("total")).alias("rest")))
        level = checkpointed(level.select(shorter.alias("gram")).groupBy("gram").agg(F.count("*").alias("n")))
    known = None
    for rows in reversed(orders):
        if known is None:
            known = rows.select("gram", (F.col("share") + F.col("rest") / (1 << BITS)).alias("p"))
        else:
            known = rows.join(known.withColumnRenamed("gram", "shorter"), "shorter").select("gram", (F.col("share") + F.col("rest") * F.col("p")).alias("p"))
    return known


def store_model(model: DataFrame, folder: str) -> None:
    """Write the log-probabilities of all n-grams to `folder`, sorted by n-gram hash."""

    def hashed(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(gram_hashes(batch.column(0).to_numpy())), pa.array(np.log(batch.column(1).to_numpy()).astype(np.float32))], ["hash", "log_p"])

    rows = model.select("gram", "p").mapInArrow(hashed, "hash long, log_p float")
    rows.repartitionByRange("hash").sortWithinPartitions("hash").write.parquet(folder)


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of each n-gram, different for different ones."""
    return mix(grams.view(np.uint64) + np.uint64(1)).view(np.int64)


def model_arrays(folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The stored model, one pair of sorted arrays (hashes, log-probabilities) at a time."""
    files, path = file_system(folder)
    for info in files.get_file_info(FileSelector(path)):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(COUNTED_AT_ONCE):
                    yield batch.column(0).to_numpy(), batch.column(1).to_numpy()


def log_probabilities(grams: np.ndarray, folder: str) -> np.ndarray:
    """The stored log-probability of each of some different n-grams."""
    hashes = gram_hashes(grams)
    order = np.argsort(hashes)
    hashes, found = hashes[order], np.full(len(grams), np.nan, np.float32)
    for known, values in model_arrays(folder):
        if len(known):
            first, last = np.searchsorted(hashes, [known[0], known[-1]])
            own = slice(first, last + 1)
            at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
            found[order[own]] = np.where(known[at] == hashes[own], values[at], found[order[own]])
    return found


def repeated_words(words: Words, size: int = REPEAT_WORDS) -> np.ndarray:
    """For each text, its words that lie in runs of `size` words found twice or more in that text."""
    at, hashes = words.windows(words.hashes(), size)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    _, place, n = np.unique(mix(hashes + mix(text[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    hit = at[n[place] > 1]
    depth = np.zeros(len(words.starts) + 1, np.int64)
    depth[hit] += 1
    depth -= np.bincount(hit + size, minlength=len(depth))
    return per_text(np.cumsum(depth[:-1]) > 0, words.first)


def text_statistics(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, lang, the counts of the base rules, and the log-perplexity by character (null if empty).

    `model` is the folder of a stored model of these documents.
    """

    def scored(held: list[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]):
        grams = np.unique(np.concatenate([own for _, own, _, _ in held]))
        values = log_probabilities(grams, model)
        for columns, own, place, bounds in held:
            known = values[np.searchsorted(grams, own)]
            sums = np.concatenate([[0], np.cumsum(known[place], dtype=np.float64)])[bounds]
            size = np.diff(bounds)
            yield pa.record_batch(columns | {"log_perplexity": pa.array(-np.diff(sums) / np.maximum(size, 1), mask=size == 0)})

    def measure(batches):
        held, size = [], 0
        for batch in batches:
            for part in chunks(batch):
                words = find_words(part.column("text"))
                inside = ((words.data & 0xC0) != 0x80) & ~_SPACE[words.data]
                lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in part.column("text").cast(pa.binary()).to_pylist()]
                columns = {
                    "doc_id": part.column("doc_id"), "lang": part.column("lang"), "n_words": pa.array(words.counts),
                    "word_chars": pa.array(per_text(inside, words.bounds)), "n_symbols": pa.array(per_text(_SYMBOL[words.data], words.bounds)),
                    "n_dup_lines": pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), "n_repeat_words": pa.array(repeated_words(words))}
                grams, bounds = character_grams(part.column("text"))
                own, place = np.unique(grams, return_inverse=True)
                held.append((columns, own, place.astype(np.int32), bounds))
                size += len(grams)
                if size > SCORED_AT_ONCE:
                    yield from scored(held)
                    held, size = [], 0
        if held:
            yield from scored(held)

    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}
    schema = ", ".join(f"{c} {k}" for c, k in kinds.items()) + ", n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
    return docs.select("doc_id", "lang", "text").mapInArrow(measure, schema)


def quality_verdicts(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Judge each document: its statistics, log_perplexity, base_failed and kept.

    The base rules fail texts under MIN_WORDS words, and texts of which more than MOST_REPEATED
    percent of the words lie in repeated runs. Of the others, a document is kept if its
    log-perplexity lies within `band` median deviations of its language's median; a null language
    is one of its own. Deviations are multiplied by the square root of the number of words, since
    short texts scatter more; their median counts as MIN_SPREAD at least. Null and empty texts
    fail; repeated rows are judged alike.
    """
    model = shared_folder(docs.sparkSession, "language-model")
    store_model(kneser_ney(count_grams(docs)), model)
    table = text_statistics(docs, model)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    table = checkpointed(table.withColumn("base_failed", failed))
    passed = table.filter("not base_failed")
    middle = passed.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5).alias("middle")).withColumnRenamed("lang", "of")
    same = F.col("lang").eqNullSafe(F.col("of"))
    deviation = F.abs(F.col("log_perplexity") - F.col("middle")) * F.sqrt("n_words")
    spread = passed.join(middle, same).groupBy("of", "middle").agg(F.percentile_approx(deviation, 0.5).alias("spread"))
    inside = deviation <= band * F.greatest("spread", F.lit(MIN_SPREAD))
    judged = table.join(spread, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
    return judged.drop("of", "middle", "spread")


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on each document of the documents table, with the figures behind it."""
    return quality_verdicts(read_documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")
