"""Score documents for toxicity with a classifier trained by weak supervision.

Voters (word lists and patterns) vote on a sample of documents. A generative label model estimates
each voter's accuracy by expectation-maximisation and counts correlated voters less. A linear
classifier on word stems then learns the model's posterior labels and scores every document. Most
word lists are mined from the labelled documents: stems that toxic ones hold far more often.
"""

from __future__ import annotations

import heapq
import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed, with_fields
from newsbeat.llm.words import read_documents

SAMPLE_ROWS = 12_000
MOST_STEMS = 400
LISTS = 12
THRESHOLD = 0.7
PUNCTUATION = ".,;:!?\"'()[]{}<>|#*$%&_-"

# Common English insults: a word list that needs no labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")


def stems(text: str | None) -> set[str]:
    """A text's lower-case words without outer punctuation, and their first 4, 5 and 6 letters."""
    words = {w.strip(PUNCTUATION) for w in (text or "").lower().split()}
    found = words | {w[:4] for w in words} | {w[:5] for w in words} | {w[:6] for w in words}
    found.discard("")
    return found


def pattern_votes(text: str | None) -> list[bool]:
    """Shouting (mostly capitals) and excitement (many exclamation marks)."""
    text = text or ""
    letters = sum(map(text.count, "ETAOINS"))
    return [letters > sum(map(text.count, "etaoins")), text.count("!") > 0.02 * len(text)]


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on clean documents, and its weight among the others."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired = np.log(self.toxic / self.clean)
        silent = np.log((1 - self.toxic) / (1 - self.clean))
        odds = math.log(self.prior / (1 - self.prior)) + np.where(votes, fired, silent) @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, lexical: int, prior: float, rounds: int = 50) -> LabelModel:
    """Fit to a documents x voters matrix; the first `lexical` voters, which are word lists, start it.

    A voter's weight is one over its summed correlation with all voters inside the two classes, so
    that lists which fire together don't count twice.
    """
    belief = np.where(votes[:, :lexical].any(axis=1), 0.95, 0.02)
    for _ in range(rounds):
        rate = lambda p: (votes.T @ p + 0.05) / (p.sum() + 1)
        model = LabelModel(prior, rate(belief), rate(1 - belief), np.ones(votes.shape[1]))
        belief = model.posterior(votes)
    spread = votes - np.outer(belief, model.toxic) - np.outer(1 - belief, model.clean)
    scale = np.sqrt((spread**2).mean(axis=0)) + 1e-6
    shared = np.clip((spread.T @ spread) / len(votes) / np.outer(scale, scale), 0, 1)
    np.fill_diagonal(shared, 1)
    model.weight = 1 / shared.sum(axis=1)
    return model


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps; classes weigh the same."""
    n, width = features.shape
    x = np.hstack([features, np.ones((n, 1), np.float32)]).astype(np.float32)
    sample = (target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)) / 2
    at = ahead = np.zeros(width + 1, np.float32)
    step = 4 / max(1.0, float((sample * (x**2).sum(axis=1)).sum()))
    for k in range(rounds):
        gradient = x.T @ (sample * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target)) + penalty * np.append(ahead[:-1], 0)
        new = ahead - step * gradient
        at, ahead = new, new + k / (k + 3) * (new - at)
    return at[:-1].astype(float), float(at[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most `rows` documents with their label, near copies mostly left out: text, toxic.

    Copies would make all their words look toxic. They share the smallest hashes of their stems.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def sign(batches):
        for batch in batches:
            signs = [hash(tuple(heapq.nsmallest(4, (zlib.crc32(s.encode()) for s in stems(t))))) for t in batch.column(0).to_pylist()]
            yield batch.append_column("sign", pa.array(signs, pa.int64()))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return found.mapInArrow(sign, with_fields(found.schema, {"sign": "long"})).dropDuplicates(["sign"]).select("text", "toxic")


def mine_stems(sample: DataFrame, most: int = MOST_STEMS) -> list[str]:
    """The stems that mark toxic documents best, by a likelihood-ratio test over all stems."""

    def count(batches):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for stem in stems(text):
                    seen.setdefault(stem, [0, 0])[int(toxic > 0)] += 1
        clean, toxic = zip(*seen.values()) if seen else ((), ())
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["stem", "clean", "toxic"])

    n_clean, n_toxic = sample.agg(F.count_if(F.col("toxic") <= 0), F.count_if(F.col("toxic") > 0)).first()
    if not n_clean or not n_toxic:
        return []
    counts = sample.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = n_toxic / (n_clean + n_toxic)
    both = F.col("clean") + F.col("toxic")
    part = lambda n, p: F.when(n > 0, n * F.log(n / (both * p))).otherwise(0.0)
    gain = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    marked = counts.filter("toxic > clean").withColumn("gain", gain).filter(F.col("gain") > 18)
    return [r["stem"] for r in marked.orderBy(F.desc("gain"), "stem").limit(most).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[dict[str, float], float]:
    """Stem weights and bias of a linear toxicity score.

    `labels` holds doc_id and toxic (0 or 1); at most `sample_rows` of them are used, and the voters,
    the label model and the classifier are fitted on the driver to that bounded sample. Without
    labels of both kinds the built-in insults alone decide.
    """
    sample = checkpointed(labelled_sample(docs, labels, sample_rows))
    lexicon = list(dict.fromkeys([*INSULTS, *mine_stems(sample)]))
    place = {stem: i for i, stem in enumerate(lexicon)}

    def look(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [[place[s] for s in stems(t) & place.keys()] for t in texts]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), pa.array([pattern_votes(t) for t in texts], pa.list_(pa.bool_())), batch.column("toxic").cast(pa.int32())], ["found", "patterns", "toxic"])

    rows = sample.mapInArrow(look, "found array<int>, patterns array<boolean>, toxic int").collect()
    features = np.zeros((len(rows), len(lexicon)), np.float32)
    for i, row in enumerate(rows):
        features[i, row["found"]] = 1
    toxic = sum(r["toxic"] > 0 for r in rows)
    if not 0 < toxic < len(rows) or not features.any():
        return {s: 6.0 for s in INSULTS}, -4.0
    mined = features[:, len(INSULTS) :]
    lists = [features[:, : len(INSULTS)].any(axis=1), *(mined[:, k::LISTS].any(axis=1) for k in range(min(LISTS, mined.shape[1])))]
    votes = np.column_stack([*lists, np.array([r["patterns"] for r in rows])]).astype(float)
    belief = fit_label_model(votes, len(lists), toxic / len(rows)).posterior(votes)
    weights, bias = fit_linear(features, belief)
    return dict(zip(lexicon, weights.tolist())), bias


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """Rows (doc_id, score) for every document: the probability that it is toxic."""

    def score(batches):
        for batch in batches:
            odds = np.array([bias + sum(weights[s] for s in sorted(stems(t) & weights.keys())) for t in batch.column(1).to_pylist()], float)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, weights: dict[str, float], bias: float, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, unchanged. A null text has the lowest score."""

    def keep(batches):
        limit = math.log(threshold / (1 - threshold)) - bias
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([sum(weights[s] for s in sorted(stems(t) & weights.keys())) < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the score: one in three."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels that may be learned from."""
    return spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity score and whether it reaches the threshold."""
    docs = read_documents(spark, tables)
    scored = score_toxicity(docs, *fit_toxicity(docs, training_labels(spark, tables)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
