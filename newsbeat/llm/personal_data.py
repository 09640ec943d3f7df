"""Find personal data in texts: e-mail and IP addresses, card and phone numbers, and less regular kinds.

The regular kinds follow fixed patterns. Other candidates (local phone numbers, identity and account
numbers, written-out addresses, credentials) get votes from labelers: strict patterns, a gazetteer
of words that announce such data, and their context. Expectation-maximisation estimates how reliable
each labeler is, and a linear span classifier learns from the labels it infers. Texts are only
handled by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed
from newsbeat.llm.words import read_documents

# The look-behinds only skip starts from which no other match could begin; \G is the last match's end.
_LOCAL = "A-Za-z0-9._%+-"
BASE_PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_REQUIRED = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Candidates of other kinds, tried in this order.
CANDIDATES = {
    "credential": r"AKIA[0-9A-Z]{16}|[0-9a-f]{16,64}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}",
    "identity": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "local_phone": r"\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}",
    "written_email": r"[a-z0-9._-]{2,64}\x20?[\[(]at[\])]\x20?[a-z0-9-]+(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z]{2,}",
}
_CANDIDATE = r"(?<![A-Za-z0-9+._-])(?:" + "|".join(CANDIDATES.values()) + r")(?![A-Za-z0-9])"

# Words that announce personal data.
ANNOUNCING = ("account", "call", "contact", "email", "fax", "iban", "key", "mail", "mobile", "password", "phone", "secret", "ssn", "tel", "telephone", "telefon", "token", "write")

VOTES = ("strict", "announced", "assigned", "mixed")


def matches(text: Column, hits: Column, pattern: str, kind: str) -> Column:
    """All `hits` of a pattern: kind, number, characters skipped since the last one, hit, and text before it."""
    pairs = F.arrays_zip(hits.alias("hit"), F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("before"))
    rows = F.transform(pairs, lambda pair, number: F.struct(
        F.lit(kind).alias("kind"), number.alias("number"), F.length(pair["before"]).alias("skipped"), pair["hit"].alias("hit"), F.right(pair["before"], F.lit(24)).alias("before")))
    return F.when(F.size(hits) > 0, rows).otherwise(F.array().cast("array<struct<kind: string, number: int, skipped: int, hit: string, before: string>>"))


def _valid() -> Column:
    """Whether a match of a regular kind passes the kind's further test."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    tests = {
        "email": F.lit(True),
        "ip": F.col("hit").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }
    return F.coalesce(*[F.when(F.col("kind") == kind, test) for kind, test in tests.items()], F.lit(False))


def _votes() -> dict[str, Column]:
    """What each labeler says of a candidate."""
    hit, before = F.col("hit"), F.lower("before")
    return {
        "strict": hit.rlike(r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Z]{2}[0-9]{2}[A-Z0-9\x20]+|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|.*at.*)$"),
        "announced": F.array_contains(F.array(*map(F.lit, ANNOUNCING)), F.regexp_extract(before, r"([a-z]+)[^a-z]*$", 1)),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "mixed": hit.rlike("[A-Za-z]") & hit.rlike("[0-9]"),
    }


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans of the regular kinds) and candidates, each with its votes as a bit set.

    Places are running sums over a text's matches, each a row of its own, so the work grows with the
    number of matches. Only the matches are shuffled, never the texts.
    """
    table = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    patterns, hits = BASE_PATTERNS | {"other": _CANDIDATE}, {}
    for kind, pattern in patterns.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        hits[f"{kind}_hits"] = F.when(F.contains("text", F.lit(_REQUIRED[kind])), found).otherwise(F.array().cast("array<string>")) if kind in _REQUIRED else found
    # The hits are columns first, so that each text is searched once, and cut up only where there are any.
    table = table.select("doc_id", "row", "text", *[column.alias(name) for name, column in hits.items()])
    found = F.concat(*[matches(F.col("text"), F.col(f"{kind}_hits"), pattern, kind) for kind, pattern in patterns.items()])
    rows = table.select("doc_id", "row", F.inline_outer(found))
    end = F.sum(F.col("skipped") + F.length("hit")).over(Window.partitionBy("row", "kind").orderBy("number"))
    rows = rows.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("hit")).withColumn("valid", _valid())
    # A candidate overlaps a regular span that begins no later and ends after its start, or that begins inside it.
    reached = F.max(F.when(F.col("valid"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    follows = F.min(F.when(F.col("valid"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    apart = ~(F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(follows < F.col("end"), F.lit(False)))
    rows = rows.withColumn("apart", (F.col("kind") == "other") & apart)
    order = F.array_position(F.array(*map(F.lit, BASE_PATTERNS)), F.col("kind"))
    kind = F.coalesce(*[F.when(F.col("hit").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in CANDIDATES.items()], F.lit("other"))
    votes = sum((F.when(vote, 1 << i).otherwise(0) for i, vote in enumerate(_votes().values())), F.lit(0))
    base = F.when(F.col("valid"), F.struct(order.alias("order"), "start", "end", "kind"))
    other = F.when(F.col("apart"), F.struct("start", "end", kind.alias("kind"), votes.alias("votes")))
    spans = rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(base)).alias("base"), F.array_sort(F.collect_list(other)).alias("candidates"))
    ordered = lambda *names: lambda span: F.struct(*[span[name].alias(name) for name in names])
    return spans.select("doc_id", F.transform("base", ordered("kind", "start", "end")).alias("base"), F.transform("candidates", ordered("kind", "start", "end", "votes")).alias("candidates"))


def labeler_reliability(patterns: dict[int, int], rounds: int = 100) -> tuple[float, list[float], list[float]]:
    """Expectation-maximisation over vote patterns (bit set: count).

    Returns the share of true spans, and how often each labeler votes for true and for false ones.
    It starts from labelers that are mostly right.
    """
    share, true, false = 0.5, [0.7] * len(VOTES), [0.2] * len(VOTES)
    total = sum(patterns.values())
    for _ in range(rounds):
        belief = {votes: _belief(votes, share, true, false) for votes in patterns}
        right = sum(n * belief[v] for v, n in patterns.items())
        share = (right + 1) / (total + 2)
        for i in range(len(VOTES)):
            voted = sum(n * belief[v] for v, n in patterns.items() if v >> i & 1)
            wrongly = sum(n * (1 - belief[v]) for v, n in patterns.items() if v >> i & 1)
            true[i], false[i] = (voted + 0.7) / (right + 1), (wrongly + 0.2) / (total - right + 1)
    return share, true, false


def _belief(votes: int, share: float, true: list[float], false: list[float]) -> float:
    odds = math.log(share / (1 - share))
    for i, (p, q) in enumerate(zip(true, false)):
        odds += math.log(p / q) if votes >> i & 1 else math.log((1 - p) / (1 - q))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit_span_classifier(spans: DataFrame) -> tuple[float, dict[str, float], list[float]]:
    """Bias, weight of each kind and weight of each vote of a linear classifier of candidates.

    It is fitted by gradient steps to the inferred labels of the combinations of kind and votes,
    of which there are at most 16 for each kind, whatever the size of the corpus.
    """
    cells = spans.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").agg(F.count("*").alias("n")).orderBy("kind", "votes").collect()
    patterns: dict[int, int] = {}
    for _, votes, n in cells:
        patterns[votes] = patterns.get(votes, 0) + n
    model = labeler_reliability(patterns) if patterns else None
    total, bias = sum(patterns.values()), 0.0
    kinds, weights = {kind: 0.0 for kind, _, _ in cells}, [0.0] * len(VOTES)
    for _ in range(1000 if cells else 0):
        steps = []
        for kind, votes, n in cells:
            odds = bias + kinds[kind] + sum(w for i, w in enumerate(weights) if votes >> i & 1)
            steps.append((kind, votes, n / total * (_belief(votes, *model) - 1 / (1 + math.exp(-odds)))))
        for kind, votes, step in steps:
            bias += step
            kinds[kind] += step
            weights = [w + step * (votes >> i & 1) for i, w in enumerate(weights)]
    return bias, kinds, weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document: doc_id, base and added, arrays of (kind, start, end).

    Places are in code points, the end exclusive. `base` holds the regular kinds in the order of
    BASE_PATTERNS, then by place; `added` the candidates that the classifier accepts, none of which
    overlaps a base span. A null text has neither. Repeated rows are returned each.
    """
    spans = checkpointed(find_spans(docs))
    bias, kinds, weights = fit_span_classifier(spans)

    def accepted(span: Column) -> Column:
        odds = F.lit(bias) + sum((F.when(span["kind"] == k, w).otherwise(0.0) for k, w in kinds.items()), F.lit(0.0))
        return odds + sum((F.when(span["votes"].bitwiseAND(1 << i) > 0, w).otherwise(0.0) for i, w in enumerate(weights)), F.lit(0.0)) > 0

    short = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return spans.select("doc_id", "base", F.transform(F.filter("candidates", accepted), short).alias("added"))


def _only(kind: str):
    return lambda own: F.when(own == kind, own)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how much personal data of each regular kind it holds, and all spans."""
    found = find_personal_data(read_documents(spark, tables))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.array_compact(F.transform("base.kind", _only(kind)))).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", F.array_sort("added"))).alias("spans"))
