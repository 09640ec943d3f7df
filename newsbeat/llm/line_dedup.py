"""Drop lines that many documents share, such as menus, notices and footers.

Line counts live in levelled sorted runs. Each batch of documents merge-anti-joins the runs, to
leave out lines they already prove frequent, and adds its own run; when a level is full, its runs
are merged into one run of the next level. A line is known by the 64-bit hash of its key: the line
without outer white space, with ASCII letters in lower case.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed, fresh_name, shared_folder, with_fields
from newsbeat.llm.words import read_documents

MIN_DOCS = 10
MIN_CHARS = 1
BATCHES = 4
FANOUT = 3


class LineRuns:
    """Document counts of line keys in levelled sorted runs under `folder`.

    `levels` lists the paths of the runs of each level; give it to go on with stored runs.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS,
                 fanout: int = FANOUT, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels = levels or []
        self.written = sum(map(len, self.levels))

    def add(self, counts: DataFrame) -> None:
        """Add a batch: rows of (line_key, n_docs), one for each key. Frequent keys stay out."""
        if any(self.levels):
            counts = counts.join(self.frequent(), "line_key", "left_anti")
        self._write(counts, 0)

    def totals(self) -> DataFrame:
        """Each key with the documents counted for it."""
        return self._merged([path for level in self.levels for path in level])

    def frequent(self) -> DataFrame:
        """Keys found in at least `min_docs` documents."""
        return self.totals().filter(F.col("n_docs") >= self.min_docs).select("line_key")

    def _merged(self, paths: list[str]) -> DataFrame:
        schema = "line_key long, n_docs long"
        runs = [self.spark.read.schema(schema).parquet(path) for path in paths]
        runs = runs or [self.spark.createDataFrame([], schema)]
        return reduce(DataFrame.union, runs).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        run.sortWithinPartitions("line_key").write.parquet(path)
        self.written += 1
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)


def _line_key(line: bytes, min_chars: int) -> int | None:
    key = line.strip(b" \t\n\v\f\r").lower()
    if len(str(key, "utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct line keys of each document: doc_id, line_keys. Runs once over the texts."""

    def keys(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = [list({_line_key(x, min_chars) for x in (t or b"").split(b"\n")} - {None}) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "line_keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(keys, f"doc_id {kind}, line_keys array<long>")


def drop_frequent_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """Remove every line whose key (of `min_chars` or more) at least `min_docs` documents hold.

    Returns the rows and columns of `docs` with the remaining lines in `text`, then `n_lines`
    (before) and `n_dropped`; these two get another name if `docs` has them. A null text stays
    null and counts as one empty line. Repeated rows each count as a document. The documents are
    counted in `batches` batches, dealt by doc_id; the number doesn't change the result.
    """
    spark = docs.sparkSession
    keys = checkpointed(line_keys(docs, min_chars))
    runs = LineRuns(spark, shared_folder(spark, "line-runs"), min_docs)
    for k in range(batches):
        batch = keys.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k)
        runs.add(batch.select(F.explode("line_keys").alias("line_key")).groupBy("line_key")
                 .agg(F.count("*").alias("n_docs")))
    frequent = checkpointed(runs.frequent())
    drop, n_lines, n_dropped = (fresh_name(docs, c) for c in ("drop_keys", "n_lines", "n_dropped"))
    hits = (keys.select("doc_id", F.explode("line_keys").alias("line_key")).join(frequent, "line_key")
            .groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("line_key").alias(drop)))
    columns = docs.columns
    joined = docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]), "left").select(*[docs[c] for c in columns], drop)

    def rewrite(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, counts = [], []
            for text, gone in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(drop).to_pylist()):
                lines = (text or b"").split(b"\n")
                if gone:
                    gone = set(gone)
                    kept = [x for x in lines if _line_key(x, min_chars) not in gone]
                    text = b"\n".join(kept)
                texts.append(text)
                counts.append((len(lines), len(lines) - len(kept) if gone else 0))
            table = batch.drop_columns([drop]).set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.schema.field(at).type))
            for i, name in enumerate((n_lines, n_dropped)):
                table = table.append_column(name, pa.array([c[i] for c in counts], pa.int64()))
            yield table

    schema = with_fields(docs.schema, {n_lines: "long", n_dropped: "long"})
    return joined.mapInArrow(rewrite, schema)


def line_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how many lines it had and lost, and the SHA-256 of what stays."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    return drop_frequent_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
