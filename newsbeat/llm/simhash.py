"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are dealt into shards by blocks of bits, chosen so that two fingerprints within
`radius` bits always share a shard, and few others do. Each shard becomes a
BK-tree (children keyed by their Hamming distance to the parent), and a search follows only edges
within the radius. Shard trees are built where their shard's rows are shuffled to, instead of being
broadcast, since they grow with the corpus.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.components import Forest, connected_components
from newsbeat.llm.tables import checkpointed, fresh_name, key_groups
from newsbeat.llm.words import read_documents

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
SLICE_ROWS = 2000


_BITS = (1 << 64) - 1


def bit_distance(x: int, y: int) -> int:
    """Bits in which two 64-bit integers differ, signed or not."""
    return ((x ^ y) & _BITS).bit_count()


class BKTree:
    """64-bit integers in a tree keyed by Hamming distance to the parent."""

    def __init__(self):
        self.top: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.top is None:
            self.top = (value, {})
            return
        at, children = self.top
        while distance := bit_distance(value, at):
            if distance not in children:
                children[distance] = (value, {})
                return
            at, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All values of the tree at most `radius` bits from `value`."""
        found, todo = [], [self.top] if self.top else []
        while todo:
            at, children = todo.pop()
            distance = bit_distance(value, at)
            if distance <= radius:
                found.append(at)
            todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles (ASCII letters in lower case); 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1 :])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fingerprint: long) for each document, whatever its text."""

    def compute(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints at most `radius` bits apart.

    Fingerprints are cut into twice `radius` blocks. Of two that are linked, at least `radius` blocks are
    equal, so there is a shard for each choice of that many blocks. With a radius of 3 a shard's
    fingerprints agree in about 32 bits, which keeps shards small in large corpora.
    A shard with more than `slice_rows` fingerprints is cut into slices, and every pair of slices
    is searched by a task of its own, so no link is lost.
    """
    blocks = max(1, 2 * radius)
    edge = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edge[k + 1]) - (1 << edge[k]) for k in chosen) for chosen in combinations(range(blocks), max(1, radius))]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    shards = F.array(*[F.struct(F.lit(k).cast("long").alias("band"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")).alias("bits")) for k, mask in enumerate(masks)])
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.explode(shards).alias("s")).select("s.band", "s.bits", "fingerprint")
    sizes = rows.groupBy("band", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    slices = F.ceil(F.col("n") / slice_rows)
    rows = (rows.join(sizes, ["band", "bits"])
            .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), slices))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
            .select("band", "bits", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "fingerprint", "slice"))
    group = ["band", "bits", "low", "high"]

    def search(batches):
        forest = Forest()
        for _, _, low, high, values, part in key_groups(batches, len(group)):
            values, tree = values.tolist(), BKTree()
            if low[0] != high[0]:
                for value, own in zip(values, part):
                    if own == low[0]:
                        tree.add(value)
            for value, own in zip(values, part):
                if own == high[0]:
                    for found in tree.within(value, radius):
                        forest.link(value, found)
                    if low[0] == high[0]:
                        tree.add(value)
        yield forest.edges()

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(search, "src long, dst long")


def fingerprint_components(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each distinct fingerprint with its component and the smallest doc_id of its rows, as least_id."""
    classes = connected_components(linked_fingerprints(prints, radius))
    return (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
                  .join(classes, F.col("fingerprint") == F.col("node"), "left")
                  .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document with its fingerprint and its group: doc_id, fingerprint, component_id.

    The group is the smallest doc_id reachable over links of at most `radius` bits. Texts without
    words share the fingerprint 0. Repeated rows are returned as often as they occur; a group that
    has only null ids gets a null component_id.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    least = fingerprint_components(prints, radius)
    groups = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = checkpointed(least.join(groups, "component").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    A null doc_id counts as the largest. Rows with the same doc_id are told apart by a hash of
    doc_id and text, so unrelated texts that share an id, or have none, each stay.
    """
    key = F.xxhash64("doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), key.alias("key"))
    prints = checkpointed(fingerprints(docs.select(row.alias("doc_id"), "text"), shingle_words))
    first = fingerprint_components(prints, radius).groupBy("component").agg(F.min("least_id").alias("row"))
    keep = first.select(F.col("row.key").alias(name := fresh_name(docs, "row_key")))
    return docs.withColumn(name, key).join(keep, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables).select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
