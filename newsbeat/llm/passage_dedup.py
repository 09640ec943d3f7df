"""Remove passages of many words that occur more than once in a corpus.

Documents are dealt into blocks of bounded size. Each block sketches its word windows into
count-min cells; merged over all blocks, a cell's count is never below the count of any window in
it. Only windows whose every cell counts two or more are then grouped exactly, so few windows are
shuffled and no repeated one is lost. The sketch is sharded by cell and each block gets back only
its own repeated cells: nothing that grows with the corpus is broadcast. The documents are shuffled
once; all three passes over them read the same exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import fresh_name, with_fields
from newsbeat.llm.words import chunks, find_words, mix, read_documents

WINDOW_WORDS = 35
BLOCK_BYTES = 1 << 24
DEPTH = 2
SHARD_BITS = 25


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each window in one row of a sketch with 2**bits cells a row."""
    return mix(windows + np.uint64(row + 1)) >> np.uint64(64 - bits)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers below 2**32 as byte planes of their differences, which compress well."""
    steps = np.diff(values.astype("<u4"), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _windows(table: pa.Table, size: int) -> list[tuple]:
    """For each chunk of a table: its words, and the first word and the hash of each window."""
    found = []
    for part in chunks(table):
        words = find_words(part.column("text"))
        found.append((words, *words.windows(words.hashes(), size)))
    return found


def _hashes(table: pa.Table, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(w for _, _, w in _windows(table, size))])


def _sketch_rows(rows: list[tuple]) -> pa.Table:
    kinds = (("block", pa.int64()), ("row", pa.int32()), ("shard", pa.int64()), ("cells", pa.binary()))
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds)})


_SKETCH = "block long, row int, shard long, cells binary"


def repeated_windows(dealt: DataFrame, key: str, size: int, bits: int) -> DataFrame:
    """The hashes of the repeated windows of each block: block, window. `key` names the block column."""
    shard_bits = min(bits, SHARD_BITS)

    def sketch(table: pa.Table) -> pa.Table:
        block, windows, rows = table.column(key)[0].as_py(), _hashes(table, size), []
        for row in range(DEPTH):
            cells = np.sort(_cells(windows, row, bits))
            keep = np.ones(len(cells), bool)
            keep[2:] = cells[2:] != cells[:-2]  # a count of two says enough
            cells = cells[keep]
            shards = cells >> np.uint64(shard_bits)
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(cells)]
            inside = cells & np.uint64((1 << shard_bits) - 1)
            rows += [(block, row, int(shards[a]), pack_sorted(inside[a:b])) for a, b in zip(cuts, cuts[1:]) if b > a]
        return _sketch_rows(rows)

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack_sorted(x.as_py()) for x in table.column("cells")]
        cells = np.sort(np.concatenate(parts))
        repeated = np.zeros(1 << shard_bits, bool)
        repeated[cells[1:][cells[1:] == cells[:-1]]] = True
        blocks, row, shard = table.column("block").to_pylist(), table.column("row")[0].as_py(), table.column("shard")[0].as_py()
        own = [(block, np.unique(part[repeated[part]])) for block, part in zip(blocks, parts)]
        return _sketch_rows([(block, row, shard, pack_sorted(x)) for block, x in own if len(x)])

    def candidates(table: pa.Table, cells: pa.Table) -> pa.Table:
        windows, block = _hashes(table, size), table.column(key)[0].as_py() if table.num_rows else 0
        for row in range(DEPTH):
            own = [(s, unpack_sorted(c)) for r, s, c in zip(*(cells.column(x).to_pylist() for x in ("row", "shard", "cells"))) if r == row]
            there = np.sort(np.concatenate([np.zeros(0, np.uint64), *((np.uint64(s) << np.uint64(shard_bits)) + c.astype(np.uint64) for s, c in own)]))
            windows = windows[_among(_cells(windows, row, bits), there)]
        windows, n = np.unique(windows, return_counts=True)
        return pa.table({"block": np.full(len(windows), block), "window": windows.view(np.int64), "n": n})

    cells = dealt.groupBy(key).applyInArrow(sketch, _SKETCH).groupBy("row", "shard").applyInArrow(merge, _SKETCH)
    counted = dealt.groupBy(key).cogroup(cells.groupBy("block")).applyInArrow(candidates, "block long, window long, n long")
    exact = counted.groupBy("window").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")).filter("n > 1")
    return exact.select(F.explode("blocks").alias("block"), "window")


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every word that lies in a window of `window_words` words found anywhere else too.

    All places of a repeated passage go, the first included; repeated rows thus lose all windows.
    Returns the columns of `docs`, then n_words (before) and n_removed, which get other names if
    `docs` has them. A text that loses words becomes its other words joined by spaces; others stay
    as they are. Texts that are null or shorter than a window lose nothing. Windows are compared
    by 64-bit hashes.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    block, n_words, n_removed = (fresh_name(docs, c) for c in ("block", "n_words", "n_removed"))
    blocks = -(-total // block_bytes)
    dealt = docs.withColumn(block, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    repeated = repeated_windows(dealt, block, window_words, max(16, total.bit_length()))

    def remove(table: pa.Table, windows: pa.Table) -> pa.Table:
        gone = np.sort(windows.column("window").to_numpy())
        parts = []
        for part, (words, at, found) in zip(chunks(table), _windows(table, window_words)):
            hit = at[_among(found.view(np.int64), gone)]
            depth = np.zeros(len(words.starts) + 1, np.int64)
            depth[hit] += 1
            np.subtract.at(depth, hit + window_words, 1)
            covered = np.cumsum(depth[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(covered)])
            removed = total[words.first[1:]] - total[words.first[:-1]]
            i = part.schema.get_field_index("text")
            kind, texts = part.schema.field(i).type, part.column(i).to_pylist()
            data = words.data.tobytes()
            for k in np.flatnonzero(removed):
                a, b = words.first[k], words.first[k + 1]
                keep = np.flatnonzero(~covered[a:b]) + a
                texts[k] = b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist())]).decode()
            part = part.set_column(i, part.schema.field(i), pa.array(texts, kind)).drop_columns([block])
            parts.append(part.append_column(n_words, pa.array(words.counts)).append_column(n_removed, pa.array(removed)))
        return pa.concat_tables(parts) if parts else table.slice(0, 0).drop_columns([block]).append_column(n_words, pa.array([], pa.int64())).append_column(n_removed, pa.array([], pa.int64()))

    return dealt.groupBy(block).cogroup(repeated.groupBy("block")).applyInArrow(remove, with_fields(docs.schema, {n_words: "long", n_removed: "long"}))


def passage_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, its words, those removed, and the SHA-256 of the rest joined by spaces."""
    docs = drop_repeated_passages(read_documents(spark, tables).select("doc_id", "text"))
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
