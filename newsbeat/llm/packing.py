"""Pack tokenised documents into training sequences of a fixed length, with little left empty.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its smallest
piece is replaced by the two waiting pieces that fill the widened gap best, if they fill it better.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed, with_fields
from newsbeat.llm.words import chunks, read_documents

CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 200_000

# The split pattern and the special token of the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


# The split pattern looks ahead after white space, for which the library can't search very long runs.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a token in base64 and its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)


class TextEncoder:
    """Token ids of any text. Very long white space is split off first and encoded by itself."""

    def __init__(self, ranks: bytes):
        self.ranks, self.encoding = ranks, load_encoding(ranks)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        return load_encoding(self.ranks, r"\s+")

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The last character of white space goes with the word after it.
            alone = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            stop = run.end() if alone else run.end() - 1
            parts += [self._encode(text[at : run.start()]), self.spaces.encode_to_numpy(text[run.start() : stop])]
            at = stop
        rest = self._encode(text[at:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, end it with `end_id`, and cut it into pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for, ids. All pieces of
    a long document are full but the first. A null text counts as empty. The driver reads the
    vocabulary file (a few MB) and sends it along.
    """
    with open(ranks_file or default_ranks(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encoder = TextEncoder(ranks.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in (part for whole in batches for part in chunks(whole)):
            rows = []
            for doc, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(text or "").astype("<u4").tobytes() + end
                size = len(ids) // 4
                stops = range((size - 1) % capacity + 1, size + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part if with_ids else None))
                    start = stop
            doc, piece, start, length, crc, parts = zip(*rows) if rows else [()] * 6
            columns = {"doc_id": batch.column(0).take(pa.array(doc, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into `lengths` (1 to `capacity` each), every index once."""
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    there = sum(1 << n for n in waiting)  # bit n is set while a piece of length n waits

    def longest(most: int) -> int:
        return (there & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else -1

    def take(n: int) -> int:
        nonlocal there
        i = waiting[n].pop()
        if not waiting[n]:
            there &= ~(1 << n)
        return i

    bins = []
    while there:
        own, gap = [], capacity
        while (n := longest(gap)) > 0:
            own.append(take(n))
            gap -= n
        if gap and there:
            smallest = lengths[own[-1]]
            room, best, pair = gap + smallest, smallest, None
            a = longest(room - 1)
            while a > 0 and 2 * a > best and best < room:
                b = longest(min(a, room - a))
                if b == a and len(waiting[a]) < 2:
                    b = longest(a - 1)
                if b > 0 and a + b > best:
                    best, pair = a + b, (a, b)
                a = longest(a - 1)
            if pair:
                back = own.pop()
                own += [take(n) for n in pair]
                waiting[smallest].append(back)
                there |= 1 << smallest
        bins.append(own)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of 1 to `capacity` tokens.

    Pieces are dealt at random, by their values, into groups of about `group_pieces`, each packed
    by one task: only the last few sequences of a group stay part empty.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(7)), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = table.column("pack_group")[0].as_py() << 32
        for k, own in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for i in own:
                sequence[i], offset[i] = first + k, at
                at += lengths[i]
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("pack_group").applyInArrow(pack, with_fields(pieces.schema, {"sequence_id": "long", "offset": "long"}))


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: the columns of `token_pieces`, sequence_id, offset.

    Repeated rows are packed as often as they occur.
    """
    return pack_pieces(checkpointed(token_pieces(docs, ranks_file, capacity, end_id)), capacity)


def training_sequences(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (at most `capacity` token ids)."""
    key = ["doc_id", "piece", "ids_crc32"]
    plan = pack_documents(docs, ranks_file, capacity, end_id)
    ids = token_pieces(docs, ranks_file, capacity, end_id, with_ids=True).dropDuplicates(key)
    same = [plan[c].eqNullSafe(ids[c]) for c in key]
    parts = plan.join(ids, same).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the whole documents table; one row for each piece."""
    return pack_documents(read_documents(spark, tables).select("doc_id", "text"))


