"""Small helpers on DataFrames that the operators of this package share."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from newsbeat.session import checkpoint_root


def fresh_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `docs` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(schema: StructType, fields: dict[str, str]) -> StructType:
    """`schema` followed by new fields, given as name and type."""
    return StructType([*schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in fields.items())])


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a (narrow) table once and keep it in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that several jobs read, on storage that all executors share."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder's path or address, and the path in it."""
    scheme, colon, path = uri.partition(":")
    return FileSystem.from_uri(f"file://{path}" if colon and scheme == "file" and not path.startswith("//") else uri)


def key_groups(batches, n_keys: int = 1):
    """Consecutive rows with equal values in the first `n_keys` columns, as lists of numpy arrays.

    For use in mapInArrow over partitions sorted by those columns, which must be integers without
    nulls. A group may span batches; only one group is held at a time.
    """
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        new = np.zeros(batch.num_rows, bool)
        for k in columns[:n_keys]:
            new[1:] |= k[1:] != k[:-1]
        new[0] = not held or any(c[0] != h[-1] for c, h in zip(columns[:n_keys], held[-1]))
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and a < batch.num_rows and new[a]:
                yield [np.concatenate(x) for x in zip(*held)] if len(held) > 1 else held[0]
                held = []
            if b > a:
                held.append([c[a:b] for c in columns])
    if held:
        yield [np.concatenate(x) for x in zip(*held)] if len(held) > 1 else held[0]
