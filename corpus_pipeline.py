"""Prepare a training corpus from the documents table, stage by stage.

Toxic documents go, then lines that many documents share, then all but one of each group of near
duplicates; the rest is mixed to the sources' target weights and packed into training sequences.
Each stage is written as Parquet to the shared checkpoint folder and read again by the next, so a
lost executor costs a stage's tasks, not the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.llm import line_dedup, mixing, packing, simhash, toxicity
from newsbeat.llm.tables import shared_folder
from newsbeat.llm.words import read_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels table, doesn't reject."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, *model)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return line_dedup.drop_frequent_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_frequent_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`; returns what the last one makes."""
    docs, folder = read_documents(spark, sf_dir), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
