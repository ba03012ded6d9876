"""The corpus pipeline: from raw documents to encoded training rows.

Each stage takes the documents that the one before it kept.  ``run`` stores what
a stage returns, so a lost executor never costs more than the current stage.
Empty tables pass through; every stage states in its module how it treats nulls
and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctwarden.llm.common import read, stored
from acctwarden.llm.mixing import mixed_documents
from acctwarden.llm.near_duplicates import without_near_duplicates
from acctwarden.llm.pieces import default_model, encoded
from acctwarden.llm.repeated_passages import without_repeated_passages
from acctwarden.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels beside the documents."""
    return without_toxic(docs, read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their piece ids and whether these decode to the text."""
    return encoded(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
