"""Turns raw documents into packed training sequences, one stage after another.

Each stage reads what the one before it kept, as Parquet. The first four return
documents with all their columns; the last returns the place of every piece of
text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.decontaminate import find_contamination
from lendflow.llm.near_duplicates import keep_one_per_group
from lendflow.llm.packing import pack_documents
from lendflow.llm.perplexity import judge_quality
from lendflow.llm.selection import drop_documents
from lendflow.llm.toxicity import drop_toxic, train_toxicity
from lendflow.sources.parquet import new_workspace, read_raw


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and lie in their language's perplexity band."""
    return drop_documents(docs, judge_quality(docs).filter(~F.col("kept")))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones among them, lets pass."""
    return drop_toxic(docs, train_toxicity(docs, read_raw(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_documents(docs, find_contamination(docs, read_raw(spark, sf_dir, "benchmark")).filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared workspace and read again."""
    place, docs = new_workspace(spark, "corpus"), read_raw(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
