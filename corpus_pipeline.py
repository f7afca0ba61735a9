"""Prepare the documents of a corpus for training a language model.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of the documents table; the last one returns packed
pieces. Between stages the documents are written as Parquet to the shared folder
of the cluster, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genomeframe.llm import decontaminate, near_duplicates, packing, quality, repeats
from genomeframe.llm.tables import ROW, by_row, read, told_apart, without
from genomeframe.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = told_apart(docs)
    scores = quality.score_quality(docs, read(spark, sf_dir, "labels"), key=ROW)
    return without(docs, scores.where("predicted = 0"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document or place has already."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = told_apart(docs)
    return without(docs, decontaminate.find_leaks(by_row(docs), read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``<sf_dir>/documents.parquet``."""
    docs = read(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
