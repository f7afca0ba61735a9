"""Ready-made jobs over a folder that holds ``<table>.parquet`` for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genomeframe.llm import (class_model, decontaminate, license_scan, main_text, near_duplicates,
                             packing, quality, repeats, sharding, top_k, url_filter)
from genomeframe.llm.tables import read


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read(spark, folder, "pages"), url_filter.labelled_urls(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read(spark, folder, "embeddings")
    return top_k.search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the passages that stand elsewhere too."""
    return repeats.repeat_digest(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_leaks(read(spark, folder, "documents"),
                                    read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word shingles in common."""
    return near_duplicates.find_groups(read(spark, folder, "documents"), n=3, percent=90)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; every fifth is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return class_model.score_texts(read(spark, folder, "documents"), held_out)
