"""Small helpers on the tables that the text operators read and write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genomeframe.session import kept

# Tells apart the rows of a documents table, whatever their ids and texts.
ROW = "__document"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def told_apart(documents: DataFrame) -> DataFrame:
    """The documents with a number of its own for each row in the column ``ROW``.

    They are stored with it, so a row has the same number in every later reading.
    """
    return kept(documents.withColumn(ROW, F.monotonically_increasing_id()), "zstd")


def by_row(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` of documents told apart, with the row's number as the id."""
    return documents.select(F.col(ROW).alias("doc_id"), "text")


# Bits of the filter that tells which rows a list may hold: 8 MB at any size.
FILTER_BITS = 1 << 26


def perhaps_listed(df: DataFrame, listed: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: false only where ``listed`` surely lacks the row's ``key``.

    Hashes of all listed keys set bits of a filter of fixed size, which is broadcast. So
    rows that a join would drop needn't be shuffled for it. A list of many more rows than
    the filter has bits makes all flags true. NULL counts as a key.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = listed.groupBy(F.bitmap_bucket_number(place).alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))
    byte = F.conv(F.hex(F.expr("substring(__bits, CAST(__bit DIV 8 AS int) + 1, 1)")), 16, 10)
    return (df.withColumn("__part", F.bitmap_bucket_number(place))
            .withColumn("__bit", F.bitmap_bit_position(place))
            .join(F.broadcast(bits), "__part", "left")
            .withColumn(flag, F.coalesce(F.getbit(byte.cast("int"), (F.col("__bit") % 8).cast("int")) == 1,
                                         F.lit(False)))
            .drop("__part", "__bit", "__bits"))


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents told apart, without the rows whose numbers are in the column
    ``doc_id`` of ``dropped`` and without the numbers themselves.

    Only rows that may be dropped are shuffled to find out.
    """
    rows = kept(dropped.select(F.col("doc_id").alias(ROW)).distinct())
    flagged = perhaps_listed(documents, rows, ROW, "__dropped")
    stay = flagged.where("NOT __dropped").select(documents.columns)
    asked = flagged.where("__dropped").select(documents.columns)
    return stay.unionAll(asked.join(rows, ROW, "left_anti").select(documents.columns)).drop(ROW)


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
             rows_per_task: int = 200_000) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each group.

    A group of any size is numbered in many tasks: its rows are dealt into
    buckets by a hash of ``order``, each bucket is numbered by itself, and the
    bucket's start is the number of rows in the buckets before it. Rows that are
    equal in ``order`` get their numbers in any order.
    """
    buckets = max(1, -(-df.count() // rows_per_task))
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__rows"))
              .select(*groups, "__bucket",
                      F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    own = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    return (dealt.withColumn("__row", F.row_number().over(own))
            .join(starts, [*groups, "__bucket"])
            .withColumn(name, F.col("__start") + F.col("__row") - 1)
            .drop("__bucket", "__start", "__row"))
