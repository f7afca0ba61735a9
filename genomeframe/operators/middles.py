"""Exact medians of large groups.

Values are counted in ranges of 65,536 first and one by one only in the range that
holds the middle. The counts add up across tasks, and no task holds a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 16


def middle_values(values: DataFrame, group: str, value: str, weight: Column | None = None
                  ) -> DataFrame:
    """``group, n, low, high``: for every group the number of its values and the middle two.

    With an odd number both are the middle one, so ``(low + high) / 2`` is the median. The
    values are whole numbers and NULL ones don't count; ``weight`` tells how often a row's
    value stands there, once by default. A NULL group is a group.
    """
    weight = F.lit(1) if weight is None else weight
    rows = values.where(F.col(value).isNotNull()).select(
        group, F.col(value).cast("bigint").alias("value"), weight.cast("bigint").alias("weight"),
        F.shiftright(F.col(value).cast("bigint"), _RANGE_BITS).alias("range"))
    # Rows whose places, from ``before`` + 1 on, take in one of the two middle places.
    in_the_middle = ("before < n div 2 + 1 AND before + weight >= (n + 1) div 2")
    whole = Window.partitionBy(group)
    ranges = (rows.groupBy(group, "range").agg(F.sum("weight").alias("weight"))
              .withColumn("before", F.sum("weight").over(whole.orderBy("range")) - F.col("weight"))
              .withColumn("n", F.sum("weight").over(whole)).where(in_the_middle)
              .select(F.col(group).alias("__group"), F.col("range").alias("__range"),
                      F.col("before").alias("start"), "n"))
    inside = Window.partitionBy(group, "range").orderBy("value")
    return (rows.join(ranges, F.col(group).eqNullSafe(F.col("__group"))
                      & (F.col("range") == F.col("__range")))
            .groupBy(group, "range", "start", "n", "value").agg(F.sum("weight").alias("weight"))
            .withColumn("before", F.col("start") + F.sum("weight").over(inside) - F.col("weight"))
            .where(in_the_middle)
            .groupBy(group, "n").agg(F.min("value").alias("low"), F.max("value").alias("high")))
