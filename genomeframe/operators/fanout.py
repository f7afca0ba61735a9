"""Counts over the wide table computed without building it.

The wide table repeats every assembly row once per combination of its key's
rows in the four right-hand tables, so its size is a product per key. A count
of wide rows per value of some columns only needs, per key, the number of rows
of each table and the number of rows per value of the tables that hold those
columns. For a key ``k`` with ``a`` assembly rows and ``s``, ``c``, ``r``, ``y``
matching rows elsewhere, the wide rows carrying sylph value ``v`` number
``a * max(1, s) * max(1, c) * max(1, r) * y_v`` (and, when ``y`` is 0, all
``a * max(1, s) * max(1, c) * max(1, r)`` rows carry NULL).

Each table is therefore aggregated by key (and value) first: counts combine
map-side, every shuffle moves at most one row per key and value, and a key
holding a third of all rows costs one row. The product is never emitted; only
the distinct values per key are paired. Keys are grouped on
``(coalesce(key, ''), key IS NULL)``, the pair of the null-safe join, so the
joins of the per-key aggregates reuse their partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.columns import col, require_column
from genomeframe.operators.joins import WIDE_RIGHT_TABLES, wide_column_origins
from genomeframe.sources.schemas import KEY

KEY_VALUE = "__key_value"
KEY_IS_NULL = "__key_is_null"
KEY_COLUMNS = [KEY_VALUE, KEY_IS_NULL]
WEIGHT = "__weight"
_FACTOR = "__factor"


def key_columns(df: DataFrame, key: str = KEY) -> list[Column]:
    k = col(require_column(df, key))
    return [F.coalesce(k, F.lit("")).alias(KEY_VALUE), k.isNull().alias(KEY_IS_NULL)]


def original_key(alias: str = KEY) -> Column:
    """The key value back from its grouping pair (NULL when it was NULL)."""
    return F.when(F.col(KEY_IS_NULL), F.lit(None).cast("string")) \
        .otherwise(F.col(KEY_VALUE)).alias(alias)


def rows_per_key(df: DataFrame, name: str, key: str = KEY) -> DataFrame:
    """``(key pair, name)``: the number of rows of ``df`` per key."""
    return df.groupBy(*key_columns(df, key)).agg(F.count(F.lit(1)).alias(name))


def _at_least_one(name: str) -> Column:
    return F.greatest(F.lit(1).cast("bigint"), F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def key_factors(sources: Mapping[str, DataFrame], exclude: set[str], key: str = KEY) -> DataFrame:
    """Per assembly key, the wide-row multiplier of the tables not in ``exclude``:
    the assembly row count (unless excluded) times ``max(1, rows)`` of each right
    table."""
    result = rows_per_key(sources["assembly"], "__rows_assembly", key)
    factor = F.lit(1).cast("bigint") if "assembly" in exclude else F.col("__rows_assembly")
    for name in WIDE_RIGHT_TABLES:
        if name in exclude:
            continue
        result = result.join(rows_per_key(sources[name], f"__rows_{name}", key), KEY_COLUMNS, "left")
        factor = factor * _at_least_one(f"__rows_{name}")
    return result.select(*KEY_COLUMNS, factor.alias(_FACTOR))


def wide_value_weights(sources: Mapping[str, DataFrame], columns: Mapping[str, str],
                       key: str = KEY) -> DataFrame:
    """Distinct combinations of wide-table values per key, with their row counts.

    ``columns`` maps output names to wide-table column names. The result has
    the key pair, one column per output name and ``__weight``: the number of
    wide rows of that key carrying those values. Summing ``__weight`` over any
    grouping gives the same counts as grouping the wide table itself.
    """
    origins = wide_column_origins(sources, key)
    wanted: dict[str, dict[str, str]] = {}
    key_aliases = []
    for alias, wide_name in columns.items():
        if wide_name not in origins:
            raise ValueError(f"the wide table has no column {wide_name!r}")
        table, source = origins[wide_name]
        if table == "assembly" and source == require_column(sources["assembly"], key):
            key_aliases.append(alias)
        else:
            wanted.setdefault(table, {})[alias] = source

    result = key_factors(sources, set(wanted), key)
    weight = F.col(_FACTOR)
    for table, aliases in wanted.items():
        df = sources[table]
        per_value = (df.groupBy(*key_columns(df, key), *[col(s).alias(a) for a, s in aliases.items()])
                     .agg(F.count(F.lit(1)).alias(f"__rows_{table}")))
        result = result.join(per_value, KEY_COLUMNS, "inner" if table == "assembly" else "left")
        weight = weight * F.coalesce(F.col(f"__rows_{table}"), F.lit(1).cast("bigint"))
    outputs = [original_key(a) if a in key_aliases else F.col(a) for a in columns]
    return result.select(*KEY_COLUMNS, *outputs, weight.alias(WEIGHT))


def wide_counts(sources: Mapping[str, DataFrame], column: str, name: str | None = None,
                min_count: int = 1, key: str = KEY) -> DataFrame:
    """Wide-table rows per value of ``column`` as ``(name, count)``."""
    name = name or column
    counts = wide_value_weights(sources, {name: column}, key).groupBy(name) \
        .agg(F.sum(WEIGHT).alias("count"))
    if min_count > 1:
        counts = counts.where(F.col("count") >= min_count)
    return counts


def wide_row_count(sources: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """One row: the number of rows the wide table has."""
    return key_factors(sources, set(), key).agg(
        F.coalesce(F.sum(_FACTOR), F.lit(0).cast("bigint")).alias("rows"))


def right_key_factors(sources: Mapping[str, DataFrame], value_table: str, value_column: str,
                      alias: str, key: str = KEY) -> DataFrame:
    """For every key found in a right table: per value of ``value_column`` of
    ``value_table``, the number of wide rows one assembly row with that key
    yields. An assembly row whose key is absent yields one row with NULL.

    Used to count wide rows of assembly rows that arrive later (a stream).
    """
    counts = {name: rows_per_key(sources[name], f"__rows_{name}", key) for name in WIDE_RIGHT_TABLES}
    keys = None
    for frame in counts.values():
        part = frame.select(*KEY_COLUMNS)
        keys = part if keys is None else keys.unionByName(part)
    result = keys.distinct()
    factor = F.lit(1).cast("bigint")
    for name in WIDE_RIGHT_TABLES:
        if name == value_table:
            continue
        result = result.join(counts[name], KEY_COLUMNS, "left")
        factor = factor * _at_least_one(f"__rows_{name}")
    df = sources[value_table]
    per_value = (df.groupBy(*key_columns(df, key), col(value_column).alias(alias))
                 .agg(F.count(F.lit(1)).alias("__rows_value")))
    result = result.join(per_value, KEY_COLUMNS, "left")
    weight = factor * F.coalesce(F.col("__rows_value"), F.lit(1).cast("bigint"))
    return result.select(*KEY_COLUMNS, alias, weight.alias(WEIGHT))


# Equivalent SQL for :func:`wide_row_count` over views of the five source tables.
WIDE_ROW_COUNT_SQL = """
WITH a AS (SELECT sample_accession k, COUNT(*) n FROM assembly GROUP BY 1),
s AS (SELECT sample_accession k, COUNT(*) n FROM assembly_stats GROUP BY 1),
c AS (SELECT sample_accession k, COUNT(*) n FROM checkm2 GROUP BY 1),
r AS (SELECT sample_accession k, COUNT(*) n FROM run GROUP BY 1),
y AS (SELECT sample_accession k, COUNT(*) n FROM sylph GROUP BY 1)
SELECT COALESCE(SUM(a.n * GREATEST(1, COALESCE(s.n, 0)) * GREATEST(1, COALESCE(c.n, 0))
                    * GREATEST(1, COALESCE(r.n, 0)) * GREATEST(1, COALESCE(y.n, 0))), 0) AS rows
FROM a
LEFT JOIN s ON a.k IS NOT DISTINCT FROM s.k
LEFT JOIN c ON a.k IS NOT DISTINCT FROM c.k
LEFT JOIN r ON a.k IS NOT DISTINCT FROM r.k
LEFT JOIN y ON a.k IS NOT DISTINCT FROM y.k
"""
