"""Checks on the source tables before and around the wide join.

``source_key_profile`` summarises each table's key; ``orphan_source_rows``
finds rows the wide left join drops; ``sample_fan_out`` counts, per assembly
key, the matching rows of every table and the wide rows they produce, which
shows where the join will be skewed.

Every table is first aggregated by key, so each shuffle moves at most one row
per key and task however many rows a key holds. Keys are grouped on the pair
``(coalesce(key, ''), key IS NULL)``, the same pair Spark uses for a null-safe
equi-join; the joins of these aggregates then reuse that partitioning and do
not shuffle again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.columns import col, require_column
from genomeframe.sources.schemas import KEY, SOURCE_TABLES

_KEY_VALUE = "__key_value"
_KEY_IS_NULL = "__key_is_null"
_JOIN_KEYS = [_KEY_VALUE, _KEY_IS_NULL]


def rows_per_key(df: DataFrame, name: str, key: str = KEY) -> DataFrame:
    """Rows of ``df`` per key as ``(__key_value, __key_is_null, name)``."""
    k = col(require_column(df, key))
    return (df.groupBy(F.coalesce(k, F.lit("")).alias(_KEY_VALUE), k.isNull().alias(_KEY_IS_NULL))
            .agg(F.count(F.lit(1)).alias(name)))


def _original_key(key: str = KEY):
    return F.when(F.col(_KEY_IS_NULL), F.lit(None).cast("string")).otherwise(F.col(_KEY_VALUE)).alias(key)


def table_key_profile(df: DataFrame, table_name: str, key: str = KEY) -> DataFrame:
    """One row: rows, NULL keys, distinct and repeated keys, exact duplicate rows."""
    k = require_column(df, key)
    copies = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy(col(k).alias("key")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    zero = F.lit(0).cast("bigint")
    return per_key.agg(
        F.coalesce(F.sum("rows"), zero).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), zero).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("rows") > 1), 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("rows"), zero) - F.coalesce(F.sum("distinct_rows"), zero))
        .alias("duplicate_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "null_keys", "distinct_keys",
             "repeated_keys", "duplicate_rows")


def source_key_profile(sources: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """:func:`table_key_profile` of each source table, one row per table."""
    names = [n for n in SOURCE_TABLES if n in sources] + \
        [n for n in sources if n not in SOURCE_TABLES]
    profiles = [table_key_profile(sources[n], n, key) for n in names]
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.unionByName(profile)
    return result


def orphan_source_rows(sources: Mapping[str, DataFrame], key: str = KEY,
                       left: str = "assembly") -> DataFrame:
    """Rows of the right-hand tables whose key has no row in ``left``.

    Matching is the join's: exact, NULL equal to NULL. One row per table and
    orphaned key with the number of rows it holds.
    """
    names = [left, *[name for name in sources if name != left]]
    keys = reduce(DataFrame.unionAll, [
        sources[name].select(col(require_column(sources[name], key)).alias(key), F.lit(n).alias("table"))
        for n, name in enumerate(names)])
    # All tables are counted together: a task holds each key once, and nothing is joined.
    counts = keys.groupBy(key).agg(
        *[F.count_if(F.col("table") == n).alias(f"rows_{n}") for n in range(len(names))])
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"rows_{n}").alias("rows"))
                              for n, name in enumerate(names) if n]))
    return (counts.where("rows_0 = 0").select(key, rows).where("rows > 0")
            .select("table_name", key, "rows"))


# Count columns of the fan-out report, per table.
FAN_OUT_COLUMNS = {
    "assembly": "assembly_rows",
    "assembly_stats": "stats_rows",
    "checkm2": "checkm2_rows",
    "run": "run_rows",
    "sylph": "sylph_rows",
}


def sample_fan_out(sources: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per distinct assembly key: matching rows per table and the wide rows produced.

    ``wide_rows`` is ``assembly_rows`` times, for each other table,
    ``max(1, rows)``; summed over all keys it equals the wide table's rows.
    """
    result = rows_per_key(sources["assembly"], FAN_OUT_COLUMNS["assembly"], key)
    for name in ("assembly_stats", "checkm2", "run", "sylph"):
        counts = rows_per_key(sources[name], FAN_OUT_COLUMNS[name], key)
        result = result.join(counts, _JOIN_KEYS, "left")
    filled = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
              for c in FAN_OUT_COLUMNS.values()]
    result = result.select(_original_key(key), *filled)
    wide_rows = F.col("assembly_rows")
    for name in ("assembly_stats", "checkm2", "run", "sylph"):
        wide_rows = wide_rows * F.greatest(F.lit(1).cast("bigint"), F.col(FAN_OUT_COLUMNS[name]))
    return result.withColumn("wide_rows", wide_rows)


# Equivalent SQL over views of the five source tables.
SAMPLE_FAN_OUT_SQL = """
WITH a AS (SELECT sample_accession k, COUNT(*) n FROM assembly GROUP BY 1),
s AS (SELECT sample_accession k, COUNT(*) n FROM assembly_stats GROUP BY 1),
c AS (SELECT sample_accession k, COUNT(*) n FROM checkm2 GROUP BY 1),
r AS (SELECT sample_accession k, COUNT(*) n FROM run GROUP BY 1),
y AS (SELECT sample_accession k, COUNT(*) n FROM sylph GROUP BY 1)
SELECT a.k AS sample_accession, a.n AS assembly_rows, COALESCE(s.n, 0) AS stats_rows,
       COALESCE(c.n, 0) AS checkm2_rows, COALESCE(r.n, 0) AS run_rows,
       COALESCE(y.n, 0) AS sylph_rows,
       a.n * GREATEST(1, COALESCE(s.n, 0)) * GREATEST(1, COALESCE(c.n, 0))
           * GREATEST(1, COALESCE(r.n, 0)) * GREATEST(1, COALESCE(y.n, 0)) AS wide_rows
FROM a
LEFT JOIN s ON a.k IS NOT DISTINCT FROM s.k
LEFT JOIN c ON a.k IS NOT DISTINCT FROM c.k
LEFT JOIN r ON a.k IS NOT DISTINCT FROM r.k
LEFT JOIN y ON a.k IS NOT DISTINCT FROM y.k
"""

ORPHAN_SOURCE_ROWS_SQL = """
SELECT t.table_name, t.sample_accession, COUNT(*) AS rows
FROM (SELECT 'assembly_stats' AS table_name, sample_accession FROM assembly_stats
      UNION ALL SELECT 'checkm2', sample_accession FROM checkm2
      UNION ALL SELECT 'run', sample_accession FROM run
      UNION ALL SELECT 'sylph', sample_accession FROM sylph) t
WHERE NOT EXISTS (SELECT 1 FROM assembly a
                  WHERE a.sample_accession IS NOT DISTINCT FROM t.sample_accession)
GROUP BY t.table_name, t.sample_accession
"""

SOURCE_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(sample_accession) AS null_keys,
       COUNT(DISTINCT sample_accession) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT sample_accession FROM {name}
                              WHERE sample_accession IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows
FROM {name}"""
    for name in SOURCE_TABLES)


def hot_join_keys(sources: Mapping[str, DataFrame], top: int = 10, key: str = KEY) -> DataFrame:
    """Per source table, the ``top`` keys holding the most rows.

    ``(table_name, sample_accession, rows)``; ties are broken by key, NULL
    first. Each table is counted per key, then Spark keeps the ``top`` largest
    per task and merges those, so no task sees more than ``top`` rows per
    partition.
    """
    parts = []
    for name in [n for n in SOURCE_TABLES if n in sources]:
        counts = rows_per_key(sources[name], "rows", key)
        largest = counts.orderBy(F.desc("rows"), F.asc(_KEY_VALUE), F.desc(_KEY_IS_NULL)).limit(top)
        parts.append(largest.select(F.lit(name).alias("table_name"), _original_key(key), "rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


HOT_JOIN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT table_name, sample_accession, rows FROM (
    SELECT '{name}' AS table_name, sample_accession, COUNT(*) AS rows,
           ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, sample_accession ASC NULLS FIRST) AS rank
    FROM {name} GROUP BY sample_accession) WHERE rank <= 10"""
    for name in SOURCE_TABLES)
