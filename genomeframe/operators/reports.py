"""Counts of wide-table rows per taxon: the species report and its relatives.

All counts are rows, not samples: the wide table repeats a sample once per
combination of its runs and species hits. NULL is a group of its own and
values group exactly (case, spaces and U+00A0 make different groups).

Every report is one hash aggregate. Spark combines counts map-side before the
shuffle, so a species holding a large share of all rows costs no more than a
rare one; only one row per group and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.columns import col, find_column, require_column
from genomeframe.operators.fanout import (KEY_COLUMNS, KEY_IS_NULL, KEY_VALUE, WEIGHT, key_columns,
                                          wide_counts, wide_value_weights)
from genomeframe.operators.joins import wide_column_origins
from genomeframe.operators.middles import middle_values
from genomeframe.session import kept
from genomeframe.sources.schemas import KEY

SPECIES_COLUMN = "Species"


def count_by(df: DataFrame, column: str, name: str | None = None,
             min_count: int = 1) -> DataFrame:
    """Rows of ``df`` per value of ``column`` as ``(name, count)``, keeping
    groups with ``count >= min_count``."""
    name = name or column
    counts = df.groupBy(col(column).alias(name)).agg(F.count(F.lit(1)).alias("count"))
    if min_count > 1:
        counts = counts.where(F.col("count") >= min_count)
    return counts


def ordered_by_count(counts: DataFrame, label: str) -> DataFrame:
    """Largest groups first; ties broken by label so the order is repeatable."""
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(label))


def species_counts(wide: DataFrame) -> DataFrame:
    """Rows per exact ``Species`` value as ``(species, count)``."""
    return count_by(wide, require_column(wide, SPECIES_COLUMN), "species")


def taxon_counts(wide: DataFrame, taxon_level: str = "species", min_count: int = 1) -> DataFrame:
    """Rows per value of the column named ``taxon_level`` (ignoring case),
    keeping groups with at least ``min_count`` rows.

    The output column is named ``taxon_level``. When no column matches the
    result is empty.
    """
    found = find_column(wide, taxon_level)
    if found is None:
        spark = wide.sparkSession
        return spark.createDataFrame([], f"{_ddl_name(taxon_level)} string, count bigint")
    return count_by(wide, found, taxon_level, min_count)


def _ddl_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def genus_counts(wide: DataFrame, min_count: int = 1) -> DataFrame:
    """Rows per genus, the part of ``Species`` before its first U+0020 space.

    No trimming or case folding; a value without a space is its own genus and
    NULL stays NULL.
    """
    species = col(require_column(wide, SPECIES_COLUMN))
    genus = F.substring_index(species, " ", 1)
    return count_by(wide.select(genus.alias("genus")), "genus", "genus", min_count)


def sample_counts_per_species(wide: DataFrame) -> DataFrame:
    """Per species, distinct non-NULL samples and rows ``(species, samples, rows)``.

    The distinct count is planned as two aggregates (by species and sample,
    then by species), both combined map-side.
    """
    species = col(require_column(wide, SPECIES_COLUMN))
    return (wide.groupBy(species.alias("species"))
            .agg(F.count_distinct(col(require_column(wide, KEY))).alias("samples"),
                 F.count(F.lit(1)).alias("rows")))


def approx_samples_per_species(wide: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per species, a HyperLogLog++ estimate of distinct non-NULL samples.

    Each task keeps one fixed-size sketch per species, so the cost does not grow
    with the number of samples. ``relative_sd`` 0.02 keeps the estimate well
    within 10% of the exact count.
    """
    species = col(require_column(wide, SPECIES_COLUMN))
    return (wide.groupBy(species.alias("species"))
            .agg(F.approx_count_distinct(col(require_column(wide, KEY)), relative_sd)
                 .alias("samples")))


def approx_genome_length_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per species, the number of known genome lengths and their approximate median.

    ``percentile_approx`` merges fixed-size quantile summaries; its rank error is
    at most ``n / accuracy``.
    """
    species = col(require_column(wide, SPECIES_COLUMN))
    length = col(require_column(wide, "total_length"))
    return (wide.groupBy(species.alias("species"))
            .agg(F.count(length).alias("n_lengths"),
                 F.percentile_approx(length, 0.5, accuracy).cast("bigint").alias("median_length")))


def taxon_counts_all_tables(tables: Mapping[str, DataFrame], taxon_level: str = "species",
                            min_count: int = 1,
                            precounted: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rows per taxon value in every table that has the taxon column.

    A table qualifies when one of its columns equals ``taxon_level`` ignoring
    case. The result is ``(table_name, taxon, count)`` with the value cast to
    string; groups below ``min_count`` are dropped, so a table with no
    qualifying group contributes nothing. All tables are counted in one
    aggregate over the union of their single taxon column. ``precounted``
    adds tables given as ``(taxon, count)`` frames.
    """
    parts = []
    for name, df in tables.items():
        found = find_column(df, taxon_level)
        if found is not None:
            parts.append(df.select(F.lit(name).alias("table_name"),
                                   col(found).cast("string").alias("taxon"),
                                   F.lit(1).cast("bigint").alias("rows")))
    for name, counts in (precounted or {}).items():
        parts.append(counts.select(F.lit(name).alias("table_name"),
                                   F.col(counts.columns[0]).cast("string").alias("taxon"),
                                   F.col("count").alias("rows")))
    if not parts:
        spark = next(iter(tables.values())).sparkSession if tables else None
        if spark is None:
            raise ValueError("no tables given")
        return spark.createDataFrame([], "table_name string, taxon string, count bigint")
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("table_name", "taxon").agg(F.sum("rows").alias("count"))
    if min_count > 1:
        counts = counts.where(F.col("count") >= min_count)
    return counts


# Reports straight from the five source tables. These give the same results as
# the functions above applied to the wide table, but never build it: each table
# is counted per key first and the per-key counts are multiplied.

def find_wide_column(sources: Mapping[str, DataFrame], name: str) -> str | None:
    """The wide-table column equal to ``name`` ignoring case, if any."""
    wanted = name.lower()
    for column in wide_column_origins(sources):
        if column.lower() == wanted:
            return column
    return None


def _species_column(sources: Mapping[str, DataFrame]) -> str:
    found = find_wide_column(sources, SPECIES_COLUMN)
    if found is None:
        raise ValueError("the source tables have no species column")
    return found


def species_counts_from_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`species_counts` of the wide table of ``sources``."""
    return wide_counts(sources, _species_column(sources), "species")


def taxon_counts_from_sources(sources: Mapping[str, DataFrame], taxon_level: str = "species",
                              min_count: int = 1) -> DataFrame:
    """:func:`taxon_counts` of the wide table of ``sources``."""
    found = find_wide_column(sources, taxon_level)
    if found is None:
        spark = sources["assembly"].sparkSession
        return spark.createDataFrame([], f"{_ddl_name(taxon_level)} string, count bigint")
    return wide_counts(sources, found, taxon_level, min_count)


def genus_counts_from_sources(sources: Mapping[str, DataFrame], min_count: int = 1) -> DataFrame:
    """:func:`genus_counts` of the wide table of ``sources``."""
    weights = wide_value_weights(sources, {"species": _species_column(sources)})
    counts = (weights.groupBy(F.substring_index(F.col("species"), " ", 1).alias("genus"))
              .agg(F.sum(WEIGHT).alias("count")))
    return counts.where(F.col("count") >= min_count) if min_count > 1 else counts


def sample_counts_per_species_from_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`sample_counts_per_species` of the wide table of ``sources``.

    Each (key, species) pair appears once among the weights, so the distinct
    samples of a species are its pairs with a non-NULL key.
    """
    weights = wide_value_weights(sources, {"species": _species_column(sources)})
    return weights.groupBy("species").agg(
        F.count(F.when(~F.col(KEY_IS_NULL), True)).alias("samples"),
        F.sum(WEIGHT).alias("rows"))


def approx_samples_per_species_from_sources(sources: Mapping[str, DataFrame],
                                            relative_sd: float = 0.02) -> DataFrame:
    """:func:`approx_samples_per_species` of the wide table of ``sources``.

    Rows of the species' table go straight into one sketch per species and task; samples
    without such rows have no species. Only the keys are made distinct.
    """
    table, column = wide_column_origins(sources)[_species_column(sources)]
    keys = sources["assembly"].select(*key_columns(sources["assembly"])).distinct()
    hits = sources[table].select(*key_columns(sources[table]), col(column).alias("species"))
    found = hits.join(keys, KEY_COLUMNS, "left_semi").unionByName(
        keys.join(hits.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti")
        .withColumn("species", F.lit(None).cast("string")))
    sample = F.when(~F.col(KEY_IS_NULL), F.col(KEY_VALUE))
    return found.groupBy("species").agg(
        F.approx_count_distinct(sample, relative_sd).alias("samples"))


def genome_length_medians_from_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per species, known genome lengths counted over wide rows and their median.

    The distinct ``(species, length)`` pairs come with their numbers of wide rows, so
    fan-out counts without being built. Of an even number the lower middle length is
    taken. ``(species, n_lengths, median_length)``.
    """
    weights = wide_value_weights(sources, {"species": _species_column(sources),
                                           "length": require_column_wide(sources, "total_length")})
    pairs = kept(weights.groupBy("species", "length").agg(F.sum(WEIGHT).alias(WEIGHT)))
    middle = middle_values(pairs, "species", "length", F.col(WEIGHT))
    return _null_safe_left(pairs.select("species").distinct(), [middle]).select(
        "species", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_lengths"),
        F.col("low").alias("median_length"))


def require_column_wide(sources: Mapping[str, DataFrame], name: str) -> str:
    found = find_wide_column(sources, name)
    if found is None:
        raise ValueError(f"the wide table has no column {name!r}")
    return found


def _null_safe_left(left: DataFrame, rights: list[DataFrame], on: str = "species") -> DataFrame:
    """Left-join frames keyed by ``on`` where NULL matches NULL."""
    result = left
    for right in rights:
        renamed = right.withColumnRenamed(on, "__on")
        result = result.join(renamed, F.col(on).eqNullSafe(F.col("__on")), "left").drop("__on")
    return result


# Equivalent SQL for the reports, over a view ``atb_tables`` holding the wide table.
SPECIES_COUNTS_SQL = """
SELECT Species AS species, COUNT(*) AS count FROM atb_tables GROUP BY Species
"""

TAXON_COUNTS_SQL = """
SELECT Species AS species, COUNT(*) AS count FROM atb_tables GROUP BY Species HAVING COUNT(*) >= 10
"""

GENUS_COUNTS_SQL = """
SELECT CASE WHEN Species IS NULL THEN NULL
            WHEN strpos(Species, ' ') = 0 THEN Species
            ELSE substr(Species, 1, strpos(Species, ' ') - 1) END AS genus,
       COUNT(*) AS count
FROM atb_tables GROUP BY 1
"""

SAMPLE_COUNTS_PER_SPECIES_SQL = """
SELECT Species AS species, COUNT(DISTINCT sample_accession) AS samples, COUNT(*) AS rows
FROM atb_tables GROUP BY Species
"""

TAXON_COUNTS_ALL_TABLES_SQL = """
SELECT 'atb_tables' AS table_name, CAST(Species AS VARCHAR) AS taxon, COUNT(*) AS count
FROM atb_tables GROUP BY Species
UNION ALL
SELECT 'sylph' AS table_name, CAST(Species AS VARCHAR) AS taxon, COUNT(*) AS count
FROM sylph GROUP BY Species
"""

CURATED_SPECIES_COUNTS_SQL = """
SELECT Species AS species, COUNT(*) AS count FROM atb_tables
WHERE Species IS NULL OR Species NOT IN ('Salmonella diarizonae', 'Sarcina perfringens')
GROUP BY Species
"""
