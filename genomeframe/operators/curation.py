"""Curation of the warehouse: deleting unwanted species and the per-run QC scaffold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.columns import col, require_column
from genomeframe.sources.schemas import KEY, NF_STATS

# Species deleted from the wide table when no list is given.
DEFAULT_SPECIES_TO_DROP = ("Salmonella diarizonae", "Sarcina perfringens")

RUN_KEY = "run_accession"


def drop_species(wide: DataFrame, species: Sequence[str] | None = None,
                 column: str = "Species") -> DataFrame:
    """Rows of ``wide`` whose species is not in ``species``.

    ``None`` selects the default list; an empty list deletes nothing. Names
    match exactly (case and every space count) and are compared as literals.
    Rows with a NULL species are kept, as a SQL ``DELETE ... WHERE x IN (...)``
    keeps them. The predicate is a plain column filter, so Spark pushes it into
    the Parquet scan of a stored table.
    """
    names = list(DEFAULT_SPECIES_TO_DROP if species is None else species)
    if not names:
        return wide
    value = col(require_column(wide, column))
    return wide.where(value.isNull() | ~value.isin(names))


def distinct_sample_runs(run: DataFrame) -> DataFrame:
    """Distinct ``(sample_accession, run_accession)`` pairs; NULL equals NULL.

    One aggregate on the two columns; copies are collapsed map-side before the
    shuffle.
    """
    return run.select(col(require_column(run, KEY)).alias(KEY),
                      col(require_column(run, RUN_KEY)).alias(RUN_KEY)).distinct()


def stats_scaffold(run: DataFrame) -> DataFrame:
    """The ``nf_stats`` table: distinct sample and run pairs with four typed,
    empty QC columns (GC content, QC verdict, MLST type and alleles)."""
    pairs = distinct_sample_runs(run)
    extra = [F.lit(None).cast(field.dataType).alias(field.name)
             for field in NF_STATS.fields if field.name not in (KEY, RUN_KEY)]
    return pairs.select(F.col(KEY), F.col(RUN_KEY), *extra)


def empty_stats_scaffold(spark) -> DataFrame:
    """An ``nf_stats`` table with all six columns and no rows."""
    return spark.createDataFrame([], NF_STATS)


# Equivalent SQL over a view ``run``.
DISTINCT_SAMPLE_RUNS_SQL = """
SELECT DISTINCT sample_accession, run_accession FROM run
"""

STATS_SCAFFOLD_SQL = """
SELECT DISTINCT sample_accession, run_accession, CAST(NULL AS DOUBLE) AS gc_content,
       CAST(NULL AS BOOLEAN) AS passed_qc, CAST(NULL AS VARCHAR) AS mlst_st,
       CAST(NULL AS VARCHAR) AS mlst_alleles
FROM run
"""
