"""Report entry points: count tables written as one ordered, headed file.

A report is small (one row per taxon), so it is written by a single task after
a distributed sort; the rows stream through that task without being held.
The counts are stored once (a checkpoint in the shared folder) and both the
file and the returned frame are taken from them, so the source tables are
aggregated once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.operators.reports import species_counts, taxon_counts_all_tables
from genomeframe.sinks.delimited import write_delimited
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.session import shared_dir

SPECIES_REPORT_FILE = "species_report.csv"


def write_count_report(counts: DataFrame, label: str, reports_dir: str,
                       file_name: str = SPECIES_REPORT_FILE) -> DataFrame:
    """Write ``(label, count)`` largest first as one headed CSV in ``reports_dir``.

    Ties are ordered by label. Empty counts give a header-only file. Returns
    the stored counts.
    """
    shared_dir(counts.sparkSession)
    stored = counts.checkpoint(eager=True)
    ordered = stored.orderBy(F.desc("count"), F.asc_nulls_last(label))
    write_delimited(ordered, f"{reports_dir.rstrip('/')}/{file_name}", single_file=True)
    return stored


def write_species_report(wide: DataFrame, reports_dir: str) -> DataFrame:
    """The species report of a (stored) wide table: ``species,count``."""
    return write_count_report(species_counts(wide), "species", reports_dir)


def write_taxa_report(tables: Mapping[str, DataFrame], output: str, taxon_level: str = "species",
                      min_count: int = 1, precounted: Mapping[str, DataFrame] | None = None
                      ) -> DataFrame:
    """Counts per taxon for every table with the taxon column, as one TSV.

    Columns ``table_name, taxon, count``, ordered by table, then count
    descending. ``precounted`` maps further table names to their
    ``(taxon, count)`` frames, for tables counted another way.
    """
    counts = taxon_counts_all_tables(tables, taxon_level, min_count, precounted)
    shared_dir(counts.sparkSession)
    stored = counts.checkpoint(eager=True)
    ordered = stored.orderBy("table_name", F.desc("count"), F.asc_nulls_last("taxon"))
    write_delimited(ordered, output, sep="\t", single_file=True)
    return stored


def report_taxa_counts(warehouse: Warehouse, output: str, taxon_level: str = "species",
                       min_count: int = 1) -> DataFrame:
    """:func:`write_taxa_report` over every table stored in the warehouse."""
    tables = {name: warehouse.read(name) for name in warehouse.tables()}
    return write_taxa_report(tables, output, taxon_level, min_count)
