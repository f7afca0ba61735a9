"""Warehouse build, curation and export: the entry points a data team runs.

``build_warehouse`` ingests the five source tables, stores their wide left
join as ``atb_tables`` and the run table as ``run``, and exports the wide
table as headed CSV and gzip CSV. ``curate_warehouse`` optionally rebuilds
``nf_stats`` and deletes listed species. ``export_table`` writes an
allow-listed table as CSV.

The join runs once: both exports read the stored Parquet table, not the join.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from genomeframe.operators.curation import drop_species, empty_stats_scaffold, stats_scaffold
from genomeframe.operators.joins import sample_wide_table
from genomeframe.operators.species import clean_species_names, with_clean_species
from genomeframe.session import kept
from genomeframe.sinks.delimited import check_exportable, write_delimited
from genomeframe.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

WIDE_TABLE = "atb_tables"
RUN_TABLE = "run"
STATS_TABLE = "nf_stats"


@dataclass(frozen=True)
class BuildResult:
    table: DataFrame
    rows: int
    columns: int
    csv_path: str
    gzip_path: str


def build_warehouse(warehouse: Warehouse, sources: Mapping[str, DataFrame], csv_path: str,
                    gzip_path: str | None = None) -> BuildResult:
    """Store the wide table and the run table, then export the wide table.

    ``sources`` maps the five source table names to frames read with their
    declared schemas. The gzip copy goes to ``gzip_path`` (default: the CSV
    path with ``.gz`` appended). Each table is replaced only after its new
    contents are completely written.

    A second build with the same paths replaces tables and exports; what it
    replaces stays readable until the new version is complete.
    """
    stored = warehouse.replace(WIDE_TABLE, sample_wide_table(sources))
    warehouse.replace(RUN_TABLE, sources["run"])
    rows, columns = stored.count(), len(stored.columns)
    log.info("stored %s with %d rows and %d columns", WIDE_TABLE, rows, columns)
    gzip_path = gzip_path or csv_path.rstrip("/") + ".gz"
    write_delimited(stored, csv_path)
    write_delimited(stored, gzip_path, compression="gzip")
    return BuildResult(stored, rows, columns, csv_path, gzip_path)


def rebuild_stats(warehouse: Warehouse) -> DataFrame:
    """Replace ``nf_stats`` with the scaffold of the stored run table.

    A missing run table gives an ``nf_stats`` with all six columns and no rows.
    """
    spark = warehouse.spark
    if warehouse.exists(RUN_TABLE):
        scaffold = stats_scaffold(warehouse.read(RUN_TABLE))
    else:
        log.warning("table %s is missing; %s will be empty", RUN_TABLE, STATS_TABLE)
        scaffold = empty_stats_scaffold(spark)
    return warehouse.replace(STATS_TABLE, scaffold)


def curate_warehouse(warehouse: Warehouse, rebuild_table: bool = False,
                     species: Sequence[str] | None = None, table: str = WIDE_TABLE) -> DataFrame:
    """Optionally rebuild ``nf_stats``, then delete listed species from ``table``.

    ``species`` of None selects the default list. Only ``table`` and
    ``nf_stats`` change. Running it twice gives the same table.
    """
    if rebuild_table:
        rebuild_stats(warehouse)
    return warehouse.replace(table, drop_species(warehouse.read(table), species))


def export_table(warehouse: Warehouse, table: str | None, output: str,
                 compression: str | None = None,
                 single_file: bool = False) -> str:
    """Export an allow-listed table (``atb_tables`` or ``nf_stats``) as headed CSV.

    Other names are refused before anything is written. The export is a
    folder of headed part files written in parallel; ``single_file`` writes
    one file through one task instead, for tables small enough for that.
    """
    name = check_exportable(table)
    return write_delimited(warehouse.read(name), output, compression=compression,
                           single_file=single_file)


def harmonise_species(warehouse: Warehouse, table: str = "sylph") -> DataFrame:
    """Give every species of a stored table one spelling; returns all spellings found,
    each with its clean name and rows."""
    stored = warehouse.read(table)
    names = kept(clean_species_names(stored))
    warehouse.replace(table, with_clean_species(stored, names))
    return names
