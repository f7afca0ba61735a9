"""Storing the contigs of genome files for typing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from genomeframe.session import kept
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.contigs import read_contigs

CONTIGS_TABLE = "genome_contigs"
DAMAGED_FILES_TABLE = "damaged_genome_files"


def load_genome_contigs(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Store the contigs of all undamaged genome files as ``genome_contigs``.

    ``files`` has ``path`` and ``content``. Damaged files are listed with their damage in
    the table ``damaged_genome_files``, to be fetched again.
    """
    rows = kept(read_contigs(files))
    return warehouse.replace_all({
        CONTIGS_TABLE: rows.where("damage IS NULL").drop("path", "damage"),
        DAMAGED_FILES_TABLE: rows.where("damage IS NOT NULL").select("path", "damage"),
    })[CONTIGS_TABLE]
