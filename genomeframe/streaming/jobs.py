"""Ready-to-run streaming jobs over a folder of the collection's Parquet tables.

Each job streams one table, processes everything available, stops, and
returns what its table holds. Run again with the same warehouse and checkpoint,
it resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genomeframe.jobs import new_warehouse
from genomeframe.operators.joins import WIDE_RIGHT_TABLES
from genomeframe.plans.warehouse import STATS_TABLE, WIDE_TABLE
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.tables import read_table, stream_table
from genomeframe.streaming import warehouse as streams


def _static_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in WIDE_RIGHT_TABLES}


def _place(spark: SparkSession, label: str, warehouse: Warehouse | None, checkpoint: str | None
           ) -> tuple[Warehouse, str]:
    """The warehouse and checkpoint given, or new ones."""
    if warehouse is None or checkpoint is None:
        fresh, folder = new_warehouse(spark, label)
        return warehouse or fresh, checkpoint or f"{folder}/checkpoint"
    return warehouse, checkpoint


def stream_sample_wide_table(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None, checkpoint: str | None = None
                             ) -> DataFrame:
    """Streams ``assembly`` into the warehouse table ``atb_tables`` and returns it."""
    warehouse, checkpoint = _place(spark, "stream_sample_wide_table", warehouse, checkpoint)
    streams.append_wide_rows(stream_table(spark, source_dir, "assembly"),
                             _static_sources(spark, source_dir), warehouse,
                             checkpoint).awaitTermination()
    return warehouse.read(WIDE_TABLE)


def stream_distinct_sample_runs(spark: SparkSession, source_dir: str,
                                warehouse: Warehouse | None = None, checkpoint: str | None = None
                                ) -> DataFrame:
    """Streams ``run`` into the warehouse table ``nf_stats``; returns its pairs."""
    warehouse, checkpoint = _place(spark, "stream_distinct_sample_runs", warehouse, checkpoint)
    streams.append_new_sample_runs(stream_table(spark, source_dir, "run"), warehouse,
                                   checkpoint).awaitTermination()
    return warehouse.read(STATS_TABLE).select("sample_accession", "run_accession")


def stream_species_counts(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None, checkpoint: str | None = None
                          ) -> DataFrame:
    """Keeps the species counts current while ``assembly`` streams in."""
    warehouse, checkpoint = _place(spark, "stream_species_counts", warehouse, checkpoint)
    streams.maintain_species_counts(stream_table(spark, source_dir, "assembly"),
                                    _static_sources(spark, source_dir), warehouse,
                                    checkpoint).awaitTermination()
    return warehouse.read(streams.SPECIES_TABLE, allow_missing=True,
                          missing_schema="species string, count bigint")
