"""Ready-to-run jobs over a folder of the collection's Parquet tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs that store tables or write files do so in a fresh
warehouse below the session's shared folder (``spark.checkpoint.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genomeframe.functions.accessions import genome_local_path
from genomeframe.operators import (curation, fanout, joins, profiling, registry, reports, samples,
                                   species, typing)
from genomeframe.plans import reports as report_plans
from genomeframe.plans import warehouse as warehouse_plans
from genomeframe.session import kept, run_dir
from genomeframe.sinks.delimited import read_delimited
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.tables import read_sources, read_table

# Threshold of the thresholded taxon report.
TAXON_REPORT_MIN_COUNT = 10
# Remote assembly store and local genome folder used by the ready-made
# registry jobs; the operators take both as parameters.
ASSEMBLY_BASE_URL = "https://assemblies.example.org/"
GENOME_DIR = registry.DEFAULT_GENOME_DIR


def new_warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    """A fresh warehouse database and its folder below the shared folder."""
    folder = run_dir(spark, label)
    database = f"genomeframe_{label}_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, database, f"{folder}/warehouse"), folder


def wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table ``atb_tables`` built from the five source tables."""
    return joins.sample_wide_table(read_sources(spark, source_dir))


# Joins

def sample_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of the five source tables."""
    return wide_table(spark, source_dir)


def left_join_suffixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """``assembly`` left-joined to ``checkm2`` with suffixed clashing names."""
    return joins.left_join_suffixed(read_table(spark, source_dir, "assembly"),
                                    read_table(spark, source_dir, "checkm2"))


# Reports

def species_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Species report written as ``species_report.csv``; returns the counts."""
    folder = run_dir(spark, "species_counts")
    counts = reports.species_counts_from_sources(read_sources(spark, source_dir))
    return report_plans.write_count_report(counts, "species", f"{folder}/reports")


def taxon_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide-table rows per species, groups of at least ten rows."""
    return reports.taxon_counts_from_sources(read_sources(spark, source_dir), "species",
                                             TAXON_REPORT_MIN_COUNT)


def genus_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide-table rows per genus, the first word of the species name."""
    return reports.genus_counts_from_sources(read_sources(spark, source_dir))


def sample_counts_per_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct samples and rows of the wide table per species."""
    return reports.sample_counts_per_species_from_sources(read_sources(spark, source_dir))


def approx_samples_per_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct samples of the wide table per species."""
    return reports.approx_samples_per_species_from_sources(read_sources(spark, source_dir))


def approx_genome_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known genome lengths and their median per species, over wide rows."""
    return reports.genome_length_medians_from_sources(read_sources(spark, source_dir))


def taxon_counts_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxon report over ``atb_tables`` and the eight given tables, as one TSV.

    The counts of ``atb_tables`` come from the source tables without building
    the wide table; the other tables are counted directly.
    """
    folder = run_dir(spark, "taxon_counts_all_tables")
    sources = read_sources(spark, source_dir)
    given = ("assembly", "assembly_stats", "checkm2", "run", "sylph",
             "genome_files", "genomes", "genome_requests")
    tables = {name: read_table(spark, source_dir, name) for name in given}
    wide = {warehouse_plans.WIDE_TABLE: reports.taxon_counts_from_sources(sources, "species")}
    return report_plans.write_taxa_report(tables, f"{folder}/species_counts.tsv",
                                          precounted=wide)


def curated_species_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Species report after deleting the default species list from the stored table."""
    warehouse, folder = new_warehouse(spark, "curated_species_counts")
    warehouse.replace(warehouse_plans.WIDE_TABLE, wide_table(spark, source_dir))
    curated = warehouse_plans.curate_warehouse(warehouse)
    return report_plans.write_species_report(curated, f"{folder}/reports")


# Curation

def drop_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletes the default species list from a stored ``atb_tables``."""
    warehouse, _ = new_warehouse(spark, "drop_species")
    warehouse.replace(warehouse_plans.WIDE_TABLE, wide_table(spark, source_dir))
    return warehouse.replace(warehouse_plans.WIDE_TABLE,
                             curation.drop_species(warehouse.read(warehouse_plans.WIDE_TABLE)))


def curate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then curate it with the default settings."""
    warehouse, folder = new_warehouse(spark, "curate_warehouse")
    warehouse_plans.build_warehouse(warehouse, read_sources(spark, source_dir),
                                    f"{folder}/atb_tables.csv")
    return warehouse_plans.curate_warehouse(warehouse)


def distinct_sample_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (sample, run) pairs of the run table."""
    return curation.distinct_sample_runs(read_table(spark, source_dir, "run"))


def stats_scaffold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds ``nf_stats`` from a stored run table; returns the stored table."""
    warehouse, _ = new_warehouse(spark, "stats_scaffold")
    warehouse.replace(warehouse_plans.RUN_TABLE, read_table(spark, source_dir, "run"))
    return warehouse_plans.rebuild_stats(warehouse)


def mlst_typing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fills ``nf_stats``: GC content, QC verdict, sequence type and alleles of every run."""
    tables = {name: read_table(spark, source_dir, name) for name in (
        "run", "assembly_stats", "checkm2", "genome_contigs", "mlst_scheme", "mlst_profiles")}
    genomes = kept(typing.genome_alleles(tables["genome_contigs"], tables["mlst_scheme"]))
    types = typing.sequence_types(genomes, tables["mlst_scheme"], tables["mlst_profiles"])
    quality = samples.sample_quality(tables["assembly_stats"], tables["checkm2"])
    warehouse, _ = new_warehouse(spark, "mlst_typing")
    return warehouse.replace(warehouse_plans.STATS_TABLE,
                             typing.filled_stats(tables["run"], quality, types))


def clonal_complexes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Related sequence types and the number of samples of each."""
    return typing.clonal_complexes(read_table(spark, source_dir, "mlst_profiles"),
                                   mlst_typing(spark, source_dir))


# Samples

def sample_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the table ``sample_summary`` with one row per sample; returns it."""
    warehouse, _ = new_warehouse(spark, "sample_summary")
    return warehouse.replace("sample_summary", samples.sample_summary(read_sources(spark, source_dir)))


def representative_genomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best genomes of every species and whether their files are stored."""
    return samples.representative_genomes(samples.sample_summary(read_sources(spark, source_dir)),
                                          _genome_listing(spark, source_dir))


# Species

def species_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """New samples of every species by month, with a running total."""
    return species.species_timeline(read_sources(spark, source_dir))


def implausible_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sample's genome length against its species, implausible ones marked."""
    return species.implausible_lengths(read_sources(spark, source_dir))


def harmonise_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gives every species of the stored ``sylph`` table one spelling; returns the spellings."""
    warehouse, _ = new_warehouse(spark, "harmonise_species")
    warehouse.replace("sylph", read_table(spark, source_dir, "sylph"))
    return warehouse_plans.harmonise_species(warehouse)


# Warehouse tables and exports

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse and its exports; returns ``atb_tables`` read back."""
    warehouse, folder = new_warehouse(spark, "build_warehouse")
    result = warehouse_plans.build_warehouse(warehouse, read_sources(spark, source_dir),
                                             f"{folder}/atb_tables.csv")
    return result.table


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the run table, then scans it back whole."""
    warehouse, _ = new_warehouse(spark, "table_scan")
    warehouse.replace(warehouse_plans.RUN_TABLE, read_table(spark, source_dir, "run"))
    return warehouse.read(warehouse_plans.RUN_TABLE)


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the stored run table with its own distinct rows."""
    warehouse, _ = new_warehouse(spark, "table_replace")
    warehouse.replace(warehouse_plans.RUN_TABLE, read_table(spark, source_dir, "run"))
    current = warehouse.read(warehouse_plans.RUN_TABLE)
    return warehouse.replace(warehouse_plans.RUN_TABLE, current.distinct())


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports ``atb_tables`` as headed CSV and reads the export back."""
    warehouse, folder = new_warehouse(spark, "csv_export")
    stored = warehouse.replace(warehouse_plans.WIDE_TABLE, wide_table(spark, source_dir))
    path = warehouse_plans.export_table(warehouse, warehouse_plans.WIDE_TABLE,
                                        f"{folder}/export.csv")
    return read_delimited(spark, path, stored.schema)


def csv_gzip_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse with both exports and reads the gzip copy back."""
    warehouse, folder = new_warehouse(spark, "csv_gzip_export")
    result = warehouse_plans.build_warehouse(warehouse, read_sources(spark, source_dir),
                                             f"{folder}/atb_tables.csv")
    return read_delimited(spark, result.gzip_path, result.table.schema)


# Profiling

def source_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, key and duplicate counts of each source table."""
    return profiling.source_key_profile(read_sources(spark, source_dir))


def orphan_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose sample is absent from ``assembly``, per table and key."""
    return profiling.orphan_source_rows(read_sources(spark, source_dir))


def sample_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matching rows per table and wide rows per assembly key."""
    return profiling.sample_fan_out(read_sources(spark, source_dir))


def wide_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the wide table will have, from per-key counts, without building it."""
    return fanout.wide_row_count(read_sources(spark, source_dir))


def hot_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten keys with the most rows in each source table."""
    return profiling.hot_join_keys(read_sources(spark, source_dir))


# Genome registry

def _genome_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genome store listing given as a table."""
    return read_table(spark, source_dir, "genome_files")


def accession_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request with its verdict; rejected requests are also quarantined."""
    folder = run_dir(spark, "accession_check")
    checked = registry.check_accessions(read_table(spark, source_dir, "genome_requests"))
    checked.where(~F.col("valid")).drop("valid").write.parquet(f"{folder}/quarantine")
    return checked.select("request_id", "sample_accession", "valid")


def assembly_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """URL and local path of every accepted requested id."""
    checked = registry.check_accessions(read_table(spark, source_dir, "genome_requests"))
    return registry.assembly_manifest(checked.where(F.col("valid")), ASSEMBLY_BASE_URL,
                                      GENOME_DIR)


def pending_genomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted requested ids whose genome file is not stored yet."""
    return registry.pending_genomes(assembly_manifest(spark, source_dir),
                                    _genome_listing(spark, source_dir))


def genome_md5(spark: SparkSession, source_dir: str) -> DataFrame:
    """MD5 of every stored genome file."""
    return registry.genome_md5(_genome_listing(spark, source_dir))


def genome_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts one registration per non-NULL request into the stored registry.

    Requests are reduced to the latest per id before the checksums are joined,
    so an id requested many times is looked up once.
    """
    warehouse, _ = new_warehouse(spark, "genome_upsert")
    stored = warehouse.replace("genomes", read_table(spark, source_dir, "genomes"))
    requests = read_table(spark, source_dir, "genome_requests")
    latest = (requests.where(F.col("sample_accession").isNotNull())
              .groupBy("sample_accession").agg(F.max("request_id").alias("sequence")))
    md5s = registry.genome_md5(_genome_listing(spark, source_dir)).select("sample_accession", "md5")
    batch = (latest.join(md5s, "sample_accession", "left")
             .select("sample_accession",
                     genome_local_path(F.col("sample_accession"), GENOME_DIR).alias("file_path"),
                     "md5", "sequence"))
    return warehouse.replace("genomes", registry.upsert_registry(stored, batch, "sequence"))


def verify_genome_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registry row checked against the MD5 of its stored file."""
    return registry.verify_checksums(read_table(spark, source_dir, "genomes"),
                                     registry.genome_md5(_genome_listing(spark, source_dir)))


def orphan_genome_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored genome files without a registry row."""
    return registry.orphan_genome_files(_genome_listing(spark, source_dir),
                                        read_table(spark, source_dir, "genomes"))


def request_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each requested id stands: rejected, pending, unregistered, registered or stale."""
    return registry.request_status(read_table(spark, source_dir, "genome_requests"),
                                   _genome_listing(spark, source_dir),
                                   read_table(spark, source_dir, "genomes"))
