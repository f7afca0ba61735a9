"""Command line: ``python -m genomeframe <command>`` (or through ``spark-submit``).

Commands:

* ``build``: ingest the five source tables (a folder of Parquet files or a
  SQLite release file), store ``atb_tables`` and ``run``, export CSV and gzip CSV.
* ``curate``: optionally rebuild ``nf_stats``, then delete listed species.
* ``export``: write ``atb_tables`` or ``nf_stats`` as headed CSV.
* ``report``: counts per taxon for every stored table with the taxon column, as TSV.
* ``species-report``: ``species,count`` of ``atb_tables`` as CSV.
* ``register``: validate requested ids, fetch missing genomes, checksum, upsert.

The warehouse is a catalog database (``--database``) stored at ``--location``.
The session comes from the environment (``spark-submit`` settings or a local
session); intermediate data goes below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genomeframe.operators.curation import DEFAULT_SPECIES_TO_DROP
from genomeframe.operators.registry import DEFAULT_GENOME_DIR
from genomeframe.plans import registry as registry_plans
from genomeframe.plans import reports as report_plans
from genomeframe.plans import warehouse as warehouse_plans
from genomeframe.session import build_session
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.schemas import SOURCE_TABLES
from genomeframe.sources.sqlite import read_sqlite
from genomeframe.sources.tables import read_sources

log = logging.getLogger("genomeframe")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="genomeframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("--database", default="genomeframe", help="warehouse database name")
    parser.add_argument("--location", help="folder of the warehouse database, if new")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    build = commands.add_parser("build", help="build atb_tables and run, export CSV and gzip CSV")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--sources", help="folder holding <table>.parquet for the five tables")
    source.add_argument("--sqlite", help="SQLite release file holding the five tables")
    build.add_argument("--csv", required=True, help="output folder of the CSV export")
    build.add_argument("--gzip", help="output folder of the gzip CSV export")

    curate = commands.add_parser("curate", help="rebuild nf_stats and delete listed species")
    curate.add_argument("--rebuild-table", action="store_true", help="rebuild nf_stats first")
    curate.add_argument("--species", nargs="*", default=None,
                        help=f"species to delete (default: {', '.join(DEFAULT_SPECIES_TO_DROP)})")

    export = commands.add_parser("export", help="export atb_tables or nf_stats as CSV")
    export.add_argument("--table", required=True)
    export.add_argument("--output", default="export.csv")
    export.add_argument("--gzip", action="store_true", help="gzip-compress the export")
    export.add_argument("--single-file", action="store_true",
                        help="write one file through one task (small tables only)")

    report = commands.add_parser("report", help="counts per taxon of every table, as TSV")
    report.add_argument("--taxon-level", default="species", help="column to count, any case")
    report.add_argument("--min-count", type=int, default=1)
    report.add_argument("--output", default="species_counts.tsv")

    species = commands.add_parser("species-report", help="species,count of atb_tables as CSV")
    species.add_argument("--reports-dir", default="outputs/reports")

    register = commands.add_parser("register", help="fetch, checksum and register genomes")
    register.add_argument("--requests", required=True,
                          help="Parquet file or folder of requests (column sample_accession)")
    register.add_argument("--base-url", required=True, help="URL the assembly files live under")
    register.add_argument("--genome-dir", default=DEFAULT_GENOME_DIR)
    register.add_argument("--root", help="folder relative genome paths are taken below")
    register.add_argument("--work-dir", required=True, help="folder for this run's status")
    register.add_argument("--strict", action="store_true", help="fail on any invalid id")
    return parser


def read_sqlite_sources(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The five source tables of a SQLite release, with the file's declared types."""
    return {name: read_sqlite(spark, path, name) for name in SOURCE_TABLES}


def run(args: argparse.Namespace, spark: SparkSession) -> DataFrame | None:
    warehouse = Warehouse(spark, args.database, args.location)
    if args.command == "build":
        sources = (read_sqlite_sources(spark, args.sqlite) if args.sqlite
                   else read_sources(spark, args.sources))
        result = warehouse_plans.build_warehouse(warehouse, sources, args.csv, args.gzip)
        log.info("atb_tables: %d rows, %d columns", result.rows, result.columns)
        return result.table
    if args.command == "curate":
        return warehouse_plans.curate_warehouse(warehouse, args.rebuild_table, args.species)
    if args.command == "export":
        warehouse_plans.export_table(warehouse, args.table, args.output,
                                     compression="gzip" if args.gzip else None,
                                     single_file=args.single_file)
        return None
    if args.command == "report":
        return report_plans.report_taxa_counts(warehouse, args.output, args.taxon_level,
                                               args.min_count)
    if args.command == "species-report":
        return report_plans.write_species_report(
            warehouse.read(warehouse_plans.WIDE_TABLE), args.reports_dir)
    if args.command == "register":
        requests = spark.read.parquet(args.requests)
        return registry_plans.register_genomes(
            warehouse, requests, args.base_url, args.work_dir, genome_dir=args.genome_dir,
            root=args.root, strict=args.strict).registry
    raise ValueError(f"unknown command {args.command}")


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master) if args.master else SparkSession.builder.getOrCreate()
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
