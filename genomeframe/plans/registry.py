"""Genome registration: validate requested ids, fetch what is missing, checksum
every requested file and upsert the registry table ``genomes``.

The run is restartable with the same work folder: files already stored (non-empty)
are never fetched again, every fetch is a rename of a finished download, and the
registry is replaced only after the new version is written. A second run over the same
requests fetches nothing and leaves the same registry.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.operators.registry import (
    DEFAULT_GENOME_DIR, InvalidAccessions, assembly_manifest, check_accessions, pending_genomes,
    upsert_registry)
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.genome_store import (
    checksum_files, fetch_genomes, missing_files)
from genomeframe.sources.schemas import GENOMES, KEY

log = logging.getLogger(__name__)

REGISTRY_TABLE = "genomes"
# Column of the registration log ordering registrations of one key.
SEQUENCE = "sequence"


@dataclass(frozen=True)
class Registration:
    registry: DataFrame
    fetched: DataFrame
    rejected: DataFrame | None


def ensure_registry(warehouse: Warehouse, table: str = REGISTRY_TABLE) -> DataFrame:
    """The registry table, created empty when absent."""
    if not warehouse.exists(table):
        warehouse.replace(table, warehouse.spark.createDataFrame([], GENOMES))
    return warehouse.read(table)


def split_requests(requests: DataFrame, quarantine_path: str | None, strict: bool,
                   column: str = KEY) -> tuple[DataFrame, DataFrame | None]:
    """Accepted requests, and the rejected ones as written to ``quarantine_path``.

    In strict mode any rejected id raises :class:`InvalidAccessions` before
    anything is written.
    """
    checked = check_accessions(requests, column)
    rejected = checked.where(~F.col("valid")).drop("valid")
    if strict:
        bad = rejected.select(column).limit(5).collect()
        if bad:
            raise InvalidAccessions(f"ids that are not sample accessions: {[r[0] for r in bad]}")
        return checked.where(F.col("valid")).drop("valid"), None
    if quarantine_path:
        rejected.write.parquet(quarantine_path)
        rejected = rejected.sparkSession.read.parquet(quarantine_path)
    return checked.where(F.col("valid")).drop("valid"), rejected


def register_genomes(warehouse: Warehouse, requests: DataFrame, base_url: str, work_dir: str,
                     genome_dir: str = DEFAULT_GENOME_DIR, root: str | None = None,
                     strict: bool = False, listing: DataFrame | None = None,
                     table: str = REGISTRY_TABLE, log_sequence: int | None = None
                     ) -> Registration:
    """Register every accepted requested id with the MD5 of its stored file.

    ``genome_dir`` is the folder written into the registry's paths; relative
    paths are taken below ``root``; either may be a URI of shared storage. Every
    attempt gets a folder of its own below ``work_dir``, with the quarantine of
    rejected ids and its status tables. ``listing`` describes the genome folder before
    the run; by default tasks look up each requested file.

    By default the registry table is replaced with the upserted rows. With
    ``log_sequence`` the new rows are appended to the registration log
    instead, tagged with that sequence number, which costs only the size of
    this run; :func:`current_registry` reads the result and
    :func:`compact_registry` folds the log into the table.
    """
    spark = requests.sparkSession
    attempt = f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"
    accepted, rejected = split_requests(requests, f"{attempt}/quarantine", strict)
    manifest_path = f"{attempt}/manifest"
    assembly_manifest(accepted, base_url, genome_dir).write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)

    pending = (missing_files(manifest, f"{attempt}/pending", root) if listing is None
               else pending_genomes(manifest, listing))
    fetched = fetch_genomes(pending, f"{attempt}/fetched", root)
    sums = checksum_files(manifest, f"{attempt}/checksums", root)
    batch = sums.select(KEY, F.col("local_path").alias("file_path"), "md5")

    registry = ensure_registry(warehouse, table)
    if log_sequence is not None:
        warehouse.append(log_table(table), batch.withColumn(SEQUENCE, F.lit(log_sequence)
                                                            .cast("bigint")))
        updated = current_registry(warehouse, table)
    else:
        updated = warehouse.replace(table, upsert_registry(registry, batch))
    log.info("registered genomes in %s.%s", warehouse.database, table)
    return Registration(updated, fetched, rejected)


def log_table(table: str = REGISTRY_TABLE) -> str:
    """Name of the registration log kept beside registry ``table``."""
    return f"{table}_log"


def current_registry(warehouse: Warehouse, table: str = REGISTRY_TABLE) -> DataFrame:
    """The registry with its log applied: for each key in the log, its row
    with the highest sequence replaces the table's row whole."""
    registry = ensure_registry(warehouse, table)
    if not warehouse.exists(log_table(table)):
        return registry
    return upsert_registry(registry, warehouse.read(log_table(table)), SEQUENCE)


def compact_registry(warehouse: Warehouse, table: str = REGISTRY_TABLE) -> DataFrame:
    """Fold the registration log into the registry table and drop the log."""
    if not warehouse.exists(log_table(table)):
        return ensure_registry(warehouse, table)
    compacted = warehouse.replace(table, current_registry(warehouse, table))
    warehouse.drop(log_table(table))
    return compacted
