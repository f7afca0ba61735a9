"""The genome registry: which genome files are stored, their checksums, and
the registry table ``genomes`` of ``(sample_accession, file_path, md5)``.

A genome store listing has the columns of Spark's ``binaryFile`` source
(``path``, ``modification_time``, ``length`` and, when checksums are needed,
``content``). A file's name is the text after the last ``/`` of its path;
genome files are named ``<sample_accession>.fa.gz``. Empty files are failed
downloads and count as missing; scripts and ``.part`` files are not genomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.accessions import (
    GENOME_SUFFIX, assembly_url, file_name, genome_file_sample, genome_local_path,
    is_sample_accession)
from genomeframe.functions.columns import col
from genomeframe.sources.schemas import KEY

# Where the registry expects genome files, relative to the working folder.
DEFAULT_GENOME_DIR = "outputs/genomes"
REGISTRY_COLUMNS = (KEY, "file_path", "md5")


class InvalidAccessions(ValueError):
    """Requested ids that are not sample accessions, in strict mode."""


class NullRegistryKey(ValueError):
    """A registration without a sample accession."""


def check_accessions(requests: DataFrame, column: str = KEY) -> DataFrame:
    """The requests with a boolean ``valid``: the id starts with ``sam`` in any case."""
    return requests.withColumn("valid", is_sample_accession(col(column)))


def assembly_manifest(accepted: DataFrame, base_url: str,
                      genome_dir: str = DEFAULT_GENOME_DIR, column: str = KEY) -> DataFrame:
    """One row per distinct accepted id: its remote ``url`` and its ``local_path``.

    Repeated requests collapse map-side in the distinct aggregate, so an id
    requested over and over costs one row per task.
    """
    ids = accepted.select(col(column).alias(KEY)).distinct()
    return ids.select(KEY, assembly_url(F.col(KEY), base_url).alias("url"),
                      genome_local_path(F.col(KEY), genome_dir).alias("local_path"))


def stored_genome_files(listing: DataFrame) -> DataFrame:
    """Non-empty genome files of a listing: ``(file_name, sample_accession, length)``."""
    name = file_name(F.col("path"))
    return (listing.where(name.endswith(GENOME_SUFFIX) & (F.col("length") > 0))
            .select(name.alias("file_name"), genome_file_sample(name).alias(KEY),
                    F.col("length").cast("bigint").alias("length")))


def pending_genomes(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose file ``<id>.fa.gz`` is not stored with length > 0.

    Only the listing's ``path`` and ``length`` are read, never file contents.
    """
    stored = stored_genome_files(listing).select("file_name")
    wanted = manifest.withColumn("file_name", F.concat(F.col(KEY), F.lit(GENOME_SUFFIX)))
    return wanted.join(stored, "file_name", "left_anti").select(*manifest.columns)


def genome_md5(listing: DataFrame) -> DataFrame:
    """MD5 of every stored genome file's bytes, as stored (never decompressed).

    ``(file_name, sample_accession, length, md5)``, the digest as 32 lower-case
    hex digits, computed in the JVM from the listing's ``content``.
    """
    name = file_name(F.col("path"))
    return (listing.where(name.endswith(GENOME_SUFFIX) & (F.col("length") > 0))
            .select(name.alias("file_name"), genome_file_sample(name).alias(KEY),
                    F.col("length").cast("bigint").alias("length"),
                    F.md5(F.col("content")).alias("md5")))


def latest_per_key(batch: DataFrame, sequence: str, key: str = KEY) -> DataFrame:
    """For each key, its row with the highest ``sequence`` (without that column).

    ``max_by`` is a partial aggregate, so a key registered many times is
    reduced inside each task before the shuffle.
    """
    values = [c for c in batch.columns if c not in (key, sequence)]
    latest = batch.groupBy(col(key).alias(key)).agg(
        F.max_by(F.struct(*[col(c) for c in values]), col(sequence)).alias("__latest"))
    return latest.select(key, *[F.col("__latest")[c].alias(c) for c in values])


def upsert_registry(registry: DataFrame, batch: DataFrame, sequence: str | None = None,
                    key: str = KEY) -> DataFrame:
    """Insert or wholly replace registry rows by ``key``.

    With ``sequence`` the batch may hold a key several times and its row with
    the highest sequence wins; without it the batch must hold each key once.
    Registry rows whose key is not in the batch are kept unchanged; a batch row
    replaces the old row whole, even with a NULL checksum. A NULL key is
    rejected. Applying the same batch twice gives the same registry.
    """
    if batch.where(col(key).isNull()).limit(1).count():
        raise NullRegistryKey("registrations must name a sample_accession")
    latest = latest_per_key(batch, sequence, key) if sequence else batch
    latest = latest.select(*[col(c) for c in registry.columns])
    kept = registry.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)


def verify_checksums(registry: DataFrame, md5s: DataFrame) -> DataFrame:
    """Registered checksums against the stored files' MD5.

    ``state`` is ``missing_file`` without a non-empty file, ``no_checksum`` when
    the registered md5 is NULL or empty, ``match`` when it equals the file's
    MD5 exactly and ``mismatch`` otherwise.
    """
    actual = md5s.select(F.col(KEY).alias("__file_sample"), F.col("md5").alias("actual_md5"))
    joined = registry.join(actual, registry[KEY] == actual["__file_sample"], "left")
    state = (F.when(F.col("actual_md5").isNull(), "missing_file")
             .when(F.col("md5").isNull() | (F.col("md5") == ""), "no_checksum")
             .when(F.col("md5") == F.col("actual_md5"), "match")
             .otherwise("mismatch"))
    return joined.select(registry[KEY].alias(KEY), registry["md5"].alias("md5"),
                         "actual_md5", state.alias("state"))


def orphan_genome_files(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored genome files whose sample has no registry row."""
    return stored_genome_files(listing).join(registry.select(KEY), KEY, "left_anti") \
        .select("file_name", KEY, "length")


def request_status(requests: DataFrame, listing: DataFrame, registry: DataFrame,
                   column: str = KEY) -> DataFrame:
    """Where each distinct requested id stands.

    ``(sample_accession, status, file_md5, registered_md5)``: ``rejected`` when
    the id is not a sample accession; else ``pending`` without a non-empty
    stored file; else ``unregistered`` without a registry row; else
    ``registered`` when the registered checksum equals the file's MD5 and
    ``stale`` when it does not. Repeated requests collapse map-side before any
    join, and every join side holds one row per id.
    """
    ids = requests.select(col(column).alias(KEY)).distinct()
    files = genome_md5(listing).select(KEY, F.col("md5").alias("file_md5"))
    rows = registry.select(KEY, F.col("md5").alias("registered_md5"),
                           F.lit(True).alias("__registered"))
    joined = ids.join(files, KEY, "left").join(rows, KEY, "left")
    status = (F.when(~is_sample_accession(F.col(KEY)), "rejected")
              .when(F.col("file_md5").isNull(), "pending")
              .when(F.col("__registered").isNull(), "unregistered")
              .when(F.col("registered_md5") == F.col("file_md5"), "registered")
              .otherwise("stale"))
    return joined.select(KEY, status.alias("status"), "file_md5", "registered_md5")


# Equivalent SQL over views ``genome_requests``, ``genome_files`` and ``genomes``.
ACCESSION_CHECK_SQL = """
SELECT request_id, sample_accession,
       COALESCE(lower(substr(sample_accession, 1, 3)) = 'sam', false) AS valid
FROM genome_requests
"""

GENOME_MD5_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name,
       left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 6)
           AS sample_accession,
       length, md5(content) AS md5
FROM genome_files
WHERE regexp_extract(path, '[^/]*$') LIKE '%.fa.gz' AND length > 0
"""

VERIFY_GENOME_CHECKSUMS_SQL = f"""
WITH m AS ({GENOME_MD5_SQL})
SELECT g.sample_accession, g.md5, m.md5 AS actual_md5,
       CASE WHEN m.md5 IS NULL THEN 'missing_file'
            WHEN g.md5 IS NULL OR g.md5 = '' THEN 'no_checksum'
            WHEN g.md5 = m.md5 THEN 'match' ELSE 'mismatch' END AS state
FROM genomes g LEFT JOIN m ON g.sample_accession = m.sample_accession
"""

ORPHAN_GENOME_FILES_SQL = f"""
WITH m AS ({GENOME_MD5_SQL})
SELECT file_name, sample_accession, length FROM m
WHERE sample_accession NOT IN (SELECT sample_accession FROM genomes)
"""


REQUEST_STATUS_SQL = f"""
WITH m AS ({GENOME_MD5_SQL}),
ids AS (SELECT DISTINCT sample_accession FROM genome_requests)
SELECT i.sample_accession,
       CASE WHEN NOT COALESCE(lower(substr(i.sample_accession, 1, 3)) = 'sam', false) THEN 'rejected'
            WHEN m.md5 IS NULL THEN 'pending'
            WHEN g.sample_accession IS NULL THEN 'unregistered'
            WHEN g.md5 = m.md5 THEN 'registered'
            ELSE 'stale' END AS status,
       m.md5 AS file_md5, g.md5 AS registered_md5
FROM ids i
LEFT JOIN m ON i.sample_accession = m.sample_accession
LEFT JOIN genomes g ON i.sample_accession = g.sample_accession
"""


def assembly_manifest_sql(base_url: str, genome_dir: str = DEFAULT_GENOME_DIR) -> str:
    """Equivalent SQL for :func:`assembly_manifest` over ``genome_requests``."""
    directory = genome_dir.rstrip("/") + "/"
    return f"""
SELECT DISTINCT sample_accession, '{base_url}' || sample_accession || '.fa.gz' AS url,
       '{directory}' || sample_accession || '.fa.gz' AS local_path
FROM genome_requests
WHERE COALESCE(lower(substr(sample_accession, 1, 3)) = 'sam', false)
"""


def pending_genomes_sql(base_url: str, genome_dir: str = DEFAULT_GENOME_DIR) -> str:
    """Equivalent SQL for :func:`pending_genomes` over ``genome_requests`` and ``genome_files``."""
    return f"""
WITH manifest AS ({assembly_manifest_sql(base_url, genome_dir)})
SELECT * FROM manifest
WHERE sample_accession || '.fa.gz' NOT IN (
    SELECT regexp_extract(path, '[^/]*$') FROM genome_files WHERE length > 0)
"""


def genome_upsert_sql(genome_dir: str = DEFAULT_GENOME_DIR) -> str:
    """Equivalent SQL for the registry after upserting every non-NULL request."""
    directory = genome_dir.rstrip("/") + "/"
    return f"""
WITH m AS ({GENOME_MD5_SQL}),
keys AS (SELECT DISTINCT sample_accession FROM genome_requests
         WHERE sample_accession IS NOT NULL)
SELECT sample_accession, file_path, md5 FROM genomes
WHERE sample_accession NOT IN (SELECT sample_accession FROM keys)
UNION ALL
SELECT k.sample_accession, '{directory}' || k.sample_accession || '.fa.gz' AS file_path, m.md5
FROM keys k LEFT JOIN m ON k.sample_accession = m.sample_accession
"""
