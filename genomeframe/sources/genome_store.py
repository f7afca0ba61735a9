"""The genome store: listing it, fetching missing files into it, hashing its files.

Fetching and hashing are file I/O on shared storage, so they run inside tasks
(``mapInPandas``) over a manifest that Spark partitions; the driver only
launches them. Stored files are reached through ``pyarrow.fs``: by a path that every
executor mounts, or by a URI such as ``hdfs://`` or ``s3://``. Every file is downloaded under a unique temporary name and
renamed into place, so no partial file ever carries a final name. A task that
finds its target already complete (left by an earlier attempt of the same
run) reports it without downloading again. Status rows are written once to a
table, and callers read that table, so later actions never re-run a fetch.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from genomeframe.session import default_parallelism, local_path
from genomeframe.sources.schemas import KEY

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
FETCH_SCHEMA = "sample_accession string, local_path string, length bigint"
CHECKSUM_SCHEMA = "sample_accession string, local_path string, length bigint, md5 string"

_ALLOWED_SCHEMES = ("http", "https", "ftp", "file")
_CHUNK = 1 << 20


def list_genome_store(spark: SparkSession, genome_dir: str, with_content: bool = False) -> DataFrame:
    """Files of ``genome_dir`` as ``(path, modification_time, length[, content])``.

    A missing folder is an empty listing. File contents are read only when
    ``with_content`` is set (for checksums).
    """
    schema = LISTING_SCHEMA + (", content binary" if with_content else "")
    try:
        files = spark.read.format("binaryFile").load(genome_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    columns = [F.col("path"), F.col("modificationTime").alias("modification_time"),
               F.col("length")]
    if with_content:
        columns.append(F.col("content"))
    return files.select(*columns)


def resolve(path: str, root: str | None) -> str:
    """A local path or URI for ``path``, relative paths taken below ``root``."""
    path = local_path(path)
    if root and "://" not in path and not os.path.isabs(path):
        return f"{local_path(root).rstrip('/')}/{path}"
    return path


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a resolved path and the path there."""
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    # File names hold sample ids, which aren't escaped as a URI would need.
    folder, _, name = path.rpartition("/")
    files, inside = fs.FileSystem.from_uri(folder)
    return files, f"{inside}/{name}"


def _size(files: fs.FileSystem, path: str) -> int:
    """Bytes of a stored file; 0 if there is none."""
    found = files.get_file_info(path)
    return found.size if found.type == fs.FileType.File else 0


def missing_files(manifest: DataFrame, status_path: str, root: str | None = None) -> DataFrame:
    """Rows of the manifest whose file is absent or empty.

    Tasks look up each requested path, so the cost is that of the requests, however many
    files are stored. The rows are written to ``status_path`` and read back.
    """
    spark = manifest.sparkSession

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[_size(*_located(resolve(path, root))) == 0 for path in batch["local_path"]]]

    (manifest.repartition(default_parallelism(spark)).mapInPandas(look_up, manifest.schema)
     .write.parquet(status_path))
    return spark.read.schema(manifest.schema).parquet(status_path)


def _request_url(url: str) -> str:
    """``url`` with its last segment percent-encoded for transport."""
    scheme = urllib.parse.urlsplit(url).scheme.lower()
    if scheme not in _ALLOWED_SCHEMES:
        raise ValueError(f"unsupported URL scheme in {url!r}")
    head, _, last = url.rpartition("/")
    return f"{head}/{urllib.parse.quote(last, safe='')}"


def _check_id(sample_id: str) -> None:
    if not sample_id or "/" in sample_id or "\0" in sample_id or sample_id in (".", ".."):
        raise ValueError(f"sample id {sample_id!r} cannot name a file")


def fetch_file(sample_id: str, url: str, target: str, timeout: float) -> int:
    """Copy ``url`` to ``target`` unless a non-empty file is there; return its size."""
    _check_id(sample_id)
    files, target = _located(target)
    if size := _size(files, target):
        return size
    files.create_dir(target.rpartition("/")[0], recursive=True)
    temporary = f"{target}.{uuid.uuid4().hex}.part"
    try:
        with urllib.request.urlopen(_request_url(url), timeout=timeout) as response, \
                files.open_output_stream(temporary) as out:
            shutil.copyfileobj(response, out, _CHUNK)
            # A dropped connection ends the copy without an error.
            announced = response.headers.get("Content-Length")
            if announced is not None and out.tell() != int(announced):
                raise OSError(f"{url!r} sent {out.tell()} of {announced} bytes")
        files.move(temporary, target)
    except BaseException:
        if files.get_file_info(temporary).type == fs.FileType.File:
            files.delete_file(temporary)
        raise
    return _size(files, target)


def fetch_genomes(pending: DataFrame, status_path: str, root: str | None = None,
                  partitions: int | None = None, timeout: float = 600.0,
                  downloads_per_task: int = 4) -> DataFrame:
    """Download every pending file and return one status row per copied file.

    ``pending`` has ``sample_accession``, ``url`` and ``local_path``; relative
    local paths are taken below ``root``. The downloads run once, while the
    status rows are written to ``status_path``; a failed download fails the job.
    Each task keeps ``downloads_per_task`` downloads in flight, as they wait on
    the network rather than the CPU.
    """
    spark = pending.sparkSession
    tasks = partitions or default_parallelism(spark)

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            jobs = list(zip(batch[KEY], batch["url"], batch["local_path"]))
            with ThreadPoolExecutor(max_workers=max(1, downloads_per_task)) as pool:
                lengths = list(pool.map(
                    lambda job: fetch_file(job[0], job[1], resolve(job[2], root), timeout), jobs))
            yield pd.DataFrame({KEY: batch[KEY], "local_path": batch["local_path"],
                                "length": pd.Series(lengths, dtype="int64")})

    statuses = (pending.select(KEY, "url", "local_path").repartition(tasks)
                .mapInPandas(fetch_batches, FETCH_SCHEMA))
    statuses.write.parquet(status_path)
    return spark.read.schema(FETCH_SCHEMA).parquet(status_path)


def file_md5(path: str) -> tuple[int, str]:
    """Size and lower-case hex MD5 of a file, read in chunks."""
    digest, size = hashlib.md5(), 0
    files, path = _located(path)
    with files.open_input_stream(path, compression=None) as stored:
        while chunk := stored.read(_CHUNK):
            digest.update(chunk)
            size += len(chunk)
    return size, digest.hexdigest()


def checksum_files(manifest: DataFrame, status_path: str, root: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """MD5 of the file at each manifest row's ``local_path``, hashed as stored.

    Files are streamed through the hash in chunks, so their size does not
    matter. An empty file gets a NULL md5; a missing one fails the job, since it
    may lie on another machine. The result is written to ``status_path`` and read
    back.
    """
    spark = manifest.sparkSession
    tasks = partitions or default_parallelism(spark)

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests = [], []
            for path in batch["local_path"]:
                size, digest = file_md5(resolve(path, root))
                sizes.append(size)
                digests.append(digest if size else None)
            yield pd.DataFrame({KEY: batch[KEY], "local_path": batch["local_path"],
                                "length": pd.Series(sizes, dtype="Int64"), "md5": digests})

    sums = (manifest.select(KEY, "local_path").repartition(tasks)
            .mapInPandas(hash_batches, CHECKSUM_SCHEMA))
    sums.write.parquet(status_path)
    return spark.read.schema(CHECKSUM_SCHEMA).parquet(status_path)
