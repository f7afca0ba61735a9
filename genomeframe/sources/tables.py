"""Reading the collection's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files)
and is read with its declared schema, so scans prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genomeframe.session import is_local_file
from genomeframe.sources.schemas import SCHEMAS, SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared schema (inferred for tables not declared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five per-sample source tables, keyed by name, in join order."""
    return {name: read_table(spark, folder, name) for name in SOURCE_TABLES}


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The streaming source lists a folder or a glob. A table stored as a single
    file becomes a glob that matches exactly that file.
    """
    if is_local_file(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# Files one micro-batch takes at most, so a backlog is worked off in bounded
# batches rather than one batch of everything.
DEFAULT_FILES_PER_TRIGGER = 64


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A table read as a stream of appended Parquet files, in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(folder, name)))
