"""Spark session settings and the shared work folder used by every job.

Jobs never write to machine-local temporary folders on a cluster. Intermediate
tables, stream checkpoints and job outputs go below the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; the caller may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "false",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20,
                min_partitions: int = 8) -> dict[str, str]:
    """Partition settings for jobs reading ``input_bytes`` of source data.

    Scans split files into ``partition_bytes`` pieces; the first shuffle gets
    one partition per piece, and adaptive execution merges small ones back to
    the same size and splits join partitions that grow past four times it.
    Every task then holds a few hundred megabytes, which fits an executor
    core's memory share with room to spare, whatever the total size.
    """
    partitions = max(min_partitions, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "genomeframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir``). When it is unset and the
    session runs in local mode, a fresh temporary folder is created and set as
    the checkpoint folder; on a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(configured)
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) leave
            # checkpoint folders to their server.
            pass
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="genomeframe-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def default_parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle partition count where the
    session has no local SparkContext (Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """The rows computed once and stored below the shared folder.

    Later steps then agree on them, and a lost executor costs no recomputation.
    The table reads back with a plan of its own, free of how it came about.
    """
    path = run_dir(df.sparkSession, "kept")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_file(path: str) -> bool:
    """True when ``path`` names a single local file rather than a folder."""
    if "://" in path and not path.startswith("file:"):
        return False
    return os.path.isfile(local_path(path))
