"""Warehouse tables stored in buckets by a key, so that an update rewrites only the
buckets it touches.

Each version of such a table is a catalog table whose partitions are the buckets. A
new version takes over the folders of all buckets that an update leaves alone. The
table's own name is a view of its current version: readers see the old or the new one
whole, and a failed update changes nothing. Older versions stay readable under their own
names for their owner to drop.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genomeframe.functions.columns import col, quoted
from genomeframe.session import kept, run_dir
from genomeframe.sinks.warehouse import TableNotFound, Warehouse

BUCKET = "__bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(col(key)), F.lit(buckets)).alias(BUCKET)


def kept_in_buckets(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The rows stored below the shared folder with their bucket, a folder for each.

    A filter on the column ``BUCKET`` then reads only the folders it names.
    """
    path = run_dir(df.sparkSession, "buckets")
    rows = df.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", BUCKET)
    rows.write.partitionBy(BUCKET).parquet(path)
    return df.sparkSession.read.schema(StructType(rows.schema.fields)).parquet(path)


def _properties(warehouse: Warehouse, name: str) -> dict[str, str]:
    """The key, number of buckets and current version of a bucketed table."""
    if not warehouse.exists(name):
        raise TableNotFound(f"table {warehouse.database}.{name} does not exist")
    rows = warehouse.spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(name)}").collect()
    found = {row.key: row.value for row in rows}
    if "bucketed.version" not in found:
        raise ValueError(f"table {warehouse.database}.{name} is not stored in buckets")
    return found


def _folders(table: DataFrame) -> dict[int, str]:
    """The folder of each bucket that has rows."""
    matches = (re.match(rf"(.*/{BUCKET}=(\d+))/[^/]*$", file) for file in table.inputFiles())
    return {int(match[2]): match[1] for match in matches if match}


def _write(warehouse: Warehouse, name: str, rows: DataFrame) -> tuple[str, dict[int, str]]:
    """Store rows that have a bucket in a folder of their own."""
    version = f"{name}__{uuid.uuid4().hex[:12]}"
    path = f"{warehouse.location}/{name}/{version}"
    # Rows of a bucket are written together, but a heavy bucket by several tasks.
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    schema = StructType(rows.schema.fields)
    return version, _folders(warehouse.spark.read.schema(schema).parquet(path))


def _publish(warehouse: Warehouse, name: str, version: str, schema: StructType,
             folders: dict[int, str], key: str, buckets: int) -> DataFrame:
    """Make a version of the given buckets the current one."""
    spark, table = warehouse.spark, warehouse.qualified(version)
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, {BUCKET} BIGINT) USING parquet "
              f"PARTITIONED BY ({BUCKET}) LOCATION '{warehouse.location}/{name}/{version}'")
    if folders:
        parts = " ".join(f"PARTITION ({BUCKET}={number}) LOCATION '{folder}'"
                         for number, folder in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
    names = ", ".join(quoted(f.name) for f in schema.fields)
    if warehouse.exists(name) and warehouse.table_location(name) is not None:
        warehouse.drop(name)  # an ordinary table until now
    spark.sql(f"CREATE OR REPLACE VIEW {warehouse.qualified(name)} TBLPROPERTIES ("
              f"'bucketed.version' = '{version}', 'bucketed.key' = '{key}', "
              f"'bucketed.buckets' = '{buckets}') AS SELECT {names} FROM {table}")
    return warehouse.read(name)


def store_in_buckets(warehouse: Warehouse, name: str, df: DataFrame, key: str,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store ``df`` as table ``name`` in buckets by ``key``, replacing what stood there."""
    version, folders = _write(warehouse, name, df.withColumn(BUCKET, bucket_of(key, buckets)))
    return _publish(warehouse, name, version, df.schema, folders, key, buckets)


def replace_keys(warehouse: Warehouse, name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace the rows of the given keys by ``rows`` in a table stored in buckets.

    ``keys`` holds the table's key column. Stored rows whose key equals one of them go,
    ``rows`` are added, and all others stay, those without a key included. Only buckets
    that hold one of the keys are read and written. Applying it twice changes nothing
    more. ``rows`` must have no other keys than those.
    """
    stored = _properties(warehouse, name)
    key, buckets, version = stored["bucketed.key"], int(stored["bucketed.buckets"]), stored["bucketed.version"]
    keys = kept(keys.select(col(key)).where(col(key).isNotNull()).distinct())
    touched = [row[0] for row in keys.select(bucket_of(key, buckets)).distinct().collect()]
    current = warehouse.read(version)
    others = current.where(F.col(BUCKET).isin(touched)).join(keys, key, "left_anti")
    added = rows.withColumn(BUCKET, bucket_of(key, buckets))
    schema = StructType([field for field in current.schema.fields if field.name != BUCKET])
    new_version, written = _write(warehouse, name, others.select(current.columns).unionByName(added))
    untouched = {n: folder for n, folder in _folders(current).items() if n not in touched}
    return _publish(warehouse, name, new_version, schema, untouched | written, key, buckets)
