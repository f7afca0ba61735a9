"""Warehouse tables: Parquet tables of one catalog database.

Every version of a table is written to a folder of its own below the
database's location, and the catalog table is then pointed at the finished
folder. The swap is a catalog update, not a file move, so it costs the same
for a kilobyte and for a hundred terabytes, also on object stores where a
rename is a copy. A failed write leaves the previous version in place and
readable, and a frame may read the very table it replaces. With an unchanged
schema the swap is one ``ALTER TABLE ... SET LOCATION``; a new schema
re-creates the table definition (two catalog calls, one writer per table).

Tables are external, so dropping a table definition never deletes data. A
previous version is deleted only when this ``Warehouse`` object wrote it
itself in the same run (say a build followed by a curation); versions left by
earlier runs stay on storage for their owner to remove.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genomeframe.functions.columns import quoted
from genomeframe.sinks.folders import (folder_exists, make_folder, matching_names, move_folder,
                                       remove_folder)

log = logging.getLogger(__name__)

# Schema of the frame a scan of an absent table returns when allowed.
MISSING_TABLE_SCHEMA = "sample_accession string, run_accession string"


class TableNotFound(LookupError):
    """A warehouse table that was asked for does not exist."""


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Warehouse:
    """The warehouse: one catalog database whose tables are stored as Parquet."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if location:
            statement += f" LOCATION {_sql_string(location)}"
        spark.sql(statement)
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        self._written: set[str] = set()

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def tables(self) -> list[str]:
        """Names of the stored tables; temporary views are not warehouse tables."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database)
                      if not t.isTemporary)

    def read(self, name: str, allow_missing: bool = False,
             missing_schema: str = MISSING_TABLE_SCHEMA) -> DataFrame:
        """Every row and column of a stored table, as stored.

        An absent table raises :class:`TableNotFound`, or with ``allow_missing``
        gives an empty frame with ``missing_schema``.
        """
        if self.exists(name):
            self.spark.catalog.refreshTable(self.qualified(name))
            return self.spark.table(self.qualified(name))
        if allow_missing:
            return self.spark.createDataFrame([], missing_schema)
        raise TableNotFound(f"table {self.database}.{name} does not exist")

    def table_location(self, name: str) -> str | None:
        """The folder a stored table reads from, or None when it is absent."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        return None

    def _new_version(self, name: str) -> str:
        return f"{self.location}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def _remove_own(self, path: str | None) -> None:
        """Delete a folder this object wrote in this run; leave anything else."""
        if path is None or path not in self._written:
            return
        self._written.discard(path)
        try:
            remove_folder(self.spark, path)
        except Exception as error:
            log.warning("could not remove superseded version %s: %s", path, error)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name``, replacing any previous contents and schema."""
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store several tables, replacing them only once all are completely written."""
        targets = {name: self._new_version(name) for name in tables}
        self._written.update(targets.values())
        try:
            for name, df in tables.items():
                df.write.parquet(targets[name])
        except Exception:
            for target in targets.values():
                self._remove_own(target)
            raise
        return {name: self._switch(name, df.schema, targets[name]) for name, df in tables.items()}

    def _switch(self, name: str, schema: StructType, target: str) -> DataFrame:
        """Let table ``name`` read the finished folder ``target``."""
        previous = self.table_location(name)
        table = self.qualified(name)
        if previous is not None:
            for batch in matching_names(self.spark, f"{previous}/batch-*"):
                make_folder(self.spark, self._batch_mark(name, batch))
        if previous is not None and _columns(self.read(name).schema) == _columns(schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_string(target)}")
        else:
            if self.exists(name):
                kind = "VIEW" if previous is None else "TABLE"
                self.spark.sql(f"DROP {kind} {table}")
            self.spark.catalog.createTable(table, path=target, source="parquet",
                                           schema=schema, recursiveFileLookup="true")
        self._remove_own(self._normal(previous))
        log.info("table %s.%s now reads %s", self.database, name, target)
        return self.read(name)

    def _normal(self, location: str | None) -> str | None:
        """``location`` as this object recorded it, if it wrote it."""
        if location is None:
            return None
        for path in self._written:
            if location.rstrip("/").endswith(path.split(":", 1)[-1].rstrip("/")):
                return path
        return None

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to table ``name``, creating it when absent."""
        if not self.exists(name):
            self.replace(name, df)
            return
        df.write.format("parquet").mode("append").saveAsTable(self.qualified(name))

    def _batch_mark(self, name: str, batch: str) -> str:
        """An empty folder that tells, beside all versions of a table, that it had a batch."""
        return f"{self.location}/{name}/_batches/{batch}"

    def add_batch(self, name: str, df: DataFrame, batch: str) -> None:
        """Add the rows of ``df`` to the existing table ``name`` as the batch ``batch``.

        Readers see the whole batch or none of it, and a batch that the table has
        already adds nothing, so a stream may repeat it after a restart, also when the
        table was replaced in between.
        """
        location = self.table_location(name)
        if location is None:
            raise TableNotFound(f"table {self.database}.{name} does not exist")
        folder = f"{location}/batch-{batch}"
        if (folder_exists(self.spark, folder)
                or folder_exists(self.spark, self._batch_mark(name, f"batch-{batch}"))):
            return
        pending = f"{location}/_pending-{uuid.uuid4().hex}"
        df.write.parquet(pending)
        move_folder(self.spark, pending, folder)

    def drop(self, name: str) -> None:
        """Remove table ``name``; its files go too only if this object wrote them."""
        previous = self._normal(self.table_location(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self._remove_own(previous)

    def shape(self, name: str) -> tuple[int, int]:
        """Rows and columns of a stored table."""
        table = self.read(name)
        return table.count(), len(table.columns)
