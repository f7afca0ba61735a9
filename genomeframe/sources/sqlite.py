"""Reading a SQLite table into Spark through a Python data source.

Collection releases ship as one SQLite file. No JDBC driver is needed: each
task opens the file read-only with Python's ``sqlite3`` and reads one range of
the table's ``rowid``, so a large table is read in parallel. Tables without a
``rowid`` (``WITHOUT ROWID`` tables and views) are read by one task. Every
executor must see the file, as on a shared file system.

Columns take the Spark type of their declared SQLite type. SQLite lets a
column hold any type, so every column of a batch is checked against its type and a
mismatch fails the read with the table, column and value named.
"""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BinaryType, BooleanType, DataType, DateType, DoubleType, LongType,
                               StringType, StructField, StructType, TimestampType)

DEFAULT_PARTITIONS = 8
ROWS_PER_BATCH = 10_000


class SQLiteTypeError(ValueError):
    """A stored value whose type contradicts its column's declared type."""


def spark_type(declared: str) -> DataType:
    """Spark type for a declared SQLite column type, by SQLite's affinity rules."""
    text = (declared or "").upper()
    if "INT" in text:
        return LongType()
    # SQLite has no date type: dates and times are stored as text.
    if any(part in text for part in ("CHAR", "CLOB", "TEXT", "DATE", "TIME")):
        return StringType()
    if "BLOB" in text or not text:
        return BinaryType()
    if "BOOL" in text:
        return BooleanType()
    if "REAL" in text or "FLOA" in text or "DOUB" in text:
        return DoubleType()
    return DoubleType()


def _ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def table_schema(path: str, table: str) -> StructType:
    with _connect(path) as connection:
        columns = connection.execute(f"PRAGMA table_info({_ident(table)})").fetchall()
    if not columns:
        raise ValueError(f"table {table!r} not found in {path}")
    return StructType([StructField(c[1], spark_type(c[2]), True) for c in columns])


class RowidRange(InputPartition):
    """Rows with ``low <= rowid <= high``; both None means the whole table."""

    def __init__(self, low: int | None, high: int | None):
        self.low = low
        self.high = high


# Python types that a value stored in a column of each Spark type may have.
_STORED_TYPES = {LongType: {int}, DoubleType: {int, float}, StringType: {str}, BinaryType: {bytes},
                 BooleanType: {int}, DateType: {str}, TimestampType: {str}}
_ARROW_TYPES = {LongType: pa.int64(), DoubleType: pa.float64(), StringType: pa.string(),
                BinaryType: pa.binary(), BooleanType: pa.bool_(), DateType: pa.date32(),
                TimestampType: pa.timestamp("us")}


def _converted(values: Sequence, data_type: DataType) -> pa.Array:
    """A column of stored values as Arrow array; raises when one doesn't fit."""
    kind = type(data_type)
    if kind not in _STORED_TYPES:
        raise TypeError(f"unsupported column type {data_type}")
    if not set(map(type, values)) <= _STORED_TYPES[kind] | {type(None)}:
        raise ValueError("a value of another type")
    if kind is BooleanType:
        if not set(values) <= {0, 1, None}:
            raise ValueError("a value other than 0 and 1")
        return pa.array([None if v is None else v == 1 for v in values], pa.bool_())
    if kind in (DateType, TimestampType):
        column = pa.array(values, pa.string()).cast(_ARROW_TYPES[kind])
        return pc.assume_timezone(column, "UTC") if kind is TimestampType else column
    return pa.array(values, _ARROW_TYPES[kind])


def _column(values: Sequence, field: StructField, table: str) -> pa.Array:
    try:
        return _converted(values, field.dataType)
    except (ValueError, OverflowError):
        for value in values:
            try:
                _converted([value], field.dataType)
            except (ValueError, OverflowError):
                raise SQLiteTypeError(
                    f"{table}.{field.name}: stored {type(value).__name__} value {str(value)[:40]!r} "
                    f"doesn't fit, it contradicts the column type {field.dataType.simpleString()}") from None
        raise


def _row_number(names: list[str]) -> str | None:
    """A name for SQLite's own row number that no column hides, if one is left."""
    taken = {name.lower() for name in names}
    return next((name for name in ("rowid", "_rowid_", "oid") if name not in taken), None)


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        # Spark passes option names in lower case.
        options = {key.lower(): value for key, value in options.items()}
        self.path = options["path"]
        self.table = options["table"]
        self.partition_count = int(options.get("numpartitions", DEFAULT_PARTITIONS))
        self.schema = schema
        columns = table_schema(self.path, self.table).fieldNames()
        self.row_number = _row_number(columns)

    def partitions(self) -> list[InputPartition]:
        if self.row_number is None:
            return [RowidRange(None, None)]
        table = _ident(self.table)
        with _connect(self.path) as connection:
            try:
                # Asked for both at once, SQLite reads the whole table; each alone it looks up.
                low, high = connection.execute(
                    f"SELECT (SELECT min({self.row_number}) FROM {table}), "
                    f"(SELECT max({self.row_number}) FROM {table})").fetchone()
            except sqlite3.OperationalError:
                return [RowidRange(None, None)]
        if low is None:
            return [RowidRange(None, None)]
        step = max(1, math.ceil((high - low + 1) / self.partition_count))
        return [RowidRange(start, min(start + step - 1, high))
                for start in range(low, high + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[pa.RecordBatch]:
        names = self.schema.fieldNames()
        query = f"SELECT {', '.join(map(_ident, names))} FROM {_ident(self.table)}"
        arguments: tuple = ()
        if partition.low is not None:
            query += f" WHERE {self.row_number} BETWEEN ? AND ?"
            arguments = (partition.low, partition.high)
        with _connect(self.path) as connection:
            cursor = connection.execute(query, arguments)
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                yield pa.RecordBatch.from_arrays(
                    [_column(values, field, self.table)
                     for values, field in zip(zip(*rows), self.schema.fields)], names=names)


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite").option("path", ...).option("table", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        return table_schema(self.options["path"], self.options["table"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteReader(dict(self.options), schema)


def read_sqlite(spark: SparkSession, path: str, table: str,
                partitions: int = DEFAULT_PARTITIONS, schema: StructType | str | None = None
                ) -> DataFrame:
    """Every row and column of ``table`` in the SQLite file at ``path``.

    Date and time columns are read as the text stored, or as dates and timestamps
    where ``schema`` says so; times are taken as UTC. Dates stored as numbers need a
    numeric type there.
    """
    spark.dataSource.register(SQLiteDataSource)
    reader = spark.read.format("sqlite").option("path", path).option("table", table) \
        .option("numPartitions", str(partitions))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
