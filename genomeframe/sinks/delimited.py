"""Delimited exports: headed CSV and TSV, plain or gzip-compressed.

The dialect keeps values intact: fields holding the separator, a quote or a
line break are quoted with embedded quotes doubled, leading and trailing
white space is kept, NULL is an empty field and timestamps keep their
microseconds. A table export is a folder of part files written in parallel,
each with the header; a report (a small, ordered result) is one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genomeframe.sinks.folders import sibling, switch_folder

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# Unquoted empty fields are NULL and quoted ones are empty strings. A reader keeps
# them apart only if NULL has a spelling of its own; no export contains this one.
NULL_ON_READ = "\u0001null\u0001"


class ExportRefused(ValueError):
    """The table asked for is not on the export allow-list."""


# Tables the export entry point accepts by name.
EXPORTABLE_TABLES = ("atb_tables", "nf_stats")


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None,
                    single_file: bool = False) -> str:
    """Write ``df`` as headed delimited text at ``path`` and return ``path``.

    ``single_file`` funnels the rows through one writer task, which keeps an
    ordered frame in order; use it for reports, not for large tables. The
    export takes its place only when it is complete; an earlier one is kept beside it.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.options(**CSV_DIALECT).option("sep", sep)
    if compression:
        writer = writer.option("compression", compression)
    written = sibling(path, "new")
    writer.csv(written)
    switch_folder(df.sparkSession, written, path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",") -> DataFrame:
    """Read back an export written by :func:`write_delimited` (gzip included)."""
    return (spark.read.options(**CSV_DIALECT).option("sep", sep)
            .option("nullValue", NULL_ON_READ).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def check_exportable(table: str | None, allowed: tuple[str, ...] = EXPORTABLE_TABLES) -> str:
    """The table name if it is on the allow-list, else :class:`ExportRefused`."""
    if table not in allowed:
        raise ExportRefused(f"table must be one of {', '.join(allowed)}; got {table!r}")
    return table
