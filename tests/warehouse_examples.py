"""Small hand-made source tables and comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def duckdb_rows(folder: Path, sql: str, tables=None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in folder.glob("*.parquet"):
        if tables is None or file.stem in tables:
            con.execute(f"CREATE VIEW \"{file.stem}\" AS SELECT * FROM read_parquet('{file}')")
    return con.execute(sql).fetchall()


# Small source tables, made up for the tests, with unmatched samples, duplicate
# runs, many-to-many fan-out, NULL keys on both sides and two name clashes.
SOURCES = {
    "assembly": ("sample_accession string, status string", [
        ("SAMN1", "ok"), ("SAMN2", "ok"), ("SAMN3", "ok"), ("SAMN4", "failed"),
        (None, "orphan"), ("SAMN1", "ok")]),
    "assembly_stats": ("sample_accession string, total_length bigint, status string", [
        ("SAMN1", 4800000, "pass"), ("SAMN2", 5100000, "pass"), ("SAMN9", 1, "pass"),
        (None, 7, "pass"), (None, 9, "fail")]),
    "checkm2": ("sample_accession string, completeness double, status string", [
        ("SAMN1", 99.5, "high"), ("SAMN3", 71.0, "low")]),
    "run": ("sample_accession string, run_accession string", [
        ("SAMN1", "R1"), ("SAMN1", "R2"), ("SAMN2", "R3"), ("SAMN2", "R3"), (None, "R9")]),
    "sylph": ("sample_accession string, run_accession string, Species string", [
        ("SAMN1", "R1", "Escherichia coli"), ("SAMN1", "R2", "Salmonella diarizonae"),
        ("SAMN2", "R3", "Escherichia coli"), ("SAMN3", None, "Sarcina perfringens"),
        ("SAMN2", "R3", "Escherichia coli "), ("SAMN2", "R3", None),
        (None, None, "Sarcina perfringens"), ("SAMN8", "R8", "Escherichia coli")]),
}


def make_sources(spark, tables=SOURCES):
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}


def brute_force_wide(tables=SOURCES):
    """The wide table by nested loops: NULL matches NULL, unmatched gives NULLs."""
    order = ["assembly", "assembly_stats", "checkm2", "run", "sylph"]
    rows = [list(r) for r in tables["assembly"][1]]
    for name in order[1:]:
        right = tables[name][1]
        width = len(right[0]) - 1
        out = []
        for row in rows:
            matches = [r[1:] for r in right if r[0] == row[0]]
            for m in matches or [(None,) * width]:
                out.append(row + list(m))
        rows = out
    return [tuple(r) for r in rows]
