"""Releases taken over into the warehouse."""

import sqlite3
from datetime import datetime

import pytest

from genomeframe.operators.joins import sample_wide_table
from genomeframe.plans.release import apply_release, load_sqlite_release
from genomeframe.sinks.buckets import replace_keys, store_in_buckets
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.schemas import SCHEMAS, SOURCE_TABLES
from warehouse_examples import make_sources, multiset

TYPES = {"string": "TEXT", "double": "REAL", "bigint": "INTEGER", "timestamp": "TIMESTAMP"}


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, f"release_{scratch.name.replace('-', '_')}", str(scratch / "warehouse"))


def write_release(path, run_rows):
    with sqlite3.connect(path) as connection:
        for name in SOURCE_TABLES:
            columns = ", ".join(f'"{f.name}" {TYPES[f.dataType.simpleString()]}' for f in SCHEMAS[name].fields)
            connection.execute(f'CREATE TABLE "{name}" ({columns})')
        connection.executemany("INSERT INTO run VALUES (?, ?, 'ILLUMINA', NULL, ?, 7, ?)", run_rows)


def test_release_from_sqlite(warehouse, tmp_path):
    good, bad = str(tmp_path / "good.sqlite"), str(tmp_path / "bad.sqlite")
    rows = [("S1", "R1", 5, "2024-08-01 12:30:00.000123"), (None, None, None, None), (None, None, None, None)]
    write_release(good, rows)
    load_sqlite_release(warehouse, good)
    expected = [("S1", "R1", 5, datetime(2024, 8, 1, 12, 30, 0, 123)), (None,) * 4, (None,) * 4]

    def stored():
        return warehouse.read("run").select("sample_accession", "run_accession", "read_count", "first_public")

    assert multiset(stored().collect()) == multiset(expected)
    assert warehouse.tables() == sorted(SOURCE_TABLES) and warehouse.read("sylph").count() == 0
    for wrong in (("S2", "R2", "many", None), ("S2", "R2", 1, "1st of May"), ("S2", b"R2", 1, None),
                  ("S2", "R2", 1.5, None)):
        path = f"{bad}-{wrong[1]}-{wrong[2]}-{wrong[3]}"
        write_release(path, [wrong, *rows])
        with pytest.raises(Exception, match="doesn't fit"):
            load_sqlite_release(warehouse, path)
        assert multiset(stored().collect()) == multiset(expected)


def test_increment_replaces_its_samples_alone(spark, warehouse):
    sources = make_sources(spark)
    table = sample_wide_table(sources)
    store_in_buckets(warehouse, "atb_tables", table, "sample_accession", buckets=16)
    before = set(warehouse.read("atb_tables").inputFiles())
    increment = spark.createDataFrame([("SAMN1", "new"), ("SAMN7", "new"), (None, "lost")],
                                      sources["assembly"].schema)
    wanted = multiset(table.where("sample_accession IS NULL OR sample_accession <> 'SAMN1'").unionByName(
        sample_wide_table({**sources, "assembly": increment.where("sample_accession IS NOT NULL")})).collect())
    for _ in range(2):
        after = apply_release(warehouse, increment, sources)
        assert after.columns == table.columns and multiset(after.collect()) == wanted
    assert [r.status for r in warehouse.read("release_quarantine").collect()] == ["lost"]
    # Two keys touch two buckets at most; the files of all others are the same ones.
    kept = before & set(after.inputFiles())
    assert len(kept) >= len(before) - 2 > 0


def test_failed_update_leaves_the_table(spark, warehouse):
    rows = spark.createDataFrame([(i % 5, i) for i in range(20)], "key int, value int")
    store_in_buckets(warehouse, "numbers", rows, "key", buckets=4)
    broken = rows.where("key = 1").selectExpr("key", "CAST(raise_error('stopped') AS int) AS value")
    with pytest.raises(Exception, match="stopped"):
        replace_keys(warehouse, "numbers", rows.where("key = 1"), broken)
    assert warehouse.read("numbers").count() == 20
    assert replace_keys(warehouse, "numbers", rows.where("key = 1"), rows.limit(0)).count() == 16
    assert warehouse.replace("numbers", rows).count() == 20  # an ordinary table again
    with pytest.raises(ValueError, match="buckets"):
        replace_keys(warehouse, "numbers", rows, rows)
