"""The command line drives the plans end to end, starting from a SQLite release."""

import sqlite3
import uuid

import pytest

from warehouse_examples import SOURCES, brute_force_wide, multiset
from genomeframe.cli import main
from genomeframe.sinks.delimited import ExportRefused, read_delimited
from genomeframe.sinks.warehouse import Warehouse

_TYPES = {"string": "TEXT", "bigint": "INTEGER", "double": "REAL"}


def write_release(path):
    """A SQLite release holding the hand-made source tables."""
    with sqlite3.connect(path) as con:
        for name, (schema, rows) in SOURCES.items():
            fields = [f.strip().split(" ") for f in schema.split(",")]
            con.execute(f'CREATE TABLE "{name}" ('
                        + ", ".join(f'"{n}" {_TYPES[t]}' for n, t in fields) + ")")
            con.executemany(f'INSERT INTO "{name}" VALUES ({", ".join("?" for _ in fields)})', rows)


def test_build_curate_export_and_report(spark, scratch):
    release = scratch / "release.sqlite"
    write_release(release)
    database = f"cli_{uuid.uuid4().hex[:8]}"
    base = ["--database", database, "--location", str(scratch / "warehouse")]
    assert main(base + ["build", "--sqlite", str(release), "--csv", str(scratch / "atb.csv")]) == 0
    warehouse = Warehouse(spark, database)
    stored = warehouse.read("atb_tables")
    assert multiset(stored.collect()) == multiset(brute_force_wide())
    main(base + ["curate", "--rebuild-table"])
    assert warehouse.read("nf_stats").count() == 4
    curated = warehouse.read("atb_tables").collect()
    assert not any(r.Species in ("Salmonella diarizonae", "Sarcina perfringens") for r in curated)
    main(base + ["export", "--table", "nf_stats", "--output", str(scratch / "nf.csv"),
                 "--single-file"])
    assert len(list((scratch / "nf.csv").glob("part-*"))) == 1
    back = read_delimited(spark, str(scratch / "nf.csv"), warehouse.read("nf_stats").schema)
    assert back.count() == 4
    with pytest.raises(ExportRefused):
        main(base + ["export", "--table", "run", "--output", str(scratch / "run.csv")])
    main(base + ["report", "--taxon-level", "SPECIES", "--output", str(scratch / "taxa.tsv")])
    lines = "".join(p.read_text() for p in (scratch / "taxa.tsv").glob("part-*")).splitlines()
    assert lines[0] == "table_name\ttaxon\tcount"
    assert {line.split("\t")[0] for line in lines[1:]} == {"atb_tables"}
