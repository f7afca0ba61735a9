import gzip
import uuid

import pytest
from pyspark.sql import functions as F

from warehouse_examples import brute_force_wide, make_sources, multiset
from genomeframe.operators.curation import distinct_sample_runs, drop_species, stats_scaffold
from genomeframe.plans import warehouse as plans
from genomeframe.sinks.delimited import ExportRefused, read_delimited, write_delimited
from genomeframe.sinks.warehouse import TableNotFound, Warehouse


def fresh(spark, scratch) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))


def species_frame(spark):
    return spark.createDataFrame(
        [("a", "Salmonella diarizonae"), ("b", "Sarcina perfringens"), ("c", None),
         ("d", "salmonella diarizonae"), ("e", "Salmonella diarizonae "), ("f", "O'Brien x"),
         ("g", "Salmonella diarizonae "), ("a", "Salmonella diarizonae")],
        "sample_accession string, Species string")


def test_drop_species_default_list_keeps_nulls_and_variants(spark):
    kept = {r.sample_accession for r in drop_species(species_frame(spark)).collect()}
    assert kept == {"c", "d", "e", "f", "g"}


def test_drop_species_empty_list_and_apostrophe(spark):
    frame = species_frame(spark)
    assert drop_species(frame, []).count() == frame.count()
    kept = {r.sample_accession for r in drop_species(frame, ["O'Brien x"]).collect()}
    assert "f" not in kept and len(kept) == 6


def test_distinct_pairs_treat_null_as_equal(spark):
    run = spark.createDataFrame([("s", "r", 1), ("s", "r", 2), (None, "r", 1), (None, "r", 3),
                                 ("s", None, 1), (None, None, 1), (None, None, 2),
                                 ("S", "r", 1)],
                                "sample_accession string, run_accession string, x int")
    assert distinct_sample_runs(run).count() == 5


def test_stats_scaffold_of_empty_run_has_six_typed_columns(spark):
    run = spark.createDataFrame([], "sample_accession string, run_accession string")
    scaffold = stats_scaffold(run)
    assert scaffold.count() == 0
    assert [f.dataType.simpleString() for f in scaffold.schema.fields] == \
        ["string", "string", "double", "boolean", "string", "string"]


def test_replace_reads_the_table_it_replaces(spark, scratch):
    warehouse = fresh(spark, scratch)
    frame = spark.createDataFrame([("s", "r"), ("s", "r"), (None, None)],
                                  "sample_accession string, run_accession string")
    warehouse.replace("run", frame)
    replaced = warehouse.replace("run", warehouse.read("run").distinct())
    assert multiset(replaced.collect()) == multiset([("s", "r"), (None, None)])


def test_failed_write_keeps_the_old_table(spark, scratch):
    warehouse = fresh(spark, scratch)
    warehouse.replace("run", spark.createDataFrame([("s", "r")], "sample_accession string, "
                                                                 "run_accession string"))
    failing = warehouse.read("run").select(
        F.when(F.col("sample_accession") == "s", F.raise_error(F.lit("boom")))
        .otherwise(F.col("sample_accession")).alias("sample_accession"))
    with pytest.raises(Exception):
        warehouse.replace("run", failing)
    assert warehouse.read("run").collect()[0].sample_accession == "s"
    assert warehouse.tables() == ["run"]


def test_scan_of_missing_table(spark, scratch):
    warehouse = fresh(spark, scratch)
    with pytest.raises(TableNotFound):
        warehouse.read("run")
    empty = warehouse.read("run", allow_missing=True)
    assert empty.count() == 0 and empty.columns == ["sample_accession", "run_accession"]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    frame = spark.createDataFrame(
        [("a,b", ' x "q" ', "l1\nl2", None, 1.0e7), ("\ttab", "  ", "ü é", "", None)],
        "a string, b string, c string, d string, e double")
    for compression in (None, "gzip"):
        path = str(scratch / f"out-{compression}")
        write_delimited(frame, path, compression=compression)
        back = read_delimited(spark, path, frame.schema).collect()
        expected = [("a,b", ' x "q" ', "l1\nl2", None, 1.0e7), ("\ttab", "  ", "ü é", "", None)]
        assert multiset(back) == multiset(expected)
    parts = sorted((scratch / "out-gzip").glob("part-*.csv.gz"))
    assert parts and all(gzip.open(p, "rt").readline().startswith("a,b,c,d,e") for p in parts)


def test_export_refuses_other_tables(spark, scratch):
    warehouse = fresh(spark, scratch)
    with pytest.raises(ExportRefused):
        plans.export_table(warehouse, "run", str(scratch / "x.csv"))
    assert not (scratch / "x.csv").exists()


def test_build_then_curate_twice_is_stable(spark, scratch):
    warehouse = fresh(spark, scratch)
    result = plans.build_warehouse(warehouse, make_sources(spark), str(scratch / "atb.csv"))
    assert result.columns == 9 and warehouse.tables() == ["atb_tables", "run"]
    back = read_delimited(spark, result.gzip_path, result.table.schema)
    assert multiset(back.collect()) == multiset(result.table.collect())
    once = plans.curate_warehouse(warehouse, rebuild_table=True).collect()
    twice = plans.curate_warehouse(warehouse).collect()
    assert multiset(once) == multiset(twice)
    assert not any(r.Species in ("Salmonella diarizonae", "Sarcina perfringens") for r in once)
    assert warehouse.read("nf_stats").count() == 4


def test_second_build_replaces_tables_and_exports(spark, scratch):
    warehouse = fresh(spark, scratch)
    sources, path = make_sources(spark), str(scratch / "atb.csv")
    plans.build_warehouse(warehouse, sources, path)
    broken = {**sources, "assembly": sources["assembly"].withColumn(
        "status", F.raise_error(F.lit("made up for the test")).cast("string"))}
    with pytest.raises(Exception, match="made up"):
        plans.build_warehouse(warehouse, broken, path)
    table = warehouse.read("atb_tables")
    assert multiset(table.collect()) == multiset(brute_force_wide())
    assert multiset(read_delimited(spark, path, table.schema).collect()) == multiset(brute_force_wide())
    fewer = {**sources, "assembly": sources["assembly"].where("sample_accession = 'SAMN3'")}
    result = plans.build_warehouse(warehouse, fewer, path)
    assert result.rows == 1
    for export in (result.csv_path, result.gzip_path):
        assert read_delimited(spark, export, table.schema).count() == 1


def test_replace_points_the_table_at_a_new_version(spark, scratch):
    from pathlib import Path
    warehouse = fresh(spark, scratch)
    schema = "sample_accession string, run_accession string"
    warehouse.replace("run", spark.createDataFrame([("a", "r")], schema))
    first = warehouse.table_location("run")
    warehouse.replace("run", spark.createDataFrame([("b", "r"), ("c", "r")], schema))
    second = warehouse.table_location("run")
    assert first != second and warehouse.read("run").count() == 2
    assert not Path(first.split(":", 1)[-1]).exists()

    widened = warehouse.replace("run", spark.createDataFrame([("d", "r", 1)],
                                                             schema + ", n int"))
    assert widened.columns == ["sample_accession", "run_accession", "n"]

    other = Warehouse(spark, warehouse.database)
    kept = warehouse.table_location("run")
    other.replace("run", spark.createDataFrame([("e", "r", 2)], schema + ", n int"))
    assert Path(kept.split(":", 1)[-1]).exists()
    assert [r.sample_accession for r in other.read("run").collect()] == ["e"]


def test_append_and_drop_keep_foreign_files(spark, scratch):
    from pathlib import Path
    warehouse = fresh(spark, scratch)
    schema = "sample_accession string, md5 string"
    warehouse.append("log", spark.createDataFrame([("a", "1")], schema))
    warehouse.append("log", spark.createDataFrame([("b", "2"), ("a", "3")], schema))
    assert warehouse.read("log").count() == 3
    own = Path(warehouse.table_location("log").split(":", 1)[-1])
    warehouse.drop("log")
    assert not warehouse.exists("log") and not own.exists()

    warehouse.append("log", spark.createDataFrame([("c", "4")], schema))
    foreign = Path(warehouse.table_location("log").split(":", 1)[-1])
    Warehouse(spark, warehouse.database).drop("log")
    assert not warehouse.exists("log") and foreign.exists()


def test_csv_round_trip_property(spark, scratch):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(['"', ",", "\t", "\n", " ", "x", "é", " ", "'", "\\", "a b"])
    texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))
    rows = st.lists(st.tuples(texts, texts), min_size=1, max_size=10)
    counter = iter(range(10_000))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows)
    def agree(values):
        frame = spark.createDataFrame(values, "a string, b string")
        path = str(scratch / f"round-{next(counter)}")
        write_delimited(frame, path)
        back = read_delimited(spark, path, frame.schema).collect()
        # An empty string reads back as NULL, as it does from any headed CSV.
        expected = [tuple(row) for row in values]
        assert multiset(back) == multiset(expected)

    agree()
