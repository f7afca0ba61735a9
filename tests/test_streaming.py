"""Streams over two input files with a stop in between equal the batch results."""

import uuid

from warehouse_examples import SOURCES, brute_force_wide, make_sources, multiset
from genomeframe.operators.curation import distinct_sample_runs
from genomeframe.operators.joins import sample_wide_table
from genomeframe.operators.reports import species_counts_from_sources
from genomeframe.sinks.buckets import BUCKET, bucket_of, kept_in_buckets
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.schemas import SCHEMAS
from genomeframe.streaming import warehouse as streams

ASSEMBLY_SCHEMA = "sample_accession string, status string"


def write_part(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_wide_rows_stream_survives_a_restart(spark, scratch):
    sources = make_sources(spark)
    static = {n: sources[n] for n in ("assembly_stats", "checkm2", "run", "sylph")}
    rows = SOURCES["assembly"][1]
    inbox, ckpt = str(scratch / "in"), str(scratch / "ckpt")
    warehouse = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))
    write_part(spark, rows[:3], ASSEMBLY_SCHEMA, inbox)
    stream = spark.readStream.schema(ASSEMBLY_SCHEMA).parquet(inbox)
    streams.append_wide_rows(stream, static, warehouse, ckpt).awaitTermination()
    write_part(spark, rows[3:], ASSEMBLY_SCHEMA, inbox)
    stream = spark.readStream.schema(ASSEMBLY_SCHEMA).parquet(inbox)
    streams.append_wide_rows(stream, static, warehouse, ckpt).awaitTermination()
    streams.append_wide_rows(stream, static, warehouse, ckpt).awaitTermination()
    back = warehouse.read("atb_tables")
    assert back.schema == sample_wide_table(sources).schema
    assert multiset(back.collect()) == multiset(brute_force_wide())
    # Another checkpoint reads everything again and overwrites nothing.
    streams.append_wide_rows(stream, static, warehouse, ckpt + "-2").awaitTermination()
    assert warehouse.read("atb_tables").count() == 2 * len(brute_force_wide())


def test_repeated_batch_adds_nothing(spark, scratch):
    warehouse = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))
    rows = spark.range(3)
    warehouse.replace("numbers", rows)
    for batch in ("a-0", "a-0", "a-1"):
        warehouse.add_batch("numbers", rows, batch)
    assert warehouse.read("numbers").count() == 9
    for _ in range(2):
        warehouse.replace("numbers", warehouse.read("numbers"))
    warehouse.add_batch("numbers", rows, "a-1")
    assert warehouse.read("numbers").count() == 9
    warehouse.add_batch("numbers", rows, "a-2")
    assert warehouse.read("numbers").count() == 12


def test_a_filter_on_buckets_reads_only_their_files(spark):
    rows = spark.createDataFrame([(f"S{i}", i) for i in range(500)] + [(None, -1)],
                                 "sample_accession string, n int")
    stored = kept_in_buckets(rows, "sample_accession", 16)
    own = stored.where(stored[BUCKET] == bucket_of("sample_accession", 16))
    assert multiset(own.drop(BUCKET).collect()) == multiset(rows.collect())
    plan = stored.where(stored[BUCKET].isin([3]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(__bucket" in plan
    assert kept_in_buckets(rows.limit(0), "sample_accession").count() == 0


def test_species_counts_stream_does_not_double_count(spark, scratch):
    sources = make_sources(spark)
    static = {n: sources[n] for n in ("assembly_stats", "checkm2", "run", "sylph")}
    rows = SOURCES["assembly"][1]
    inbox, ckpt = str(scratch / "in"), str(scratch / "ckpt")
    warehouse = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))
    for part in (rows[:2], rows[2:4], rows[4:]):
        write_part(spark, part, ASSEMBLY_SCHEMA, inbox)
        stream = spark.readStream.schema(ASSEMBLY_SCHEMA).parquet(inbox)
        streams.maintain_species_counts(stream, static, warehouse, ckpt).awaitTermination()
    expected = species_counts_from_sources(sources).collect()
    assert multiset(warehouse.read("species_counts").collect()) == multiset(expected)


def test_new_pairs_are_emitted_once(spark, scratch):
    schema = SCHEMAS["run"].simpleString()[len("struct<"):-1].replace(":", " ")
    base = [("S1", "R1", "ILLUMINA", "m", 1, 2, None), ("S1", "R1", "illumina", "m", 1, 2, None),
            (None, "R9", None, None, None, None, None), (None, None, None, None, None, None, None)]
    later = [("S1", "R1", "ILLUMINA", "m", 1, 2, None), ("S2", "R2", None, None, 1, 1, None),
             (None, "R9", None, None, None, None, None)]
    inbox, ckpt = str(scratch / "in"), str(scratch / "ckpt")
    warehouse = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))
    for part in (base, later):
        write_part(spark, part, schema, inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        streams.append_new_sample_runs(stream, warehouse, ckpt).awaitTermination()
    got = warehouse.read("nf_stats").select("sample_accession", "run_accession").collect()
    everything = spark.createDataFrame(base + later, schema)
    assert multiset(got) == multiset(distinct_sample_runs(everything).collect())
    assert len(got) == 4


def test_registration_stream_across_a_restart_equals_one_registration(spark, scratch):
    from genomeframe.plans.registry import (compact_registry, current_registry,
                                            ensure_registry, register_genomes)
    from genomeframe.sinks.warehouse import Warehouse
    from genomeframe.streaming.registry import register_stream
    from test_registry import make_store

    local, base = make_store(scratch)
    schema = "request_id bigint, sample_accession string"
    parts = [[(1, "SAMN1"), (2, "SAMN2"), (3, "ERR1")],
             [(4, "SAMN3"), (5, "SAMN2"), (4, "SAMN3"), (6, None)]]
    streamed = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "wh1"))
    ensure_registry(streamed)
    inbox = str(scratch / "requests")
    for part in parts:
        write_part(spark, part, schema, inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        register_stream(stream, streamed, base, str(scratch / "runs"), str(scratch / "ckpt"),
                        root=str(scratch)).awaitTermination()
    once = Warehouse(spark, f"once_{uuid.uuid4().hex[:8]}", str(scratch / "wh2"))
    everything = spark.createDataFrame(parts[0] + parts[1], schema)
    expected = register_genomes(once, everything, base, str(scratch / "run"),
                                root=str(scratch)).registry.collect()
    assert multiset(current_registry(streamed).collect()) == multiset(expected)
    assert multiset(compact_registry(streamed).collect()) == multiset(expected)
    assert not streamed.exists("genomes_log") and len(expected) == 3


def test_wide_rows_over_several_bounded_batches(spark, scratch):
    sources = make_sources(spark)
    static = {n: sources[n] for n in ("assembly_stats", "checkm2", "run", "sylph")}
    rows = SOURCES["assembly"][1]
    inbox, ckpt = str(scratch / "in"), str(scratch / "ckpt")
    warehouse = Warehouse(spark, f"stream_{uuid.uuid4().hex[:8]}", str(scratch / "warehouse"))
    for part in (rows[:2], rows[2:4], rows[4:]):
        write_part(spark, part, ASSEMBLY_SCHEMA, inbox)
    stream = (spark.readStream.schema(ASSEMBLY_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(inbox))
    query = streams.append_wide_rows(stream, static, warehouse, ckpt)
    query.awaitTermination()
    assert len(list((scratch / "warehouse").glob("atb_tables/*/batch-*"))) == 3
    assert multiset(warehouse.read("atb_tables").collect()) == multiset(brute_force_wide())
