"""Plan shape: scans read only what they need and the reports stay in the JVM."""

from genomeframe import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_files_never_read_contents(spark, data_dir):
    plan = plan_text(jobs.pending_genomes(spark, str(data_dir / "sf0.001")))
    scans = [line for line in plan.splitlines() if "genome_files" in line and "FileScan" in line]
    assert scans and all("content" not in line for line in scans)


def test_reports_have_no_python_operators(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for job in (jobs.sample_wide_table, jobs.taxon_counts, jobs.genus_counts,
                jobs.sample_counts_per_species, jobs.sample_fan_out, jobs.source_key_profile,
                jobs.genome_md5, jobs.verify_genome_checksums):
        plan = plan_text(job(spark, folder))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_species_report_reads_only_keys_and_species(spark, data_dir):
    from genomeframe.operators.reports import species_counts_from_sources
    from genomeframe.sources.tables import read_sources
    plan = plan_text(species_counts_from_sources(read_sources(spark, str(data_dir / "sf0.001"))))
    schemas = [line[line.index("ReadSchema"):] for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for schema in schemas:
        fields = schema.split("struct<", 1)[1].rstrip(">").split(",")
        assert {f.split(":")[0] for f in fields} <= {"sample_accession", "Species"}
