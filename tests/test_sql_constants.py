"""Each operator with equivalent SQL agrees with it on the smallest tables."""

import pytest

from warehouse_examples import duckdb_rows, multiset
from genomeframe import jobs
from genomeframe.operators import curation, joins, profiling, registry, reports, samples, species

CASES = {
    "sample_wide_table": (jobs.sample_wide_table, joins.SAMPLE_WIDE_TABLE_SQL),
    "left_join_suffixed": (jobs.left_join_suffixed, joins.LEFT_JOIN_SUFFIXED_SQL),
    "species_counts": (jobs.species_counts, joins.with_wide_table(reports.SPECIES_COUNTS_SQL)),
    "taxon_counts": (jobs.taxon_counts, joins.with_wide_table(reports.TAXON_COUNTS_SQL)),
    "genus_counts": (jobs.genus_counts, joins.with_wide_table(reports.GENUS_COUNTS_SQL)),
    "sample_counts_per_species": (jobs.sample_counts_per_species,
                                  joins.with_wide_table(reports.SAMPLE_COUNTS_PER_SPECIES_SQL)),
    "taxon_counts_all_tables": (jobs.taxon_counts_all_tables,
                                joins.with_wide_table(reports.TAXON_COUNTS_ALL_TABLES_SQL)),
    "curated_species_counts": (jobs.curated_species_counts,
                               joins.with_wide_table(reports.CURATED_SPECIES_COUNTS_SQL)),
    "distinct_sample_runs": (jobs.distinct_sample_runs, curation.DISTINCT_SAMPLE_RUNS_SQL),
    "stats_scaffold": (jobs.stats_scaffold, curation.STATS_SCAFFOLD_SQL),
    "sample_summary": (jobs.sample_summary, samples.SAMPLE_SUMMARY_SQL),
    "representative_genomes": (jobs.representative_genomes, samples.REPRESENTATIVE_GENOMES_SQL),
    "species_timeline": (jobs.species_timeline, species.SPECIES_TIMELINE_SQL),
    "implausible_lengths": (jobs.implausible_lengths, species.IMPLAUSIBLE_LENGTHS_SQL),
    "harmonise_species": (jobs.harmonise_species, species.CLEAN_SPECIES_NAMES_SQL),
    "source_key_profile": (jobs.source_key_profile, profiling.SOURCE_KEY_PROFILE_SQL),
    "orphan_source_rows": (jobs.orphan_source_rows, profiling.ORPHAN_SOURCE_ROWS_SQL),
    "sample_fan_out": (jobs.sample_fan_out, profiling.SAMPLE_FAN_OUT_SQL),
    "wide_row_count": (jobs.wide_row_count, joins.with_wide_table(
        "SELECT COUNT(*) AS rows FROM atb_tables")),
    "hot_join_keys": (jobs.hot_join_keys, profiling.HOT_JOIN_KEYS_SQL),
    "accession_check": (jobs.accession_check, registry.ACCESSION_CHECK_SQL),
    "assembly_manifest": (jobs.assembly_manifest,
                          registry.assembly_manifest_sql(jobs.ASSEMBLY_BASE_URL)),
    "pending_genomes": (jobs.pending_genomes, registry.pending_genomes_sql(jobs.ASSEMBLY_BASE_URL)),
    "genome_md5": (jobs.genome_md5, registry.GENOME_MD5_SQL),
    "genome_upsert": (jobs.genome_upsert, registry.genome_upsert_sql()),
    "verify_genome_checksums": (jobs.verify_genome_checksums, registry.VERIFY_GENOME_CHECKSUMS_SQL),
    "orphan_genome_files": (jobs.orphan_genome_files, registry.ORPHAN_GENOME_FILES_SQL),
    "request_status": (jobs.request_status, registry.REQUEST_STATUS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, data_dir, name):
    job, sql = CASES[name]
    folder = data_dir / "sf0.001"
    got = multiset(job(spark, str(folder)).collect())
    assert got == multiset(duckdb_rows(folder, sql))
