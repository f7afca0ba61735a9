import csv
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from warehouse_examples import SOURCES, brute_force_wide, make_sources, multiset
from genomeframe.operators import reports
from genomeframe.operators.fanout import wide_row_count
from genomeframe.operators.joins import sample_wide_table
from genomeframe.plans.reports import write_count_report, write_taxa_report


def random_sources(seed: int):
    """Source tables with keys drawn from a small pool (NULL included), so keys
    repeat on every side."""
    rng = random.Random(seed)
    keys = ["SAMN1", "SAMN2", "samn1", "SAMN1 ", None, "SAMN7"]
    species = ["Escherichia coli", "escherichia coli", "Salmonella enterica", None,
               "Salmonella enterica ", "Listeria"]

    def rows(n, make):
        return [make() for _ in range(rng.randint(0, n))]

    tables = {
        "assembly": ("sample_accession string, status string",
                     rows(6, lambda: (rng.choice(keys), rng.choice(["PASS", "pass", None])))),
        "assembly_stats": ("sample_accession string, total_length bigint, status string",
                           rows(5, lambda: (rng.choice(keys), rng.choice([None, 10, 20, 30, 40]),
                                            "pass"))),
        "checkm2": ("sample_accession string, completeness double, status string",
                    rows(4, lambda: (rng.choice(keys), 99.0, rng.choice(["high", None])))),
        "run": ("sample_accession string, run_accession string",
                rows(5, lambda: (rng.choice(keys), rng.choice(["R1", "R2", None])))),
        "sylph": ("sample_accession string, run_accession string, Species string",
                  rows(7, lambda: (rng.choice(keys), "R1", rng.choice(species)))),
    }
    return tables


def check_against_wide(spark, tables):
    sources = make_sources(spark, tables)
    wide = spark.createDataFrame(brute_force_wide(tables), sample_wide_table(sources).schema) \
        if tables["assembly"][1] else sample_wide_table(sources)
    pairs = [
        (reports.species_counts_from_sources(sources), reports.species_counts(wide)),
        (reports.genus_counts_from_sources(sources), reports.genus_counts(wide)),
        (reports.sample_counts_per_species_from_sources(sources),
         reports.sample_counts_per_species(wide)),
        (reports.taxon_counts_from_sources(sources, "STATUS_X", 2),
         reports.taxon_counts(wide, "STATUS_X", 2)),
        (reports.taxon_counts_from_sources(sources, "total_length"),
         reports.taxon_counts(wide, "total_length")),
        (reports.taxon_counts_from_sources(sources, "sample_accession"),
         reports.taxon_counts(wide, "sample_accession")),
    ]
    for factorized, direct in pairs:
        assert factorized.columns == direct.columns
        assert multiset(factorized.collect()) == multiset(direct.collect())
    assert wide_row_count(sources).first()["rows"] == len(brute_force_wide(tables))


def test_reports_from_sources_equal_reports_of_the_wide_table(spark):
    check_against_wide(spark, SOURCES)


@pytest.mark.parametrize("seed", range(6))
def test_reports_from_random_sources(spark, seed):
    tables = random_sources(seed)
    if not tables["assembly"][1] or not all(t[1] for t in tables.values()):
        tables = SOURCES
    check_against_wide(spark, tables)


def test_species_counts_on_hand_made_tables(spark):
    counts = dict(reports.species_counts_from_sources(make_sources(spark)).collect())
    wide = brute_force_wide()
    assert counts == dict(Counter(r[-1] for r in wide))
    assert sum(counts.values()) == len(wide)
    assert "Escherichia coli " in counts


def test_missing_taxon_column_gives_no_rows(spark):
    assert reports.taxon_counts_from_sources(make_sources(spark), "genus").count() == 0


def test_genus_is_text_before_first_space(spark):
    wide = spark.createDataFrame(
        [("a", "Salmonella enterica"), ("b", "salmonella enterica"), ("c", "Listeria"),
         ("d", None), ("e", "Listeria x"), ("f", " lead")],
        "sample_accession string, Species string")
    got = dict(reports.genus_counts(wide).collect())
    assert got == {"Salmonella": 1, "salmonella": 1, "Listeria": 1, None: 1,
                   "Listeria x": 1, "": 1}


def test_approx_samples_within_ten_percent(spark, data_dir):
    from genomeframe.sources.tables import read_sources
    sources = read_sources(spark, str(data_dir / "sf0.01"))
    approx = dict(reports.approx_samples_per_species_from_sources(sources).collect())
    exact = {r.species: r.samples
             for r in reports.sample_counts_per_species_from_sources(sources).collect()}
    assert approx.keys() == exact.keys()
    for species, count in exact.items():
        assert abs(approx[species] - count) <= math.ceil(0.1 * count)


def test_median_length_has_a_middle_rank(spark):
    tables = random_sources(3)
    tables["sylph"] = (tables["sylph"][0], [("SAMN1", "R1", "X"), ("SAMN2", "R1", "X"),
                                            (None, "R1", None)])
    tables["assembly"] = (tables["assembly"][0], [("SAMN1", "a"), ("SAMN2", "b"), (None, "c"),
                                                  ("SAMN7", "d")])
    sources = make_sources(spark, tables)
    wide = brute_force_wide(tables)
    result = {r.species: r for r in reports.genome_length_medians_from_sources(sources).collect()}
    groups = {}
    for row in wide:
        groups.setdefault(row[-1], []).append(row[2])
    assert result.keys() == groups.keys()
    for species, lengths in groups.items():
        known = sorted(v for v in lengths if v is not None)
        got = result[species]
        assert got.n_lengths == len(known)
        if not known:
            assert got.median_length is None
            continue
        ranks = [i + 1 for i, v in enumerate(known) if v == got.median_length]
        n = len(known)
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_species_report_file_is_ordered_with_header(spark, scratch):
    counts = reports.species_counts_from_sources(make_sources(spark))
    write_count_report(counts, "species", str(scratch / "reports"))
    [part] = (scratch / "reports" / "species_report.csv").glob("part-*.csv")
    with open(part, newline="") as handle:
        rows = list(csv.reader(handle))
    assert rows[0] == ["species", "count"]
    values = [int(r[1]) for r in rows[1:]]
    assert values == sorted(values, reverse=True) and sum(values) == len(brute_force_wide())


def test_empty_report_writes_header_only(spark, scratch):
    empty = spark.createDataFrame([], "species string, count bigint")
    write_count_report(empty, "species", str(scratch / "reports"))
    text = "".join(p.read_text() for p in (scratch / "reports" / "species_report.csv")
                   .glob("part-*.csv"))
    assert text.strip() == "species,count"


def test_taxa_report_picks_tables_by_column_ignoring_case(spark, scratch):
    sources = make_sources(spark)
    tables = {name: df for name, df in sources.items()}
    tables["temporary"] = spark.createDataFrame([("x",)], "SPECIES string")
    result = write_taxa_report(tables, str(scratch / "taxa.tsv"), min_count=2)
    got = {(r.table_name, r.taxon): r["count"] for r in result.collect()}
    assert ("sylph", "Escherichia coli") in got
    assert all(name in ("sylph",) for name, _ in got)
    assert all(c >= 2 for c in got.values())
    [part] = (scratch / "taxa.tsv").glob("part-*.csv")
    assert part.read_text().splitlines()[0] == "table_name\ttaxon\tcount"


def test_counts_sum_to_the_wide_row_count_on_odd_tables(spark, data_dir):
    from warehouse_examples import duckdb_rows
    from genomeframe.operators.fanout import WIDE_ROW_COUNT_SQL
    from genomeframe.operators.profiling import sample_fan_out
    from genomeframe.sources.tables import read_sources
    folder = data_dir / "odd"
    sources = read_sources(spark, str(folder))
    rows = wide_row_count(sources).first()["rows"]
    assert rows == duckdb_rows(folder, WIDE_ROW_COUNT_SQL)[0][0]
    sums = [
        reports.species_counts_from_sources(sources).agg(F.sum("count")).first()[0],
        reports.genus_counts_from_sources(sources).agg(F.sum("count")).first()[0],
        reports.sample_counts_per_species_from_sources(sources).agg(F.sum("rows")).first()[0],
        reports.taxon_counts_from_sources(sources, "run_accession").agg(F.sum("count")).first()[0],
        sample_fan_out(sources).agg(F.sum("wide_rows")).first()[0],
    ]
    assert sums == [rows] * len(sums)
