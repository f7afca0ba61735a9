"""Sequence typing against plain string search, and complexes against all pairs of types."""

import random

import pytest

from genomeframe.operators.typing import (AlleleIndex, clonal_complexes, filled_stats, genome_alleles,
                                          reverse_complement, sequence_types)

# Invented alleles of three loci.
ALLELES = {1: ("aroE", "ACGTTGCAAC"), 2: ("aroE", "ACGTTGCTAC"), 11: ("gyrB", "GGGTACCATTTA"),
           12: ("gyrB", "GGGTACGATTTA"), 21: ("recA", "TTTTTCTTTTGG")}
PROFILES = [(5, 1), (5, 11), (5, 21), (4, 2), (4, 11), (4, 21), (4, 21), (7, 1), (7, 11), (7, 21)]


def flipped(sequence):
    return reverse_complement(sequence.encode()).decode()


@pytest.fixture(scope="module")
def tables(spark):
    scheme = spark.createDataFrame([(i, *own) for i, own in ALLELES.items()],
                                   "allele_id bigint, locus string, sequence string")
    a, b, g, h, r = (sequence for _, sequence in ALLELES.values())
    contigs = [("S1", f"NNN{a}NN{g}"), ("S1", r), ("S1", None),
               ("S2", flipped(f"{b}C{g}T{r}").replace("GG", "gg")),
               ("S3", f"{a}NN{r}"), ("S4", f"{a}N{b}N{g}N{r}"), ("S5", f"{a}N{g[:-1]}C{r}"),
               ("S6", f"{a[:5]}"), ("S6", f"{a[5:]}N"), ("S7", ""), ("S8", "NNNN"), (None, a), ("S9", None)]
    contigs = spark.createDataFrame([(i, *own) for i, own in enumerate(contigs)],
                                    "contig_id bigint, sample_accession string, sequence string")
    return contigs, scheme, spark.createDataFrame(PROFILES, "st bigint, allele_id bigint")


@pytest.mark.parametrize("letters", [1 << 20, 12])
def test_types_of_genomes(tables, letters):
    contigs, scheme, profiles = tables
    genomes = genome_alleles(contigs, scheme, letters)
    found = {r.sample_accession: (r.mlst_st, r.mlst_alleles)
             for r in sequence_types(genomes, scheme, profiles).collect()}
    assert found == {
        "S1": ("5", "aroE:1,gyrB:11,recA:21"),
        "S2": ("4", "aroE:2,gyrB:11,recA:21"),  # other strand, some letters in lower case
        "S3": (None, "aroE:1,gyrB:-,recA:21"),
        "S4": (None, "aroE:1/2,gyrB:11,recA:21"),
        "S5": (None, "aroE:1,gyrB:-,recA:21"),  # an allele the scheme lacks
        **{s: (None, "aroE:-,gyrB:-,recA:-") for s in ("S6", "S7", "S8")}}
    content = {r.sample_accession: r.gc_content for r in genomes.collect()}
    assert content["S7"] is None and content["S8"] is None and content["S6"] == pytest.approx(0.5)


def test_stats_have_a_row_for_each_run(spark, tables):
    contigs, scheme, profiles = tables
    types = sequence_types(genome_alleles(contigs, scheme), scheme, profiles)
    run = spark.createDataFrame([("S1", "R1"), ("S1", "R1"), ("S1", "R2"), ("S0", None), (None, "R3")],
                                "sample_accession string, run_accession string")
    quality = spark.createDataFrame([("S1", True)], "sample_accession string, passed_qc boolean")
    rows = {tuple(r)[:2]: (r.passed_qc, r.mlst_st) for r in filled_stats(run, quality, types).collect()}
    assert rows == {("S1", "R1"): (True, "5"), ("S1", "R2"): (True, "5"), ("S0", None): (None, None),
                    (None, "R3"): (None, None)}


def test_search_in_long_sequences(monkeypatch):
    monkeypatch.setattr("genomeframe.operators.typing.SEARCHED_TOGETHER", 64)
    rng = random.Random(4)
    alleles = [(i, "".join(rng.choices("ACGT", k=rng.randint(4, 9)))) for i in range(40)]
    index = AlleleIndex(alleles)
    for _ in range(50):
        text = "".join(rng.choices("ACGTN", [9, 9, 9, 9, 1], k=rng.randint(0, 300)))
        assert index.find(text.encode()) == {i for i, a in alleles if a in text or flipped(a) in text}
    assert AlleleIndex([]).find(b"ACGT") == set()


def test_complexes_match_all_pairs(spark):
    rng = random.Random(8)
    sets = {st: frozenset(10 * locus + rng.choice((0, 0, 0, 1, 2, 3)) for locus in range(4)) for st in range(1, 70)}
    sets |= {100: frozenset([1, 2]), 101: frozenset([1, 2, 3]), 102: frozenset([1, 2, 3, 4]), 200: frozenset([900])}
    profiles = [(st, allele) for st, own in sets.items() for allele in own]
    group = {st: st for st in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] - sets[b]) < 2 and len(sets[b] - sets[a]) < 2:
                    group[a] = min(group[a], group[b])
    stats = spark.createDataFrame([("S1", "3"), ("S1", "3"), ("S2", "3"), ("S3", None)],
                                  "sample_accession string, mlst_st string")
    found = clonal_complexes(spark.createDataFrame(profiles + profiles[:9], "st bigint, allele_id bigint"), stats)
    assert {r.st: (r.clonal_complex, r.samples) for r in found.collect()} == {
        st: (low, 2 if st == 3 else 0) for st, low in group.items()}
    assert len(set(group.values())) > 3
