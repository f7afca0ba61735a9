"""Medians, species names and contigs on small tables made up for the tests."""

import gzip
import statistics
import uuid

from pyspark.sql import functions as F

from genomeframe.operators.middles import middle_values
from genomeframe.operators.species import implausible_lengths
from genomeframe.plans.contigs import load_genome_contigs
from genomeframe.plans.warehouse import harmonise_species
from genomeframe.sinks.warehouse import Warehouse


def test_middle_values_are_those_of_the_sorted_values(spark):
    groups = {"one": [7], "even": [5, 70_000, 9_000_000, 70_001], "apart": [-3, 10**9],
              "copies": [4] * 9 + [1 << 40] * 9, "odd": [3, 1, 200_000], None: [2, 2, 65_536]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    values = spark.createDataFrame(rows + [("one", None), ("none", None)], "g string, v bigint")
    got = {row.g: (row.n, row.low, row.high) for row in middle_values(values, "g", "v").collect()}
    assert got == {name: (len(v), statistics.median_low(v), statistics.median_high(v))
                   for name, v in groups.items()}
    weighted = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("times"))
    assert {row.g: (row.n, row.low, row.high)
            for row in middle_values(weighted, "g", "v", F.col("times")).collect()} == got


def test_lengths_of_single_and_equal_samples(spark):
    lengths = {"a": 10, "b": 10, "c": 10, "d": 11, "alone": 5, "unknown": None}
    sources = {
        "assembly": spark.createDataFrame([(s,) for s in [*lengths, "a", None]], "sample_accession string"),
        "assembly_stats": spark.createDataFrame(list(lengths.items()),
                                                "sample_accession string, total_length bigint"),
        "sylph": spark.createDataFrame([(s, "y" if s == "alone" else "x", 1.0) for s in lengths],
                                       "sample_accession string, Species string, taxonomic_abundance double")}
    got = {row.sample_accession: (row.score, row.implausible)
           for row in implausible_lengths(sources).collect()}
    assert got == {**{s: (None, False) for s in ("a", "b", "c", "alone")}, "d": (None, True)}


def test_spellings_of_a_species_become_one(spark, scratch):
    spellings = ["E. coli", "E. coli", "e.  COLI", " E.\tcoli ", "B b", "b b", "  ", "", None]
    warehouse = Warehouse(spark, f"names_{uuid.uuid4().hex[:8]}", str(scratch / "wh"))
    warehouse.replace("sylph", spark.createDataFrame(list(enumerate(spellings)), "n int, Species string"))
    names = {row.species: (row.clean_species, row.rows) for row in harmonise_species(warehouse).collect()}
    assert names == {"E. coli": ("E. coli", 2), "e.  COLI": ("E. coli", 1), "B b": ("B b", 1),
                     " E.\tcoli ": ("E. coli", 1), "b b": ("B b", 1), "  ": (None, 1),
                     "": (None, 1)}
    stored = warehouse.read("sylph").orderBy("n").collect()
    assert [row.Species for row in stored] == ["E. coli"] * 4 + ["B b"] * 2 + [None] * 3
    assert all(row.species == row.clean_species for row in harmonise_species(warehouse).collect())


def test_damaged_files_give_no_contigs(spark, scratch):
    whole = gzip.compress(b">1 first\nACGT\nac\n>2\n\n>3\r\nNN\r\n")
    files = {"g/S1.fa.gz": whole, "g/S2.fa.gz": whole[:-9], "g/S3.fa.gz": b"", "g/S4.fa.gz": None,
             "g/S5.fa.gz": b">1\nACGT\n", "g/S6.fa.gz": gzip.compress(b""), "g/notes.txt": b"x",
             "g/S7.fa.gz": gzip.compress(b"ACGT\n>1\nA\n"), "g/S8.fa.gz": gzip.compress(b">\nA\n")}
    table = spark.createDataFrame([(p, c and bytearray(c)) for p, c in files.items()],
                                  "path string, content binary")
    warehouse = Warehouse(spark, f"contigs_{uuid.uuid4().hex[:8]}", str(scratch / "wh"))
    got = load_genome_contigs(warehouse, table).orderBy("contig_id").collect()
    assert [tuple(row) for row in got] == [(1, "S1", "ACGTac"), (2, "S1", ""), (3, "S1", "NN")]
    damaged = {row.path[2:4] for row in warehouse.read("damaged_genome_files").collect()}
    assert damaged == {"S2", "S3", "S4", "S5", "S7", "S8"}
