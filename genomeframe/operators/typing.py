"""Sequence typing: known alleles in genomes, sequence types and clonal complexes.

A typing scheme lists the known alleles of a few loci; a sequence type is a set of
alleles, one per locus. Alleles are found exactly, on both strands, by hashes of all
stretches of a sequence that are as long as an allele; each hit is then compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.operators.components import components
from genomeframe.operators.curation import stats_scaffold
from genomeframe.session import kept
from genomeframe.sources.schemas import KEY, NF_STATS

# Letters of alleles that a task looks for at a time; a larger scheme takes more passes.
ALLELE_LETTERS = 32 << 20
# Letters of a sequence whose stretches are hashed at a time.
SEARCHED_TOGETHER = 1 << 20

_COMPLEMENT = bytes.maketrans(b"ACGT", b"TGCA")
_FACTOR = 0x9E3779B97F4A7C15
_CODES = np.zeros(256, np.uint64)
_CODES[list(b"ACGT")] = [0xD1B54A32D192ED03, 0xABC98388FB8FAC03, 0x8CB92BA72F3D8DD7, 0xF1357AEA2E62A9C5]


def reverse_complement(sequence: bytes) -> bytes:
    """The other strand of a sequence of upper-case letters, read in its own direction."""
    return sequence.translate(_COMPLEMENT)[::-1]


def _powers(factor: int, count: int) -> np.ndarray:
    factors = np.full(count, factor, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class AlleleIndex:
    """Finds alleles in sequences, whatever strand they are on."""

    def __init__(self, alleles: Iterable[tuple[int, str]]):
        self.sequences: dict[bytes, set[int]] = {}
        for number, sequence in alleles:
            forward = sequence.upper().encode()
            for strand in (forward, reverse_complement(forward)):
                self.sequences.setdefault(strand, set()).add(number)
        self.sequences.pop(b"", None)
        lengths: dict[int, list[bytes]] = {}
        for sequence in self.sequences:
            lengths.setdefault(len(sequence), []).append(sequence)
        self.longest = max(lengths, default=0)
        self.powers = _powers(_FACTOR, SEARCHED_TOGETHER + self.longest)
        self.inverse = _powers(pow(_FACTOR, -1, 2**64), SEARCHED_TOGETHER + self.longest)
        self.hashes = {length: np.unique(np.concatenate([self._hashes(s, length) for s in own]))
                       for length, own in lengths.items()}

    def _hashes(self, text: bytes, length: int, sums: np.ndarray | None = None) -> np.ndarray:
        """A hash of every stretch of ``length`` letters."""
        sums = self._sums(text) if sums is None else sums
        return (sums[length:] - sums[:-length]) * self.inverse[:len(sums) - length]

    def _sums(self, text: bytes) -> np.ndarray:
        codes = _CODES[np.frombuffer(text, np.uint8)]
        return np.insert(np.cumsum(codes * self.powers[:len(codes)], dtype=np.uint64), 0, 0)

    def find(self, sequence: bytes) -> set[int]:
        """Numbers of the alleles in a sequence of upper-case letters."""
        found: set[int] = set()
        for start in range(0, len(sequence), SEARCHED_TOGETHER):
            text = sequence[start:start + SEARCHED_TOGETHER + self.longest - 1]
            sums = self._sums(text)
            for length, known in self.hashes.items():
                if length > len(text):
                    continue
                hashes = self._hashes(text, length, sums)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                for hit in np.flatnonzero(known[place] == hashes).tolist():
                    found |= self.sequences.get(text[hit:hit + length], set())
        return found


def genome_alleles(contigs: DataFrame, scheme: DataFrame, letters: int = ALLELE_LETTERS) -> DataFrame:
    """``sample_accession, gc_content, alleles`` for every genome.

    ``gc_content`` is the share of G and C among the letters A, C, G and T, NULL without
    any. ``alleles`` are the sorted, distinct ``allele_id`` of all alleles found whole in
    one contig. Case doesn't matter. Contigs without a sample or a sequence are left out.
    """
    whole = contigs.where(F.col(KEY).isNotNull() & F.col("sequence").isNotNull()).select(KEY, "sequence")
    total = scheme.agg(F.coalesce(F.sum(F.length("sequence")), F.lit(0))).first()[0]
    passes = max(1, -(-total // letters))

    def search(number: int) -> DataFrame:
        own = scheme.where(F.pmod(F.xxhash64("allele_id"), F.lit(passes)) == number)
        index = AlleleIndex(map(tuple, own.select("allele_id", "sequence").toLocalIterator()))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for sequence in batch.column("sequence"):
                    text = sequence.as_py().upper().encode()
                    strong, weak = (text.count(a) + text.count(b) for a, b in ((b"G", b"C"), (b"A", b"T")))
                    rows.append((strong, strong + weak, sorted(index.find(text))))
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(KEY), *(pa.array(column, kind) for column, kind in zip(
                        columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()))))],
                    names=[KEY, "gc", "letters", "alleles"])

        return whole.mapInArrow(scan, f"{KEY} string, gc bigint, letters bigint, alleles array<bigint>")

    found = reduce(DataFrame.unionAll, [search(number) for number in range(passes)])
    return found.groupBy(KEY).agg(
        (F.sum("gc") / F.nullif(F.sum("letters"), F.lit(0))).alias("gc_content"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("alleles")))).alias("alleles"))


def _profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("st").agg(F.array_sort(F.collect_set("allele_id")).alias("alleles"))


def sequence_types(genomes: DataFrame, scheme: DataFrame, profiles: DataFrame) -> DataFrame:
    """``sample_accession, gc_content, mlst_st, mlst_alleles`` from the genomes' alleles.

    ``mlst_st`` is the type whose alleles are exactly those of the genome, the lowest of
    equal ones; a genome that lacks a locus, has two alleles of one or an unlisted allele
    has none. ``mlst_alleles`` names every locus with its alleles, as in
    ``adk:12,fumC:3/7,gyrB:-``, in the order of the loci's names.
    """
    types = _profiles(profiles).groupBy("alleles").agg(F.min("st").cast("string").alias("mlst_st"))
    loci = scheme.select("locus").distinct().orderBy("locus").toPandas()["locus"].tolist()
    called = (genomes.select(KEY, F.explode("alleles").alias("allele_id"))
              .join(scheme.select("allele_id", "locus"), "allele_id")
              .groupBy(KEY, "locus").agg(F.array_join(F.array_sort(F.collect_set("allele_id")), "/").alias("ids"))
              .groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("locus", "ids"))).alias("calls")))
    names = [F.concat(F.lit(f"{locus}:"), F.coalesce(F.col("calls")[locus], F.lit("-"))) for locus in loci]
    return (genomes.join(types, "alleles", "left").join(called, KEY, "left")
            .select(KEY, "gc_content", "mlst_st", F.concat_ws(",", *names).alias("mlst_alleles")))


def filled_stats(run: DataFrame, quality: DataFrame, types: DataFrame) -> DataFrame:
    """The ``nf_stats`` table: distinct sample and run pairs with their QC columns.

    ``quality`` holds ``passed_qc`` and ``types`` the other three by sample; a column is
    NULL where they lack the sample.
    """
    return (stats_scaffold(run).select(KEY, "run_accession")
            .join(types, KEY, "left").join(quality.select(KEY, "passed_qc"), KEY, "left")
            .select(*NF_STATS.names))


def clonal_complexes(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """``st, clonal_complex, samples`` for every sequence type.

    Two types are linked if each has at most one allele that the other lacks. They then
    share their whole set or what is left of it without one allele, so linking takes one
    row for each of these sets, not a comparison of all pairs. ``clonal_complex`` is the
    lowest type that links reach, ``samples`` the number of samples typed so in ``stats``.
    """
    types = kept(_profiles(profiles))
    sets = F.concat(F.array("alleles"), F.transform("alleles", lambda a: F.array_remove("alleles", a)))
    keys = types.select("st", F.explode(F.array_distinct(sets)).alias("shared"))
    first = keys.groupBy("shared").agg(F.min("st").alias("first"))
    groups = components(keys.join(first, "shared").select(F.col("st").alias("a"), F.col("first").alias("b")))
    named = types.join(groups.withColumnRenamed("node", "st"), "st", "left").select(
        "st", F.coalesce("root", "st").alias("root"))
    lowest = named.groupBy("root").agg(F.min("st").alias("clonal_complex"))
    typed = (stats.where("mlst_st IS NOT NULL").groupBy(F.col("mlst_st").cast("bigint").alias("st"))
             .agg(F.count_distinct(KEY).alias("samples")))
    return named.join(lowest, "root").join(typed, "st", "left").select(
        "st", "clonal_complex", F.coalesce("samples", F.lit(0)).alias("samples"))
