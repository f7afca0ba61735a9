"""One row per sample: quality verdict, summary and the best genomes of each species.

Every source table is reduced to one row per sample before it is joined, so a sample
with many runs and species hits costs its own rows, not their product.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from genomeframe.sources.schemas import KEY

GENOME_SUFFIX = ".fa.gz"
BEST_GENOMES = 10


def passes_qc() -> Column:
    """Whether a sample's assembly is of high quality.

    It is at least 90 % complete, at most 5 % contaminated, 100,000 to 15,000,000 bases
    long, in at most 2,000 contigs, with an N50 of at least 2,000. One failed condition
    decides; otherwise the verdict is NULL while any figure is unknown.
    """
    return ((F.col("completeness") >= 90) & (F.col("contamination") <= 5)
            & F.col("total_length").between(100_000, 15_000_000)
            & (F.col("number_of_contigs") <= 2000) & (F.col("n50") >= 2000))


def sample_quality(assembly_stats: DataFrame, checkm2: DataFrame) -> DataFrame:
    """Per sample the highest known value of each quality figure, and ``passed_qc``."""
    def highest(table: DataFrame, *columns: str) -> DataFrame:
        return table.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
            *[F.max(column).alias(column) for column in columns])

    stats = highest(assembly_stats, "total_length", "number_of_contigs", "n50")
    estimates = highest(checkm2, "completeness", "contamination")
    return stats.join(estimates, KEY, "full").withColumn("passed_qc", passes_qc())


def main_species(sylph: DataFrame) -> DataFrame:
    """``species`` and ``abundance`` of each sample's most abundant species; of equals the
    first by code points counts."""
    return (sylph.where(F.col(KEY).isNotNull())
            .where("Species IS NOT NULL AND taxonomic_abundance IS NOT NULL")
            .groupBy(KEY).agg(F.min(F.struct((-F.col("taxonomic_abundance")).alias("rest"),
                                             "Species")).alias("main"))
            .select(KEY, F.col("main.Species").alias("species"),
                    (-F.col("main.rest")).alias("abundance")))


def sample_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per sample of ``assembly``: quality, main species, runs and depth.

    The species is that of :func:`main_species`. ``bases`` adds up the highest known base count of every run, and ``depth``
    relates it to the genome's length. Copies of rows change nothing.
    """
    known = {name: table.where(F.col(KEY).isNotNull()) for name, table in sources.items()}
    runs = (known["run"].where("run_accession IS NOT NULL")
            .groupBy(KEY, "run_accession").agg(F.max("base_count").alias("bases"))
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("runs"), F.sum("bases").alias("bases")))
    return (known["assembly"].select(KEY).distinct()
            .join(sample_quality(sources["assembly_stats"], sources["checkm2"]), KEY, "left")
            .join(main_species(sources["sylph"]), KEY, "left").join(runs, KEY, "left")
            .select(KEY, "passed_qc", "species", "abundance", "total_length", "completeness",
                    "contamination", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "bases",
                    (F.col("bases") / F.nullif("total_length", F.lit(0))).alias("depth")))


def representative_genomes(summary: DataFrame, genome_files: DataFrame, count: int = BEST_GENOMES
                           ) -> DataFrame:
    """The ``count`` best genomes of every species and whether their files are stored.

    Samples that pass the quality verdict are ranked by completeness less five times
    contamination, to two decimals; equals come in the order of their ids. Every task
    cuts its share of a species to ``count`` before the rows meet.
    """
    quality = F.round(F.col("completeness") - 5 * F.col("contamination"), 2)
    order = Window.partitionBy("species").orderBy(F.desc("quality"), KEY)
    best = (summary.where("passed_qc AND species IS NOT NULL")
            .select("species", KEY, quality.alias("quality")).where("quality IS NOT NULL")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
    name = F.substring_index("path", "/", -1)
    files = (genome_files.where(F.col("length") > 0).where(name.endswith(GENOME_SUFFIX))
             .select(F.expr(f"left(substring_index(path, '/', -1), "
                            f"length(substring_index(path, '/', -1)) - {len(GENOME_SUFFIX)})").alias(KEY))
             .distinct().withColumn("found", F.lit(True)))
    return best.join(files, KEY, "left").select(
        "species", F.col("rank").cast("bigint").alias("rank"), KEY, "quality",
        F.coalesce("found", F.lit(False)).alias("stored"))


# Equivalent SQL over views named after the five source tables.
SAMPLE_SUMMARY_SQL = """
WITH stats AS (
    SELECT sample_accession, MAX(total_length) AS total_length, MAX(n50) AS n50,
           MAX(number_of_contigs) AS number_of_contigs
    FROM assembly_stats GROUP BY 1),
estimates AS (
    SELECT sample_accession, MAX(completeness) AS completeness, MAX(contamination) AS contamination
    FROM checkm2 GROUP BY 1),
main AS (
    SELECT sample_accession, Species, taxonomic_abundance, ROW_NUMBER() OVER (
        PARTITION BY sample_accession ORDER BY taxonomic_abundance DESC, Species) AS place
    FROM sylph WHERE Species IS NOT NULL AND taxonomic_abundance IS NOT NULL),
runs AS (
    SELECT sample_accession, COUNT(*) AS runs, SUM(bases) AS bases FROM (
        SELECT sample_accession, run_accession, MAX(base_count) AS bases
        FROM run WHERE run_accession IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT sample_accession,
       completeness >= 90 AND contamination <= 5 AND total_length BETWEEN 100000 AND 15000000
           AND number_of_contigs <= 2000 AND n50 >= 2000 AS passed_qc,
       Species AS species, taxonomic_abundance AS abundance, total_length, completeness,
       contamination, COALESCE(runs, 0) AS runs, CAST(bases AS BIGINT) AS bases,
       bases / NULLIF(total_length, 0) AS depth
FROM (SELECT DISTINCT sample_accession FROM assembly WHERE sample_accession IS NOT NULL)
LEFT JOIN stats USING (sample_accession)
LEFT JOIN estimates USING (sample_accession)
LEFT JOIN (SELECT * FROM main WHERE place = 1) USING (sample_accession)
LEFT JOIN runs USING (sample_accession)
"""

# The same with ``genome_files``.
REPRESENTATIVE_GENOMES_SQL = f"""
WITH ranked AS (
    SELECT species, ROW_NUMBER() OVER (
               PARTITION BY species ORDER BY ROUND(completeness - 5 * contamination, 2) DESC,
               sample_accession) AS rank,
           sample_accession, ROUND(completeness - 5 * contamination, 2) AS quality
    FROM ({SAMPLE_SUMMARY_SQL})
    WHERE passed_qc AND species IS NOT NULL)
SELECT species, rank, sample_accession, quality, EXISTS (
    SELECT 1 FROM genome_files WHERE length > 0
    AND regexp_extract(path, '[^/]*$') = sample_accession || '.fa.gz') AS stored
FROM ranked WHERE rank <= 10
"""
