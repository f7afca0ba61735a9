"""Reports on the samples of each species, and one spelling for every species name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genomeframe.operators.middles import middle_values
from genomeframe.operators.samples import SAMPLE_SUMMARY_SQL, main_species
from genomeframe.session import kept
from genomeframe.sources.schemas import KEY

# A length is implausible if it lies further from its species' median than this many
# standard deviations, as estimated from the median distance.
MOST_DEVIATIONS = 3.5
DEVIATION_OF_MEDIAN_DISTANCE = 0.6745


def _sample_species(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The main species of every sample of ``assembly`` that has one."""
    return sources["assembly"].select(KEY).distinct().join(main_species(sources["sylph"]), KEY)


def species_timeline(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``species, month, samples, total``: new samples of every species by month.

    A sample counts in the month, in UTC, in which its first run was published; samples
    without a date are left out. Every species has all months from its first one to the
    latest of any species.
    """
    first = (sources["run"].where(F.col(KEY).isNotNull()).groupBy(KEY)
             .agg(F.min("first_public").alias("first")).where("first IS NOT NULL"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first") / 86400).cast("int"))
    counts = kept(_sample_species(sources).join(first, KEY)
                  .groupBy("species", F.trunc(day, "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("samples")))
    latest = counts.agg(F.max("month")).first()[0]
    months = (counts.groupBy("species").agg(F.min("month").alias("begin"))
              .select("species", F.explode(F.sequence(
                  "begin", F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.partitionBy("species").orderBy("month")
    return (months.join(counts, ["species", "month"], "left")
            .withColumn("samples", F.coalesce("samples", F.lit(0).cast("bigint")))
            .withColumn("total", F.sum("samples").over(so_far)))


def implausible_lengths(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Every sample's genome length against the median of its species.

    ``score`` is the distance from the median in standard deviations, which are estimated
    from the median distance; it is NULL if that is 0, and then every other length is
    implausible. Samples without a species or length are left out.
    """
    lengths = (sources["assembly_stats"].where(F.col(KEY).isNotNull())
               .groupBy(KEY).agg(F.max("total_length").alias("total_length"))
               .where("total_length IS NOT NULL"))
    known = kept(_sample_species(sources).join(lengths, KEY))
    middle = middle_values(known, "species", "total_length").select(
        "species", (F.col("low") + F.col("high")).alias("twice_median"))
    # Twice the distance is a whole number, also where the median isn't.
    placed = known.join(middle, "species").withColumn(
        "twice_distance", F.abs(2 * F.col("total_length") - F.col("twice_median")))
    spread = middle_values(placed, "species", "twice_distance").select(
        "species", ((F.col("low") + F.col("high")) / 4).alias("spread"))
    median = F.col("twice_median") / 2
    score = (DEVIATION_OF_MEDIAN_DISTANCE * (F.col("total_length") - median)
             / F.nullif("spread", F.lit(0.0)))
    return placed.join(spread, "species").select(
        KEY, "species", "total_length", median.alias("median_length"), score.alias("score"),
        F.coalesce(F.abs(score) > MOST_DEVIATIONS, F.col("twice_distance") > 0).alias("implausible"))


def clean_species_names(sylph: DataFrame) -> DataFrame:
    """``species, clean_species, rows`` for every spelling of a species name.

    Spellings that differ only in letter case and white space are one species. Its clean
    name is the spelling with most rows, without white space around it and with single
    spaces inside; of equals the first by code points. White space alone has none.
    """
    tidy = F.trim(F.regexp_replace("species", r"(?U)\s+", " "))
    spellings = (sylph.where("Species IS NOT NULL").groupBy(F.col("Species").alias("species"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("tidy", F.nullif(tidy, F.lit(""))).withColumn("same", F.lower("tidy")))
    clean = (spellings.groupBy("same", "tidy").agg(F.sum("rows").alias("rows"))
             .groupBy("same").agg(F.min(F.struct(-F.col("rows"), "tidy")).alias("best"))
             .select("same", F.col("best.tidy").alias("clean_species")))
    return spellings.join(clean, "same", "left").select("species", "clean_species", "rows")


def with_clean_species(sylph: DataFrame, names: DataFrame) -> DataFrame:
    """``sylph`` with the clean name of every species; all other columns stay."""
    names = names.select(F.col("species").alias("__spelling"), "clean_species")
    return sylph.join(names, F.col("Species") == F.col("__spelling"), "left").select(
        *[F.col("clean_species").alias(c) if c.lower() == "species" else sylph[c]
          for c in sylph.columns])


# Equivalent SQL over views named after the source tables.
SPECIES_TIMELINE_SQL = f"""
WITH summary AS ({SAMPLE_SUMMARY_SQL}),
dated AS (
    SELECT species, CAST(date_trunc('month', first) AS DATE) AS month
    FROM summary JOIN (SELECT sample_accession, MIN(first_public) AS first FROM run GROUP BY 1)
    USING (sample_accession)
    WHERE species IS NOT NULL AND first IS NOT NULL),
months AS (
    SELECT species, CAST(unnest(generate_series(MIN(month), (SELECT MAX(month) FROM dated),
                                                INTERVAL 1 MONTH)) AS DATE) AS month
    FROM dated GROUP BY species)
SELECT species, month, COUNT(dated.month) AS samples,
       CAST(SUM(COUNT(dated.month)) OVER (PARTITION BY species ORDER BY month) AS BIGINT) AS total
FROM months LEFT JOIN dated USING (species, month) GROUP BY species, month
"""

IMPLAUSIBLE_LENGTHS_SQL = f"""
WITH summary AS ({SAMPLE_SUMMARY_SQL}),
placed AS (
    SELECT sample_accession, species, total_length,
           CAST(MEDIAN(total_length) OVER (PARTITION BY species) AS DOUBLE) AS median_length
    FROM summary WHERE species IS NOT NULL AND total_length IS NOT NULL),
spreads AS (
    SELECT *, MEDIAN(ABS(total_length - median_length)) OVER (PARTITION BY species) AS spread
    FROM placed)
SELECT sample_accession, species, total_length, median_length,
       0.6745::DOUBLE * (total_length - median_length) / NULLIF(spread, 0) AS score,
       CASE WHEN spread = 0 THEN total_length <> median_length
            ELSE ABS(0.6745::DOUBLE * (total_length - median_length) / spread) > 3.5 END AS implausible
FROM spreads
"""

CLEAN_SPECIES_NAMES_SQL = r"""
WITH spellings AS (
    SELECT Species AS species, COUNT(*) AS rows,
           NULLIF(trim(regexp_replace(Species, '[\t-\r\x{0085}\p{Z}]+', ' ', 'g')), '') AS tidy
    FROM sylph WHERE Species IS NOT NULL GROUP BY Species),
ranked AS (
    SELECT lower(tidy) AS same, tidy, ROW_NUMBER() OVER (
        PARTITION BY lower(tidy) ORDER BY SUM(rows) DESC, tidy) AS place
    FROM spellings WHERE tidy IS NOT NULL GROUP BY tidy)
SELECT species, ranked.tidy AS clean_species, rows
FROM spellings LEFT JOIN ranked ON lower(spellings.tidy) = same AND place = 1
"""
