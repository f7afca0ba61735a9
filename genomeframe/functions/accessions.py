"""Column expressions for sample ids, assembly URLs and genome file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every genome file is ``<sample_accession>`` followed by this ending.
GENOME_SUFFIX = ".fa.gz"
# A sample accession starts with these three letters, in any case.
SAMPLE_PREFIX = "sam"


def is_sample_accession(sample_id: Column) -> Column:
    """True when the id's first three characters lower-case to ``sam``.

    Nothing is trimmed, so a leading space fails and trailing white space does
    not matter; NULL is false. Only the first three characters are looked at,
    so pasted junk of any length costs nothing to test.
    """
    prefix = F.lower(F.substring(sample_id, 1, len(SAMPLE_PREFIX)))
    return F.coalesce(prefix == F.lit(SAMPLE_PREFIX), F.lit(False))


def assembly_url(sample_id: Column, base_url: str) -> Column:
    """``<base_url><id>.fa.gz``; the id keeps its case and white space."""
    return F.concat(F.lit(base_url), sample_id, F.lit(GENOME_SUFFIX))


def genome_local_path(sample_id: Column, genome_dir: str) -> Column:
    """``<genome_dir>/<id>.fa.gz``."""
    return F.concat(F.lit(genome_dir.rstrip("/") + "/"), sample_id, F.lit(GENOME_SUFFIX))


def file_name(path: Column) -> Column:
    """The text after the last ``/`` of a path or URI."""
    return F.substring_index(path, "/", -1)


def genome_file_sample(name: Column) -> Column:
    """The sample id of a genome file name: the name without ``.fa.gz``,
    or NULL when the name does not end that way."""
    stem_length = F.length(name) - F.lit(len(GENOME_SUFFIX))
    return F.when(name.endswith(GENOME_SUFFIX), F.substring(name, F.lit(1), stem_length))
