"""Declared column types of the collection's tables.

The five per-sample source tables of a collection release, the genome store
listing, the checksum registry and the log of registration requests. Reads use
these schemas instead of inferring them, so a drifting source fails loudly
instead of changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

KEY = "sample_accession"

_string, _long, _double = StringType(), LongType(), DoubleType()
_timestamp, _binary, _boolean = TimestampType(), BinaryType(), BooleanType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, data_type, True) for name, data_type in fields])


ASSEMBLY = _schema(
    ("sample_accession", _string), ("status", _string), ("assembler", _string),
    ("assembler_args", _string), ("dataset", _string), ("assembled_at", _timestamp))

ASSEMBLY_STATS = _schema(
    ("sample_accession", _string), ("total_length", _long), ("number_of_contigs", _long),
    ("n50", _long), ("status", _string))

CHECKM2 = _schema(
    ("sample_accession", _string), ("completeness", _double), ("contamination", _double),
    ("status", _string), ("checkm2_version", _string))

RUN = _schema(
    ("sample_accession", _string), ("run_accession", _string), ("instrument_platform", _string),
    ("instrument_model", _string), ("read_count", _long), ("base_count", _long),
    ("first_public", _timestamp))

SYLPH = _schema(
    ("sample_accession", _string), ("run_accession", _string), ("Species", _string),
    ("taxonomic_abundance", _double), ("adjusted_ani", _double), ("eff_cov", _double))

GENOME_FILES = _schema(
    ("path", _string), ("modification_time", _timestamp), ("length", _long),
    ("content", _binary))

GENOMES = _schema(("sample_accession", _string), ("file_path", _string), ("md5", _string))

GENOME_REQUESTS = _schema(
    ("request_id", _long), ("batch_id", _long), ("sample_accession", _string),
    ("requested_at", _timestamp))

NF_STATS = _schema(
    ("sample_accession", _string), ("run_accession", _string), ("gc_content", _double),
    ("passed_qc", _boolean), ("mlst_st", _string), ("mlst_alleles", _string))

GENOME_CONTIGS = _schema(
    ("contig_id", _long), ("sample_accession", _string), ("sequence", _string))

MLST_SCHEME = _schema(("allele_id", _long), ("locus", _string), ("sequence", _string))

MLST_PROFILES = _schema(("st", _long), ("allele_id", _long))

# The source tables in the order the wide table joins them.
SOURCE_TABLES = ("assembly", "assembly_stats", "checkm2", "run", "sylph")

SCHEMAS = {
    "assembly": ASSEMBLY,
    "assembly_stats": ASSEMBLY_STATS,
    "checkm2": CHECKM2,
    "run": RUN,
    "sylph": SYLPH,
    "genome_files": GENOME_FILES,
    "genomes": GENOMES,
    "genome_requests": GENOME_REQUESTS,
    "nf_stats": NF_STATS,
    "genome_contigs": GENOME_CONTIGS,
    "mlst_scheme": MLST_SCHEME,
    "mlst_profiles": MLST_PROFILES,
}
