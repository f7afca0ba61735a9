"""Contigs of stored genome files, which are gzip-compressed FASTA."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.accessions import file_name, genome_file_sample
from genomeframe.sources.schemas import KEY


def parse_fasta(text: str) -> list[tuple[int, str]]:
    """Number and sequence of every contig, the number being the first word of its header."""
    before, *contigs = f"\n{text}".split("\n>")
    if before.strip():
        raise ValueError("text before the first contig")
    found = []
    for contig in contigs:
        header, _, lines = contig.partition("\n")
        found.append((int(header.split(None, 1)[0] if header.strip() else ""), "".join(lines.split())))
    return found


def read_contigs(files: DataFrame) -> DataFrame:
    """``path, damage, contig_id, sample_accession, sequence``: contigs of genome files.

    ``files`` has ``path`` and ``content``; files of other names than genomes' are left
    out. A damaged file, such as one cut while it was fetched, gives a single row that
    tells the damage and no contig, and doesn't stop the others. A file without contigs
    gives no row.
    """
    named = files.select("path", "content", genome_file_sample(file_name(F.col("path"))).alias(KEY))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, sample in zip(*[column.to_pylist() for column in batch.columns]):
                damage = None
                try:
                    if not content:
                        raise EOFError("the file is empty")
                    contigs = parse_fasta(gzip.decompress(content).decode("ascii"))
                except (OSError, EOFError, ValueError, zlib.error) as error:
                    damage, contigs = f"{type(error).__name__}: {error}", [(None, None)]
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, "damage": damage, "contig_id": number, KEY: sample,
                      "sequence": sequence} for number, sequence in contigs], schema=arrow_schema)

    arrow_schema = pa.schema([("path", pa.string()), ("damage", pa.string()), ("contig_id", pa.int64()),
                              (KEY, pa.string()), ("sequence", pa.string())])
    return named.where(F.col(KEY).isNotNull()).mapInArrow(
        decode, f"path string, damage string, contig_id bigint, {KEY} string, sequence string")
