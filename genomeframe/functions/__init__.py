"""Column expressions: name lookup, key membership, accessions and file names."""
