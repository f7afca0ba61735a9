"""DataFrame-to-DataFrame operators: joins, curation, reports, profiling, registry."""
