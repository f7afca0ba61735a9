"""End-to-end entry points: warehouse build and curation, reports, genome registration."""
