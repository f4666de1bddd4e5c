"""End-to-end jobs composed from the operators: ingest, backfill, load, transform, train."""
