"""Readers: stored tables, CSV snapshots, curated output, file listings, fetched pages."""
