"""Writers: CSV and JSON snapshots, curated output, atomic publishing, catalog tables."""
