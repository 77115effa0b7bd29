"""Cross-document line deduplication, backed by an LSM-style index of sorted runs."""
