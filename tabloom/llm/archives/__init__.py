"""Web archives: WARC records with their indexes, packaged in ZIP files."""
