"""Vectorised text helpers that operate on a single Arrow batch: words, hashes, statistics and tokenizer chunks."""
