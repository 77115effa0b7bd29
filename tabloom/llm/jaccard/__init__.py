"""Exact Jaccard similarity join on word n-gram sets: set ordering, the prefix tree and the distributed join."""
