"""Exact and approximate nearest-neighbour search, and k-NN classification."""
