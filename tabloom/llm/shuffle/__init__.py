"""Distributed building blocks: document keys, packed shuffles, hot key detection and connected components."""
