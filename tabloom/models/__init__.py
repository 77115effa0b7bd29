"""Regression, classification and anomaly models."""
