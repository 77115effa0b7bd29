"""Cross-validation, hyperparameter search and trial analysis."""
