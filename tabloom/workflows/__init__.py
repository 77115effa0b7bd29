"""Dataset-agnostic multi-step workflows for reporting, loading, regression, classification and tuning."""
