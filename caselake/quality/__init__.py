"""Data-quality checks, profiling and delivery audits."""
