"""Data quality: the per-run report and the detailed checks behind its metrics."""
