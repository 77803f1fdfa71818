"""Batch jobs that read from and write to the given locations, propagating any errors."""
