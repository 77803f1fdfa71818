"""Streaming jobs. Each ``start_`` function returns a query that resumes from its checkpoint.

Messages can arrive days late and must still be processed, so no job sets a watermark on their
timestamps.
"""
