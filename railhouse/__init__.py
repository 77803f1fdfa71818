"""Railhouse: turns a live feed of train messages into analytics-ready tables."""

__version__ = "0.1.0"
