"""Restore planning for backup catalogs and retention purges for time series, on Spark."""

__version__ = "0.1.0"
