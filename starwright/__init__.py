"""Starwright builds and maintains a shop's dimensional warehouse from JSON snapshots on Spark."""

__version__ = "0.1.0"
