"""Ranked movie recommendations from rating logs and catalog files, built on Apache Spark."""

__version__ = "0.1.0"
