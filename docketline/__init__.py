"""Event-sourced court case timelines on Apache Spark: ingest, merge, monitor and report."""

__version__ = "0.1.0"
