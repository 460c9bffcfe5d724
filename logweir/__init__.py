"""Access-log analytics on Spark: ingest, flood alerts, dashboards and data quality."""

__version__ = "0.1.0"
