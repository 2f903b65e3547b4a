"""Trip curation, data quality and versioned zone master data on Apache Spark."""

__version__ = "0.1.0"
