"""A job-posting warehouse on Spark: from search responses to a star schema, data quality checks and reports."""

__version__ = "0.1.0"
