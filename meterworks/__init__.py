"""Turn raw taxi meter records into a validated, query-ready star schema on Spark."""

__version__ = "0.1.0"
