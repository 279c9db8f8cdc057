"""Trade-event processing on Apache Spark: from raw records through Bronze and Silver to Gold."""

__version__ = "0.1.0"
