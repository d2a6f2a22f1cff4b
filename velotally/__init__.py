"""Analytics for bicycle-counter networks on Apache Spark."""

__version__ = "0.1.0"
