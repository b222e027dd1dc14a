"""Weather risk for temperature-sensitive goods in storage, computed with Apache Spark."""

__version__ = "0.1.0"
