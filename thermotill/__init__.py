"""Apache Spark pipelines that build data marts from point-of-sale exports and weather data."""

__version__ = "0.1.0"
