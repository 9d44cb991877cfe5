"""A real-time data warehouse for an online shop, built on Spark DataFrames."""

__version__ = "0.1.0"
