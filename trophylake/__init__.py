"""A medallion (bronze, silver, gold) warehouse for gaming platform exports, built on Spark DataFrames."""

__version__ = "0.1.0"
