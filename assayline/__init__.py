"""Load, clean and validate exchange-rate series and production panels on Spark."""

__version__ = "0.1.0"
