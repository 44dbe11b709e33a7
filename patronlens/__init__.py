"""Customer analytics on Spark: build validated customer profiles from raw e-commerce feeds."""

__version__ = "0.1.0"
