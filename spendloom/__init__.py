"""Cloud cost analytics on PySpark: load, validate, explain and forecast daily charges."""

__version__ = "0.1.0"
