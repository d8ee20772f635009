"""Load, model, validate and catalog a flight-data warehouse with Spark."""

__version__ = "0.1.0"
