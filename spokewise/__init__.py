"""Bike-share analytics on Spark: ride cleaning, seasonality and per-bike economics."""

__version__ = "0.1.0"
