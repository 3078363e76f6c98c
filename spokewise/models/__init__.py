"""Models fitted to trip data: indices, forecasts, scorecards, clusters and price response.

Spark first aggregates the trips to counts or per-bike rows. Model fitting iterates over these
aggregates and never rescans the trip archive.
"""
