"""Forecasting, planning and detection models built from event data.

Spark aggregates the events first. Any subsequent NumPy step runs on a summary whose size is bounded by the zone
grid, regardless of the number of events.
"""
