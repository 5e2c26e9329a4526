"""Resampling, integration, smoothing and decomposition of irregular time series.

Readings are deduplicated into points, one value per series and timestamp, so redelivered readings
do not affect the results.
"""
