"""Forecasts and fitted models.

Readings are first aggregated into cells, one per street and clock hour. A street has at most 24 cells per day
regardless of traffic volume, so the per-street feature windows are bounded by the date range.
"""
