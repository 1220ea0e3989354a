"""Descriptive statistics, rank tests and chart data."""
