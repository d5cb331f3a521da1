"""Batch reports. Each function takes DataFrames of raw messages and returns a DataFrame of results."""
