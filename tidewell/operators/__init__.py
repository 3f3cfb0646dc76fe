"""Operators on DataFrames: rolling aggregates, windows, sessions, watermarks, routing, sketches."""
