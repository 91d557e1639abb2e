"""Analytical queries on the catalogue. Each function takes DataFrames from a layer and returns a DataFrame."""
