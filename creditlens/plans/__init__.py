"""User-level jobs: each takes DataFrames and returns a DataFrame."""
