"""Reports as pure functions from DataFrames to a DataFrame."""
