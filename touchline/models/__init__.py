"""The 18 models, each implemented as a function that takes DataFrames and returns a DataFrame."""
