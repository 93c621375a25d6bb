"""The analyses, grouped by subject. Each is a function of input DataFrames."""
