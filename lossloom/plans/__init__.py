"""End-to-end batch jobs that take DataFrames and settings and write to the given paths."""
