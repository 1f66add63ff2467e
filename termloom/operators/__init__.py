"""Operators: DataFrame-to-DataFrame transformations that are independent of file paths."""
