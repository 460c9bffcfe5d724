"""Transformations that take and return DataFrames, independent of table locations."""
