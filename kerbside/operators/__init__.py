"""Reusable DataFrame transformations. They take column names as arguments and read no tables."""
