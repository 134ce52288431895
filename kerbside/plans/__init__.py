"""Batch jobs. Each is a function that takes a SparkSession and the input data directory."""
