"""Batch jobs. Each takes a SparkSession and data paths, and returns its result as a DataFrame."""
