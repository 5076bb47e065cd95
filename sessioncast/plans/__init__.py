"""End-to-end jobs. Each takes a SparkSession and the directory of its input tables, and returns a DataFrame."""
