"""Predefined queries. Each takes a SparkSession and the directory of a register release and returns a DataFrame."""
