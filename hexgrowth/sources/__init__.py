"""Readers and writers for register tables, delimited files, databases and output tables."""
