"""Batch jobs that read the sources and write the output tables."""
