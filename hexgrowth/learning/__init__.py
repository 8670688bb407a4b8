"""Spark MLlib models trained on the address register."""
