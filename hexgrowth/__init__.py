"""Growth of dated address points on a hexagonal grid, computed with Spark."""

import sys

from pyspark import cloudpickle

from hexgrowth.grid import BASELINE_YEAR, STANDARD, Ladder, Level

__all__ = ["BASELINE_YEAR", "STANDARD", "Ladder", "Level"]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
