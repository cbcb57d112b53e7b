"""NumPy kernels for steps that SQL cannot express: recurrences, convolutions, linear solves and trees.

Each kernel receives a bounded input prepared by Spark: one tile or shard of a series, or a few aggregated matrices.
"""
