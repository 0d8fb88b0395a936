"""gridcast: Spark jobs that forecast incident counts on a grid over a city box.

The library validates forecast requests, bins coordinates onto a grid, turns incident
history into clean tables, rasters and training sets, fits a penalised Poisson
regression of daily cell counts, and scores points, batches, whole grids and lattices
with expected counts, 95% intervals and risk levels. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
