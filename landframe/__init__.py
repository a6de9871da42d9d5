"""landframe: land-cover analytics over satellite pixel tables, built on Spark DataFrames.

Rasters are stored as pixel tables (one row per cell, one column per band). Operators are
functions from DataFrame to DataFrame that chain with ``DataFrame.transform``; the jobs in
``landframe.plans`` wire them from raw scene tables to composites, samples, models and maps.
"""

__version__ = "0.1.0"
