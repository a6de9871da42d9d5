"""Jobs: each takes a SparkSession and a data folder of raw tables and returns a DataFrame.

Jobs compose operators into the pipelines a land-cover team runs: clear observations,
annual composites, spectral indices, training samples, model training and evaluation, and
class maps. Jobs that produce tables write them below the shared checkpoint folder (or a
folder the caller names) and return what they wrote, read back.
"""
