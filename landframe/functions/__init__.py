"""Column expressions: spectral indices, band handling, map projections and geometry tests.

Everything here builds ``pyspark.sql.Column`` expressions that run inside the JVM (whole-stage
codegen where Spark supports it); nothing calls back into Python per row.
"""
