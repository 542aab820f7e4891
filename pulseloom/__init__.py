"""Wearable and wellness analytics on Apache Spark.

The library has two kinds of functions. *Transformations* take and return DataFrames. *Jobs* take
``(spark, data_dir, ...)``, read their input tables, write any outputs and return the result. Each
job is defined alongside the transformations it uses and can be run with ``python -m pulseloom``.
"""

__version__ = "0.1.0"
