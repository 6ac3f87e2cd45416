"""Ingest remote file collections into storage volumes and load them into tables with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
all storage and network I/O, ``plans`` the batch jobs and ``streaming`` the
streaming jobs.
"""

__version__ = "0.1.0"
