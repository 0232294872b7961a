"""castlake: broadcast and digital advertising data jobs on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers for the lake (``sources``), the batch jobs
that compose them (``plans``) and their streaming forms (``streaming``).
"""

__version__ = "0.1.0"
