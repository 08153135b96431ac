"""Weather, river and natural-hazard data jobs for Apache Spark.

``hazardlake.jobs`` and ``hazardlake.streaming`` contain the entry points. The lower-level packages
(``plans``, ``models``, ``sources``, ``operators``, ``functions``) work on plain DataFrames and
columns and can be used independently.
"""

__version__ = "0.1.0"
