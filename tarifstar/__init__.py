"""tarifstar: a Spark warehouse of complaint rankings and service tariffs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (storage and I/O), ``plans`` (jobs and queries)
and ``streaming`` (continuous landing).
"""
