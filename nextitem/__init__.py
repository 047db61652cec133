"""nextitem: learn which item to offer next from register transaction logs, on Spark.

Subpackages:

* ``functions``: column rules (which log lines count, value parsing, seeded draws);
* ``operators``: DataFrame -> DataFrame steps (transitions, action values, serving, audits);
* ``sources``: readers and writers (parquet tables, delimited log folders, model files);
* ``plans``: whole jobs over the tables, ``pyspark.ml`` stages and day-by-day runs;
* ``streaming``: the same work on logs and requests that arrive as streams.
"""

__version__ = "0.1.0"
