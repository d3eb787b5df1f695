"""Flight-delay analytics on Spark: ingest, label, train, score and monitor.

Subpackages:

* ``functions`` - column expressions (status rules, split hash, JSON codecs);
* ``operators`` - DataFrame-to-DataFrame steps (preparation, counts, model);
* ``sources``   - CSV files, JDBC tables, Parquet tables and message topics;
* ``streaming`` - the stream-scoring and route-monitoring queries;
* ``plans``     - end-to-end jobs and the named reports built from the above.

Also: ``storage`` (models, checkpoints and topics under the session's
``spark.checkpoint.dir``), ``session`` (a session configured for clusters) and
``python -m tarmac`` (the jobs from the command line).
"""

__version__ = "0.1.0"
