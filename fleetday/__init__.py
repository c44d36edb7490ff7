"""fleetday: reservation analytics on Spark.

The package turns a topic of reservation messages into a current-state
"stage" table and reports daily fleet occupancy from it.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming:

* ``functions``  column expressions (payload decoding, date handling, JSON encoding)
* ``operators``  DataFrame-to-DataFrame building blocks (decode, validate,
  latest version per key, upserts, day expansion, occupancy)
* ``sources``    table readers and writers, stream sources, live and landed topics
* ``plans``      complete jobs: each reads its tables from a folder and
  returns the result DataFrame
* ``streaming``  Structured Streaming jobs (ingest with upsert, append,
  de-duplication, windowed counts)
* ``cli``        ``python -m fleetday list`` / ``run JOB DATA_DIR``
"""

__version__ = "0.1.0"
