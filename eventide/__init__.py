"""Event-time statistics for sensor readings on Spark.

The package turns raw broker messages into typed readings, decides per sensor
which readings arrived after their six-hour window had closed, and computes
window, running, daily and fleet statistics over the on-time readings. Late
readings are kept in their own table instead of being dropped. Batch jobs and
Structured Streaming jobs share the same DataFrame operators.

Layout:

* ``functions`` - column expressions (payload decoding, window arithmetic,
  text formats).
* ``sources`` - table schemas, readers and idempotent writers.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - reports and batch jobs that read a folder of tables.
* ``streaming`` - micro-batch jobs with state carried in tables.
"""

__version__ = "0.1.0"
