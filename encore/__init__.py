"""encore: listening-history analytics on Apache Spark.

`encore.plans` holds the jobs, `encore.operators` the reusable DataFrame operators they are
built from, `encore.functions` column expressions, `encore.sources` readers, writers and the
store, and `encore.streaming` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
