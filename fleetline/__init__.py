"""fleetline: a trip-data platform on Spark.

Batch and streaming jobs over monthly trip files, lookups, a trip topic and a
paged ride API, expressed with the DataFrame, Spark SQL and Structured
Streaming APIs.  Sub-packages:

* ``functions``  column expressions (casts, row keys, time helpers, JSON codecs)
* ``sources``    readers for trip tables, monthly files, seeds and paged APIs
* ``sinks``      table writers and incremental loads (insert-only merge,
                 interval replacement)
* ``operators``  staging models, lookups, de-duplication, ranking, reports
* ``quality``    data-quality checks
* ``plans``      end-to-end jobs and the named analytical queries
* ``streaming``  topic readers, decoders, windowed jobs and replay-safe sinks
"""

__version__ = "0.1.0"
