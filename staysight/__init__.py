"""staysight: hotel-reservation analytics as Spark DataFrame jobs.

The package profiles and cleans raw booking lines, builds summary tables and a
star schema, answers cancellation, pricing and channel reports, derives
calendar, cohort, history, price and risk features, and prepares and scores
those features for cancellation modelling.

Layout:

* ``sources``    readers and writers (Parquet, landing CSV text, sinks)
* ``functions``  column expressions (dates, labels, rounding, names)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs and one function per named query
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
