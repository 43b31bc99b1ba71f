"""Event-log windowing, line-stream sessionization and catalog table jobs on Spark.

Subpackages:

* :mod:`eventframe.functions` - column expressions: strict time parsing, line splitting.
* :mod:`eventframe.sources` - readers with explicit schemas and catalog table helpers.
* :mod:`eventframe.operators` - reusable DataFrame operators: windows, skew-safe
  sessions, paging, schema conforming, change feeds, sketches.
* :mod:`eventframe.streaming` - Structured Streaming jobs over the line feed.
* :mod:`eventframe.plans` - one job per question asked of the tables.
"""

__version__ = "0.1.0"
