"""fieldmill: Spark jobs that turn messy operational data into analysis-ready tables.

Sub-packages:

* ``functions`` - ``Column`` builders (text, time, quality and weather helpers).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (ordered scans, de-duplication,
  checked broadcast joins, text digests, keyed appends).
* ``sources``   - readers and writers (CSV, workbooks, JDBC, partitioned lake folders).
* ``streaming`` - Structured Streaming loads and idempotent sinks.
* ``plans``     - the end-to-end jobs, one module per business domain.
"""

__all__ = ["session"]
