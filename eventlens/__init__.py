"""eventlens: event and change-data analytics as Spark DataFrame jobs.

The package turns raw shop logs and database change feeds into traffic
rankings, visitor counts, login and bounce alerts, synced document and
key-value targets, and live order leaderboards.  Every job is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout:

* ``eventlens.sources``   - readers and parsers for the raw inputs
* ``eventlens.functions`` - reusable column expressions
* ``eventlens.operators`` - the analytics operators (windows, patterns, sinks, ...)
* ``eventlens.plans``     - whole jobs over a folder of tables, one per report
* ``eventlens.streaming`` - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
