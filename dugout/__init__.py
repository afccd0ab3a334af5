"""dugout: Spark jobs that load, query and audit pitch-by-pitch event data.

The package is organised by role:

* ``functions`` - column expressions (date parsing, renames, verdict flags).
* ``sources``   - readers and parsers for landed tables, JSON payloads and HTML pages.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (filters, counts,
  duplicate audits, version selection, approximate statistics, validation).
* ``sinks``     - writers: day-partitioned loads and versioned snapshot tables.
* ``plans``     - the jobs a data team runs: loads, snapshot refresh, audits,
  the daily run, and one ``(spark, root)`` entry per job in ``plans.jobs``.
* ``streaming`` - Structured Streaming versions of the loader and monitors.
* ``models``    - learned summaries (expected hits, daily volume anomalies).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
